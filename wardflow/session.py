"""Session settings this engine relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for correct and scalable plans. UTC keeps event-time watermarks of wall-clock
# series free of daylight-saving jumps; AQE coalesces small shuffles, splits skewed join
# partitions and turns joins whose measured side is small into broadcasts at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# Sizing for large clusters: start shuffles with many partitions and let AQE coalesce them to
# about 256 MB each, so that no reducer holds more than fits in executor memory; read Parquet
# in splits of the same size. A partition more than five times the median is split.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def configure(builder: SparkSession.Builder, large_cluster: bool = False) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder (and the large-cluster sizing)."""
    conf = dict(RECOMMENDED_CONF)
    if large_cluster:
        conf.update(LARGE_CLUSTER_CONF)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, registered with the
    SparkContext for ``DataFrame.checkpoint``. Without that setting there is no folder shared
    by all executors, so the job stops instead of writing to a machine-local path."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")
