"""Intermediate results as Parquet tables in the cluster's shared folder.

A staged table cuts the lineage: after the loss of an executor its rows are read again instead
of being computed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardflow.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name nobody else uses, below ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


class Staging:
    """Tables written by one run; ``drop`` removes one of them once nothing reads it any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = new_folder(self.spark, name)
        df.write.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(back)] = (back, path)
        return back

    def drop(self, df: DataFrame) -> None:
        """Remove the files of a table that this object wrote."""
        _, path = self._made.pop(id(df))
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
