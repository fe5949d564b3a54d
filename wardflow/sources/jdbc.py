"""Reading the warehouse directly over JDBC.

A source query runs on the database; Spark splits it into ``num_partitions`` range scans on
an integer column and reads times as ``timestamp_ntz`` (wall clock, no zone shift). Filters
on the returned DataFrame are pushed into the database's WHERE clause where the dialect
allows. A join is never pushed into a JDBC scan: restrict the rows to a cohort with a semi join
after the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for one source query (credentials go in ``extra`` or the URL)."""
    opts = {
        "url": url,
        "dbtable": f"({query}) src",
        "preferTimestampNTZ": "true",
        "fetchsize": str(fetch_size),
    }
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    opts.update(extra or {})
    return opts


def source_scan(spark: SparkSession, url: str, query: str, **kw) -> DataFrame:
    """Run ``query`` on the source database and return its rows as a DataFrame."""
    return spark.read.format("jdbc").options(**jdbc_options(url, query, **kw)).load()
