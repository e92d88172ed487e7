"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, partitions: int | None = None, key: str | None = None
) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``, as scanned.

    A caller that knows a table to be stored in too few splits for its work can ask for
    a number of ``partitions``, dealt by ``key`` if given.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if partitions is None:
        return df
    return df.repartition(partitions, key) if key else df.repartition(partitions)
