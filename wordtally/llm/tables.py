"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.session import new_output_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, as scanned."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there.

    Later steps start from the written rows: they survive lost executors, and
    whatever a task numbered or sampled stays as it was written.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
