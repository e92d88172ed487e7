"""Stored tables that are brought up to date by writing their next version.

A version lies in its own folder, ``<path>/version=<n>/<part>``, and becomes current when
its number is added to the small ``<path>/commits`` table, which happens last.  A write
that stops halfway therefore changes nothing for readers, and is written again under the
same number.  Earlier versions are left in place for readers that still use them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, path: str) -> int | None:
    """Number of the last version that was written completely, None before the first."""
    commits = read_if_present(spark, f"{path}/commits", "version bigint")
    return None if commits is None else commits.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, path: str, version: int, part: str) -> DataFrame:
    """One part of a stored version."""
    return spark.read.parquet(f"{path}/version={version}/{part}")


def write_version(spark: SparkSession, path: str, version: int, **parts: DataFrame) -> None:
    """Write all parts of a version, then make it the current one."""
    for part, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{path}/version={version}/{part}")
    spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{path}/commits")
