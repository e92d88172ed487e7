"""Stream sources and the per-batch count log used as an upsert table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.operators.counts import checked_sum, spread_counts
from wordtally.sinks.versions import current_version, read_version, write_version


def table_stream(spark: SparkSession, data_dir: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``<data_dir>/<name>.parquet`` (a file or a folder of files) as a stream.

    New files appearing under a table folder become new micro-batches.  The name is
    written as a one-element glob so that a table stored as a single file is
    accepted as well as a folder.
    """
    path = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch_counts(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's partial counts under ``path/batch_id=<batch_id>``.

    Overwriting the batch's own folder makes a replay after a restart idempotent.
    """
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _totals_path(path: str) -> str:
    return f"{path.rstrip('/')}-totals"


def _unfolded(spark: SparkSession, path: str, keys: Sequence[str], cnt: str) -> tuple[DataFrame, int | None]:
    """Folded totals plus the batches logged since, and the number of the last folded batch."""
    folded = current_version(spark, _totals_path(path))
    log = spark.read.parquet(path)
    if folded is None:
        return log.select(*keys, cnt), None
    newer = log.where(F.col("batch_id") > folded).select(*keys, cnt)
    return read_version(spark, _totals_path(path), folded, "totals").select(*keys, cnt).unionByName(newer), folded


def read_counts_log(spark: SparkSession, path: str, keys: Sequence[str], cnt: str = "cnt") -> DataFrame:
    """Current totals of a count log: one row per key, from the folded table and later batches."""
    rows, _ = _unfolded(spark, path, keys, cnt)
    return spread_counts(rows, *keys).groupBy(*keys).agg(checked_sum(cnt).cast("bigint").alias(cnt))


def fold_counts(spark: SparkSession, path: str, keys: Sequence[str], batch_id: int, cnt: str = "cnt") -> None:
    """Merge all batches up to ``batch_id``, the newest one, into the table of totals.

    The table then holds one row per key, and readers skip the folders of the merged
    batches.  A replayed batch that was merged before is not merged again.
    """
    rows, folded = _unfolded(spark, path, keys, cnt)
    if folded is None or folded < batch_id:
        totals = spread_counts(rows, *keys).groupBy(*keys).agg(checked_sum(cnt).cast("bigint").alias(cnt))
        write_version(spark, _totals_path(path), batch_id, totals=totals)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    *,
    batch_writer: Callable[[DataFrame, int], None] | None = None,
    sink_path: str | None = None,
) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source yields.

    Either ``batch_writer`` (called per micro-batch) or ``sink_path`` (an
    exactly-once Parquet file sink in append mode) receives the rows.  Progress is
    kept in ``checkpoint``; running again with the same checkpoint resumes after
    the last committed batch.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_writer is not None:
        query = writer.foreachBatch(batch_writer).outputMode("append").start()
    elif sink_path is not None:
        query = writer.format("parquet").outputMode("append").option("path", sink_path).start()
    else:
        raise ValueError("give batch_writer or sink_path")
    query.awaitTermination()
    return query
