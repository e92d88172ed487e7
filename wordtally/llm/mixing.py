"""Mixing sources to target weights by nested hash thresholds.

Every document gets a fixed hash of its id.  A source takes each of its documents a
whole number of times and once more if the hash lies below the source's threshold.
The threshold comes from histograms: word counts are summed by source and hash bucket,
the bucket in which the budget runs out is divided again, and so on, so no rows are
sorted and only sums travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.tables import keep, read

WORD = r"[^\x20\x09-\x0D]+"
# The hash has four digits of 15 bits; each level of histograms settles one digit.
DIGIT_BITS = 15
DIGITS = 4


def word_total(text: str | Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(WORD)), F.lit(0)).cast("bigint")


def draw(doc_id: str | Column) -> Column:
    """The document's place in the draw: 60 bits of a hash of its id."""
    return F.xxhash64(doc_id).bitwiseAND(F.lit((1 << DIGITS * DIGIT_BITS) - 1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """``(source, source_size, target)``: the words each source should give.

    Sources in code point order (null last) take the weights in turn.  Together they
    get ``share`` times all words, but none more than ``max_repeats`` times its own;
    what a full source leaves is shared among the others by weight.  That is one
    common level ``words per weight``, found from running sums over the sources in the
    order in which they fill up.  The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    filled = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.lit(float(share)) * F.sum("source_size").over(everything)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(rest))
    )
    # Up to the first source that does not fill up, the level at each source is at
    # least its own filling point; from there on the first such level holds for all.
    open_level = F.min(F.when(F.col("_level") < F.col("_full_at"), F.struct("_full_at", "source", "_level")))
    level = F.coalesce(open_level.over(everything)["_level"], F.lit(float("inf")))
    target = F.when(F.col("_full_at") <= level, F.col("_cap")).otherwise(level * F.col("_weight"))
    return sources.select("source", "source_size", target.alias("target"))


def mixing_plan(
    sizes: DataFrame, *, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """``(source, source_size, target, whole, below)``: how often each source takes a document.

    ``sizes`` has ``source, draw, size``.  A document is taken ``whole`` times, and
    once more if its draw is less than ``below``.  The last bucket holds the rows of
    one draw only; it is taken if that brings the source nearer to its target.
    Sources without words get zeros.
    """
    size, target = F.col("source_size"), F.col("target")
    whole = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("int")
    bounds = (
        source_targets(sizes, weights, share, max_repeats)
        .withColumn("whole", whole)
        .withColumn("_need", target - F.col("whole") * size)
        .withColumn("_prefix", F.lit(0).cast("bigint"))
        .withColumn("_last", F.lit(0).cast("bigint"))
    )
    carried = ["source_size", "target", "whole"]
    for digit in range(DIGITS):
        shift = DIGIT_BITS * (DIGITS - 1 - digit)
        rows = sizes.select(F.col("source").alias("_source"), "draw", F.col("size").alias("_size"))
        inside = F.shiftright("draw", shift + DIGIT_BITS) == F.col("_prefix")
        buckets = (
            bounds.join(rows, F.col("source").eqNullSafe(F.col("_source")) & inside, "inner")
            .groupBy("source", F.shiftright("draw", shift).alias("_bucket"))
            .agg(F.sum("_size").alias("_last"), *[F.first(c).alias(c) for c in [*carried, "_need"]])
        )
        upto = Window.partitionBy("source").orderBy("_bucket")
        row = F.struct("_bucket", "_last", "_upto", "_need", *carried)
        beyond = F.when(F.col("_upto") > F.col("_need"), F.col("_bucket"))
        # One row per source: the bucket in which the budget runs out.
        edge = F.coalesce(F.min_by(row, beyond), F.max_by(row, "_bucket"))
        bounds = (
            buckets.withColumn("_upto", F.sum("_last").over(upto))
            .groupBy("source")
            .agg(edge.alias("_e"))
            .select(
                "source",
                *[F.col(f"_e.{c}").alias(c) for c in carried],
                (F.col("_e._need") - F.col("_e._upto") + F.col("_e._last")).alias("_need"),
                F.col("_e._bucket").alias("_prefix"),
                F.col("_e._last").alias("_last"),
            )
        )
    nearer = (F.col("_need") * 2 >= F.col("_last")) & (F.col("_need") > 0)
    return bounds.select("source", *carried, (F.col("_prefix") + nearer.cast("bigint")).alias("below"))


def copies(draw_column: str | Column) -> Column:
    """Times a document is taken under its source's row of the plan."""
    col = F.col(draw_column) if isinstance(draw_column, str) else draw_column
    return F.coalesce(F.col("whole") + (col < F.col("below")).cast("int"), F.lit(0))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, draw, size)``, written once: later steps do not read the texts."""
    return keep(docs.select("doc_id", "source", draw("doc_id").alias("draw"), word_total("text").alias("size")), "sizes")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the plan's columns of their source (null where the source has no words)."""
    plan = plan.withColumnRenamed("source", "_plan_source")
    return rows.join(plan, rows["source"].eqNullSafe(plan["_plan_source"]), "left").drop("_plan_source")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, columns unchanged.

    Needs ``doc_id, source, text``.  Rows that repeat a ``doc_id`` share one draw and
    are taken alike.  Null ids share a draw too.  See ``mixing_plan`` for the options.
    """
    plan = mixing_plan(document_sizes(docs), **options)
    own = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("source"), draw("doc_id").alias("_draw"))
    times = with_plan(own, plan).select("_doc", copies("_draw").alias("_copies")).where(F.col("_copies") > 0)
    return times.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_doc.*")


def mixed_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents at weights 3, 1, 2 takes from each of them.

    ``(doc_id, size, source_size, target, taken)``: the document's words, its source's
    words and target, and the words taken, repeats counted.
    """
    sizes = document_sizes(read(spark, data_dir, "documents"))
    return with_plan(sizes, mixing_plan(sizes)).select(
        "doc_id",
        "size",
        F.coalesce("source_size", F.lit(0)).cast("bigint").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("size") * copies("draw")).cast("bigint").alias("taken"),
    )
