"""Fixed phrases of a corpus, mined from a weighted de Bruijn graph.

The nodes of the graph are word pairs, its edges three words in a row, weighted by how
often they occur.  Only edges are counted in the texts.  What flows out of a node, with the
places where a piece of text ends there, is the count of its pair, and what flows out of
all nodes with the same first word is the count of that word.  In the graph of frequent
edges, nodes with one way in and one way out are merged into paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import keep, read
from wordtally.operators.numbering import top_per_group

LEAST_COUNT = 10
# A pair gives way to a longer phrase that has this percentage of its occurrences.
INSIDE_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
# The best phrases of a language are sought in so many parts before they meet.
RANKED_PARTS = 64

PIECE_ENDS = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
# Different edges that a task counts before it hands them on.
COUNTED_TOGETHER = 400_000
# Pairs that make up a hundredth of a small sample are dealt over this many tasks.
SAMPLED_SHARE, HOT_SHARE, HOT_PARTS = 0.01, 0.01, 64


def text_edges(docs: DataFrame) -> DataFrame:
    """``(edge, n)``: edges of the texts, counted task by task.

    Every word starts one edge: the language, it and the two words behind it, joined by
    spaces.  Words behind the end of a piece are empty, and the language is URL-encoded, so
    it has no spaces of its own.  One string takes about a third less room in the shuffle
    than a column for each part.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                every = zip(found.keys(), found.values())
                while part := list(islice(every, 50_000)):
                    edge, n = zip(*part)
                    edge = pc.binary_join_element_wise(quote(lang, safe=""), pa.array(edge, pa.binary()).cast(pa.string()), " ")
                    yield pa.RecordBatch.from_arrays([edge, pa.array(n, pa.int64())], names=["edge", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = counts.setdefault(lang, Counter())
                for piece in PIECE_ENDS.split(text.as_py().lower()):
                    if words := piece.split():
                        found.update(map(b" ".join, zip(words, [*words[1:], b""], [*words[2:], b"", b""])))
                if sum(map(len, counts.values())) >= COUNTED_TOGETHER:
                    yield from counted()
        yield from counted()

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))
    return rows.mapInArrow(edges, "edge string, n bigint")


def node_of_edge() -> Column:
    """Language and first two words of ``edge``; at the end of a piece the second is empty."""
    return F.substring_index("edge", " ", 3)


def hot_nodes(docs: DataFrame) -> list[str]:
    """Nodes with so many edges that one task should not get them all; at most a hundred.

    They are looked for in a sample.  It decides only where edges are counted.
    """
    counts = text_edges(docs.sample(SAMPLED_SHARE, seed=1)).groupBy(node_of_edge().alias("node")).agg(F.sum("n").alias("n"))
    counts = keep(counts, "sampled-nodes")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r.node for r in counts.where(F.col("n") >= HOT_SHARE * total).select("node").collect()]


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of one to three words that occur ``least`` times.

    The empty phrase stands for all words of a language, however few.
    """
    # Hot nodes fall into parts; the edges of any other one meet in one task.  No edge has an
    # empty node; with it in the list, Spark can't drop the part as constant if no node is hot.
    part = F.when(node_of_edge().isin("", *hot_nodes(docs)), F.pmod(F.hash("edge"), F.lit(HOT_PARTS)))
    edges = text_edges(docs).repartition(node_of_edge(), part)
    # Both aggregates read the same shuffle, for which they need the same columns and no filter below.
    whole = F.when(~F.col("edge").endswith(" "), F.col("n"))
    longest = edges.groupBy(node_of_edge(), part, "edge").agg(F.sum(whole).alias("n")).where(F.col("n") >= least)
    flow = edges.groupBy(node_of_edge().alias("node"), part.alias("part")).agg(F.sum("n").alias("n"))
    # Rare pairs stay behind; the parts of a hot one still have to be added.
    lang, first = F.substring_index("node", " ", 1), F.substring_index("node", " ", 2)
    pair = F.when(~F.col("node").endswith(" ") & (F.col("part").isNotNull() | (F.col("n") >= least)), F.col("node"))
    shorter = flow.select(F.explode(F.array(F.concat(lang, F.lit(" ")), first, pair)).alias("edge"), "n").where("edge IS NOT NULL")
    every = longest.select("edge", "n").union(shorter).groupBy("edge").agg(F.sum("n").alias("n"))
    lang = F.substring_index("edge", " ", 1)
    named = every.select(F.url_decode(lang).alias("lang"), F.substr(F.col("edge"), F.length(lang) + 2).alias("phrase"), "n")
    return keep(named.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrase-counts")


def _chained(edges: DataFrame) -> DataFrame:
    """``edges`` with ``head``, the first edge of their path, and ``steps``, their place in it.

    Each round doubles the stretch that an edge looks back.  Edges that run in a circle
    have no first one; each of them is a path by itself.
    """

    def once(node: str) -> DataFrame:
        """The nodes that a single edge has as its source or target, and that edge."""
        found = edges.groupBy("lang", F.col(node).alias("node")).agg(F.count(F.lit(1)).alias("n"), F.min("phrase").alias("edge"))
        return found.where("n = 1").select("lang", "node", F.col("edge").alias(node))

    inner = once("source").join(once("target"), ["lang", "node"])
    before = inner.select("lang", F.col("source").alias("phrase"), F.col("target").alias("head"))
    linked = edges.join(before, ["lang", "phrase"], "left")
    own = F.coalesce("head", "phrase")
    chains = keep(linked.select("lang", "phrase", "n", own.alias("head"), F.col("head").isNotNull().cast("bigint").alias("steps"), F.lit(True).alias("moves")), "phrase-paths")
    for _ in range(chains.count().bit_length() + 1):
        if chains.where("moves").isEmpty():
            return chains
        back = chains.select("lang", F.col("phrase").alias("head"), F.col("head").alias("_head"), F.col("steps").alias("_steps"))
        further = chains.join(back, ["lang", "head"])
        steps = F.col("steps") + F.col("_steps")
        chains = keep(further.select("lang", "phrase", "n", F.col("_head").alias("head"), steps.alias("steps"), (F.col("_steps") > 0).alias("moves")), "phrase-paths")
    circle = F.col("moves")
    return chains.withColumns({"head": F.when(circle, F.col("phrase")).otherwise(F.col("head")), "steps": F.when(circle, 0).otherwise(F.col("steps"))})


def phrase_paths(counts: DataFrame) -> DataFrame:
    """``(lang, words, counts)``: the frequent edges, merged where only one way leads on.

    ``counts`` has the count of every three words in a row, so a path of ``m`` words has
    ``m - 2`` of them.  Long paths are passages that texts share.
    """
    parts = F.split("phrase", " ")
    three = counts.where(F.size(parts) == 3)
    edges = three.select("lang", "phrase", "n", F.substring_index("phrase", " ", 2).alias("source"), F.substring_index("phrase", " ", -2).alias("target"))
    paths = _chained(keep(edges, "phrase-edges")).groupBy("lang", "head").agg(F.sort_array(F.collect_list(F.struct("steps", "phrase", "n"))).alias("edges"))
    added = F.transform("edges", lambda e: F.substring_index(e["phrase"], " ", -1))
    return paths.select("lang", F.concat(F.slice(F.split("head", " "), 1, 2), added).alias("words"), F.col("edges.n").alias("counts"))


def collocations(
    docs: DataFrame, *, least: int = LEAST_COUNT, inside_percent: int = INSIDE_PERCENT, top: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """The phrases of two or three words whose words most belong together, per language.

    ``(lang, rank, phrase, a, l, r, n, score)``: ``a`` occurrences of the phrase among ``n``
    words, ``l`` and ``r`` of the two parts it falls into most easily, and
    ``1000000 * a * a / (l * r)``.  Phrases never cross punctuation or lines.  A pair is
    left out where a phrase of three words accounts for ``inside_percent`` of it.  Texts
    without language count as ``und``, null texts as empty; repeated rows all count.
    """
    counts = phrase_counts(docs, least)
    paths = keep(phrase_paths(counts), "phrase-paths")
    at = F.sequence(F.lit(1), F.size("counts"))
    three = F.transform(at, lambda i: F.struct(F.concat_ws(" ", F.slice("words", i, 3)).alias("phrase"), F.col("counts")[i - 1].alias("a")))
    # A pair inside a path has both of its longer phrases there.
    around = F.transform(
        F.sequence(F.lit(1), F.size("counts") + 1),
        lambda i: F.struct(F.concat_ws(" ", F.slice("words", i, 2)).alias("phrase"), F.array_max(F.slice("counts", F.greatest(i - 1, F.lit(1)), F.when((i > 1) & (i <= F.size("counts")), 2).otherwise(1))).alias("longer")),
    )
    longer = paths.select("lang", F.inline(around)).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    pairs = counts.where(F.size(F.split("phrase", " ")) == 2).withColumnRenamed("n", "a").join(longer, ["lang", "phrase"], "left")
    stands = F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    found = pairs.where(stands).select("lang", "phrase", "a").union(paths.select("lang", F.inline(three)))

    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(k.alias("k"), F.concat_ws(" ", F.slice(words, F.lit(1), k)).alias("first"), F.concat_ws(" ", F.slice(words, k + 1, F.size(words))).alias("rest")))
    first, rest = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cut = found.select("lang", "phrase", "a", F.inline(cuts)).join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    exact = cut.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * (a * a), "below": l * r})
    loosest = exact.select("lang", "phrase", "a", F.struct(F.expr("above div below").alias("score"), "k", "l", "r").alias("cut")).groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    # Spark cuts groups before a shuffle only for small limits, so a language is ranked in parts first.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    dealt = loosest.select("lang", "phrase", "a", "cut.*", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS)).alias("part"))
    best = top_per_group(top_per_group(dealt, ["lang", "part"], order, top).drop("rank", "part"), ["lang"], order, top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of each language of the documents (see ``collocations``)."""
    return collocations(read(spark, data_dir, "documents").select("lang", "text"))
