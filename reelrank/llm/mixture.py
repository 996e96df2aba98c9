"""Mixing the sources of a corpus to target weights by repeating or thinning documents.

Each source has a target number of words.  Its rate is the target over the words
it has.  Every document is taken ``floor(rate)`` times, and once more with
probability equal to the rate's fraction, drawn from a hash of its id.  So a run
repeated gives the same mix, and no row moves between machines to be drawn.

Defined results for odd input: a null source is a source of its own and comes last
in the order of sources; a null or empty text has size 0 and is taken like the
others; rows with one id get the same draw; a table without rows gives a mix
without rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.words import uniform, word_count
from reelrank.session import cut_lineage

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_RATE = 2
SEED = 20240601
BROADCAST_SOURCES = 100_000


def source_targets(sized: DataFrame, source: str = "source", size: str = "size", weights: tuple = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_rate: float = MAX_RATE) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` of each source.

    ``weights`` go round over the sources in code-point order, nulls last.  All
    targets together are ``total_share`` of all words.  No target exceeds
    ``max_rate`` times its source; what such a source can't take goes to the others
    by weight.

    Every target is the smaller of its limit and ``level * weight`` for one common
    level.  With the sources in order of limit over weight, those at their limit
    come first, and the level is the largest of what would be left per unit of
    weight after each of them.  The windows run over one row per source.
    """
    sums = sized.groupBy(source).agg(F.sum(size).alias("source_size"))
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    ring = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sums.withColumn("_w", F.get(ring, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("_cap", max_rate * F.col("source_size").cast("double")))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("_cap") / F.col("_w"), F.col(source).asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("_total", total_share * F.sum("source_size").over(everything))
            .withColumn("_weights", F.sum("_w").over(everything))
            .withColumn("_rest", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                        / (F.col("_weights") - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))))
    level = F.max("_rest").over(everything)
    return (rows.withColumn("target", F.least("_cap", level * F.col("_w")))
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
            .select(source, "source_size", "target", "rate"))


def draw(docs: DataFrame, doc: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED,
         carry: Column | None = None, **targets) -> DataFrame:
    """``doc``, ``size``, ``source_size``, ``target``, and ``copies``: how often the mix takes each row of ``docs``.

    ``carry`` is kept as the column ``carried``.
    """
    carried = [] if carry is None else [carry.alias("carried")]
    sized = docs.select(F.col(doc).alias("_doc"), F.col(source).alias("_from"), word_count(F.col(text)).alias("size"),
                        *carried)
    sources = cut_lineage(source_targets(sized, "_from", "size", **targets)).withColumnRenamed("_from", "_source")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    joined = sized.join(sources, F.col("_from").eqNullSafe(F.col("_source")))
    whole = F.floor("rate")
    extra = (uniform(F.col("_doc"), seed=seed) < F.col("rate") - whole).cast("int")
    return (joined.withColumn("copies", (whole + extra).cast("int")).drop("rate", "_from", "_source")
            .withColumnRenamed("_doc", doc))


def mix(docs: DataFrame, doc: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, with its own columns."""
    drawn = draw(docs, doc, text, source, carry=F.struct(*[F.col(c) for c in docs.columns]), **options)
    return drawn.select("carried", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("carried.*")
