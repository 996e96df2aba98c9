"""Toxic passages of documents by maximum-scoring segments.

``lexicon`` learns from labelled documents how much more often a unit stands in toxic
ones: the log-odds ratio with a Dirichlet prior in proportion to the unit's share of all
labelled documents.  Copies of one text count as one document, or their every word would
look toxic with them.  Units are words and the first letters of words, so that inflected
forms count together.  Only units whose ratio is large and significant are kept; every other word
scores a small loss.

``score`` finds in one pass over a text every maximal segment, that is every stretch
whose total no longer or shorter stretch around it beats.  By extreme-value statistics a
clean text of n words has a segment of S or more with probability
``1 - exp(-K n exp(-decay S))``.  Segments below the significance level are toxic
passages.  A document's score is the probability that a clean text has no segment as
high as its best.

Defined results for odd input: a null or empty text scores 0 and has no passages;
repeated rows score alike; with no toxic or no clean labels there is no lexicon and all
score 0; a table without rows gives a result without rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

PRIOR_DOCUMENTS = 50.0
SIGNIFICANT = 3.0
LEAST_ODDS = 1.5
PREFIX = 4
LOSS = 0.05
LEVEL = 0.05
K = 0.1
LABELLED_ROWS = 1_000_000
"""Labels used at most, chosen by a hash of their ids."""
_WORD = re.compile(r"[^\W\d_]+")


def _units(text):
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")
    return F.array_distinct(F.concat(found, F.transform(
        F.array_distinct(F.transform(found, lambda w: F.substring(w, 1, PREFIX))), lambda w: F.concat(w, F.lit("*")))))


def _identity(text):
    """The smallest hash of three words in a row, which copies and near copies mostly share."""
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")
    last = F.greatest(F.size(found) - 3, F.lit(0))
    return F.transform(F.array(found), lambda w: F.array_min(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))))[0]


def lexicon(docs: DataFrame, labels: DataFrame, doc: str = "doc_id", text: str = "text",
            label: str = "toxic") -> dict[str, tuple[float, float]]:
    """Significant units: log-odds ratio, and share of clean documents with the unit.

    A unit of first letters ends in ``*``.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc).isNotNull()).groupBy(F.col(doc).alias("_doc"))
              .agg(F.max(label).alias("_toxic")).orderBy(F.xxhash64("_doc")).limit(LABELLED_ROWS))
    labelled = (docs.where(F.col(text).isNotNull()).select(F.col(doc).alias("_doc"), F.col(text).alias("_text"))
                .join(F.broadcast(chosen), "_doc"))
    ids = labelled.select("_doc", "_toxic", _identity(F.col("_text")).alias("_same"))
    weights = (ids.join(ids.groupBy("_same").agg(F.count(F.lit(1)).alias("_n")), "_same")
               .groupBy("_doc").agg(F.min(1 / F.col("_n")).alias("_weight")))
    rows = (labelled.join(F.broadcast(weights), "_doc")
            .select("_toxic", "_weight", _units(F.col("_text")).alias("_units")))
    # The empty unit stands for the document itself.
    toxic = F.col("_toxic") * F.col("_weight")
    counts = cut_lineage(
        rows.select("_toxic", "_weight", F.explode(F.array_append("_units", F.lit(""))).alias("unit")).groupBy("unit")
        .agg(F.sum(toxic).alias("a"), F.sum(F.col("_weight") - toxic).alias("b")).where("a > 1"))
    total = counts.where("unit = ''").first()
    if total is None or not total.b:
        return {}
    prior = PRIOR_DOCUMENTS * (F.col("a") + F.col("b")) / (total.a + total.b)
    a, b = F.col("a") + prior, F.col("b") + prior
    odds = (F.log(a / (total.a + PRIOR_DOCUMENTS - F.col("a")))
            - F.log(b / (total.b + PRIOR_DOCUMENTS - F.col("b"))))
    found = (counts.where("unit <> ''").select("unit", odds.alias("odds"), (b / (total.b + PRIOR_DOCUMENTS)).alias("p"),
                                                F.sqrt(1 / a + 1 / b).alias("sd"))
             .where(F.col("odds") > F.greatest(F.lit(LEAST_ODDS), SIGNIFICANT * F.col("sd"))))
    return {r.unit: (r.odds, r.p) for r in found.collect()}


def decay(units: dict[str, tuple[float, float]], words: float = 300.0) -> float:
    """The rate at which high segments get rare in clean texts: the root of E[exp(rate * score)] = 1."""
    gains = np.array([v[0] for v in units.values()])
    shares = np.array([v[1] for v in units.values()]) / words
    rest = max(0.0, 1 - shares.sum())
    mean = lambda t: (shares * np.exp(t * gains)).sum() + rest * math.exp(-t * LOSS) - 1
    low, high = 1e-3, 1.0
    if not len(gains) or mean(low) >= 0:
        return low
    while mean(high) < 0 and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if mean(mid) < 0 else (low, mid)
    return low


def segments(gains: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal segments ``(first, last, total)`` given the positions and scores of the words that gain.

    Words between them lose ``LOSS`` each.  This is the linear-time scan of Ruzzo and Tompa.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before it, total after it
    total, at = 0.0, -1
    for place, gain in gains:
        total -= LOSS * (place - at - 1)
        first, left, right = place, total, total + gain
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= right:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, left, right))
        total, at = total + gain, place
    return [(a, b, right - left) for a, b, left, right in found]


def score(docs: DataFrame, units: dict[str, tuple[float, float]], doc: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``doc``, ``score`` and ``passages`` (first and last character of each, end exclusive) of every row."""
    gains = {u: v[0] for u, v in units.items()}
    rate = decay(units)

    def one(body: str) -> tuple[float, list[dict]]:
        hits, n, places = [], 0, []
        for n, m in enumerate(_WORD.finditer(body), 1):
            w = m[0].lower()
            gain = max(gains.get(w, 0.0), gains.get(w[:PREFIX] + "*", 0.0))
            if gain:
                hits.append((n - 1, gain))
                places.append((n - 1, m.start(), m.end()))
        if not hits:
            return 0.0, []
        starts, ends = {p: a for p, a, _ in places}, {p: b for p, _, b in places}
        found = [(a, b, -math.expm1(-K * n * math.exp(-rate * s))) for a, b, s in segments(hits)]
        return 1 - min(p for *_, p in found), [{"start": starts[a], "end": ends[b]} for a, b, p in found if p <= LEVEL]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            scores, passages = zip(*map(one, (t.as_py() or "" for t in batch.column("_text"))), strict=True) \
                if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(scores, pa.float64()),
                                              pa.array(passages, passage)], names=["doc", "score", "passages"])

    own = docs.select(F.col(doc).alias("_doc"), F.col(text).alias("_text"))
    return own.mapInArrow(run, f"doc {own.schema['_doc'].dataType.simpleString()}, score double, "
                               "passages array<struct<start: int, end: int>>").withColumnRenamed("doc", doc)
