"""Quality rules for documents: per-text measures and lines repeated across a host's documents.

``measure`` computes the measures of each text alone.  ``repeated_lines`` finds
the lines that many documents of one host carry (menus, notices, licence
lines), and ``judge`` rejects a document that keeps too little text without
them.  ``strip_repeated_lines`` takes those lines out of the texts, and ``keep_good``
does both.

Short lines such as closing braces and headings stand in many documents by nature.  So
lines count as boilerplate only where they stand together with ten words or more: blank
lines aside, nothing else may lie between them.  Any others stay where they are.

Copies of one document share every line, which says nothing about boilerplate.  So a
line counts once for all documents that are near copies of each other as a whole, and is
repeated if enough different documents are left.  Copied articles are left to the
near-duplicate step.  Near copies are told by sketches: the smallest hashes of a text's
word runs.  Only texts with a line in many documents need one.

Defined results for odd input: a null or empty text has no words, fails the base
rules and is rejected; a null host is a host of its own; repeated rows are each
returned, with equal verdicts, and do not change what is removed; a table without
rows gives a result without rows.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import once
from reelrank.llm.graphs import components
from reelrank.llm.words import BLANKS, UPPER, words
from reelrank.session import cut_lineage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"

LINE_LIMIT = 25
LINE_SHARE = 1e-4
"""A line is repeated in more different documents of a host than the limit, and than this share of them."""
RUN_WORDS = 10
"""Repeated lines go only where so many of their words stand together; single signs are no words here."""
LED_ROWS = 1000
"""A text that more others are compared with is sent to several tasks."""
SKETCH = 128
"""Hashes in the sketch of a text."""
LEADS = 32
"""So many of them lead to texts to compare with."""
NEAR = 0.7
"""Texts that share this part of their word runs are near copies."""
BROADCAST_ROWS = 1_000_000
MIN_LEFT = 0.2
"""A document that keeps a smaller share of its characters without repeated lines is depleted."""


def _repeated_words(word_array: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the array.

    A filter on the result may put the expression of the array in its place, so it is evaluated
    once here and not for every window.
    """
    def windows(ws: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(ws) - WINDOW),
                           lambda i: F.xxhash64(F.slice(ws, i + 1, WINDOW)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                             | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        def span(p: Column) -> Column:
            # each window adds its words up to the start of the next one
            return F.aggregate(F.transform(p, lambda x, j: F.least(
                F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)

        return once(once(ordered, starts), span)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return once(word_array, lambda ws: F.when(F.size(ws) > WINDOW, once(windows(ws), count)).otherwise(0)).cast("long")


def _repeated_line_count(text: Column) -> Column:
    def count(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    with_word = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return once(with_word, count).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text and ``base_failed``."""
    t = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_words", words(F.col(text)))
    out = out.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.when(t.rlike(f"[{SYMBOLS}]"), F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).otherwise(0)
        .cast("long").alias("n_symbols"),
        _repeated_line_count(F.col(text)).alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"))
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _bare_lines(text: Column) -> Column:
    """The lines of a text without regard to case, digits and white space."""
    digits = "0123456789"
    blanks = BLANKS.replace("\n", "")  # no counterpart, so deleted
    return F.split(F.translate(text, UPPER + digits + blanks, UPPER.lower() + "0" * len(digits)), "\n")


def _lines(docs: DataFrame, doc: str, text: str, host: str) -> DataFrame:
    """A row for each distinct line of each document: text hash, host, line hash and characters."""
    lines = F.transform(_bare_lines(F.col(text)), lambda x: F.struct(
        F.xxhash64(x).alias("line"), F.length(x).alias("chars")))
    return (docs.where(F.col(text).isNotNull())
            .select(F.col(doc).alias("_doc"), F.xxhash64(text).alias("_text"), F.col(host).alias("_host"),
                    F.explode(F.array_distinct(F.filter(lines, lambda x: x["chars"] > 0))).alias("_x"))
            .select("_doc", "_text", "_host", F.col("_x.line").alias("_line"), F.col("_x.chars").alias("_length")))


def _small(table: DataFrame) -> DataFrame:
    """``table``, which is sent to the texts as long as it is small, so that the texts need not move."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _sketch(text: Column) -> Column:
    """The smallest hashes of a text's runs of five words, in order."""
    def runs(ws: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - WINDOW, F.lit(0))),
                           lambda i: F.xxhash64(F.slice(ws, i + 1, WINDOW)))

    return F.slice(F.sort_array(F.array_distinct(once(words(text), runs))), 1, SKETCH)


def _near_copies(texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the texts that have near copies, from ``node`` and ``sketch``.

    A text is compared with the first text of each hash that leads somewhere, not with all of them.
    """
    leads = texts.select("node", F.explode(F.slice("sketch", 1, LEADS)).alias("hash"))
    firsts = leads.groupBy("hash").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = cut_lineage(leads.join(firsts, "hash").where("node <> first").select("node", "first").distinct())
    copies = (F.floor(F.count(F.lit(1)) / LED_ROWS) + 1).alias("copies")
    hot = _small(pairs.groupBy("first").agg(copies).where("copies > 1"))
    copies = F.coalesce("copies", F.lit(1))
    pairs = pairs.join(hot, "first", "left").withColumn("part", F.pmod(F.xxhash64("node"), copies)).drop("copies")
    other = texts.select(F.col("node").alias("first"), F.col("sketch").alias("other")).join(hot, "first", "left")
    other = other.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).drop("copies")

    def shared(least: Column) -> Column:
        both = F.array_intersect(F.array_intersect("sketch", "other"), least)
        return F.size(both) >= NEAR * F.size(least)

    least = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    near = pairs.join(texts, "node").join(other, ["first", "part"]).where(once(least, shared))
    return components(near.select(F.col("node").alias("a"), F.col("first").alias("b")))


def _repeated(docs: DataFrame, doc: str, text: str, host: str, limit: int) -> tuple[DataFrame, DataFrame]:
    """The lines in more than ``limit`` documents of a host, where they stand, and those of them that are repeated."""
    sizes = docs.groupBy(F.col(host).alias("_h")).agg((F.count(F.lit(1)) * LINE_SHARE).alias("least"))
    lines = _lines(docs, doc, text, host)
    same_line = F.col("_host").eqNullSafe(F.col("_h")) & (F.col("_line") == F.col("_l"))
    often = lines.groupBy(F.col("_host").alias("_h"), F.col("_line").alias("_l")).count().where(F.col("count") > limit)
    hits = cut_lineage(lines.join(_small(often.drop("count")), same_line).drop("_h", "_l"))
    texts = (docs.select(F.xxhash64(text).alias("node"), F.col(text).alias("_body"))
             .join(_small(hits.select(F.col("_text").alias("node")).distinct()), "node", "left_semi")
             .select("node", _sketch(F.col("_body")).alias("sketch"))
             .groupBy("node").agg(F.first("sketch").alias("sketch")))
    copies = _near_copies(cut_lineage(texts)).withColumnRenamed("node", "_text")
    places = hits.select("_host", "_line", "_text").distinct().join(copies, "_text", "left")
    found = (places.select("_host", "_line", F.coalesce("root", "_text").alias("_different")).distinct()
             .groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("n_documents")).where(F.col("n_documents") > limit)
             .join(_small(sizes), F.col("_host").eqNullSafe(F.col("_h"))).where("n_documents > least").drop("_h", "least"))
    return hits, cut_lineage(found)


def repeated_lines(docs: DataFrame, doc: str = "doc_id", text: str = "text", host: str = "source",
                   limit: int = LINE_LIMIT) -> DataFrame:
    """``_host``, ``_line`` (hash) and ``n_documents`` (different ones) of the lines above the limit."""
    return _repeated(docs, doc, text, host, limit)[1]


def _stripped(docs: DataFrame, doc: str, text: str, host: str, limit: int) -> DataFrame:
    """For each document with repeated lines: their hashes."""
    hits, found = _repeated(docs, doc, text, host, limit)
    found = found.select(F.col("_host").alias("_h"), F.col("_line").alias("_l"))
    hit = hits.join(found, F.col("_host").eqNullSafe(F.col("_h")) & (F.col("_line") == F.col("_l")))
    # A set, so that a repeated row brings each of its lines once.
    return hit.groupBy("_doc", "_text").agg(F.collect_set("_line").alias("_repeated"))


def _line_marks(text: Column, repeated: Column) -> Column:
    """For each line, whether it goes: it is repeated and stands among enough words of repeated lines."""
    def run(first: Column, end: Column) -> Column:
        return F.array(F.struct(first.alias("first"), end.alias("end")))

    def follow(s: Column, x: Column) -> Column:
        """``s`` holds the first line and the words of the run that lasts, and the long runs before it."""
        ended = F.when(s["words"] >= RUN_WORDS, F.concat(s["runs"], run(s["first"], x["i"]))).otherwise(s["runs"])
        state = lambda first, n, runs: F.struct(first.alias("first"), n.alias("words"), runs.alias("runs"))
        return (F.when(x["goes"], state(s["first"], s["words"] + x["words"], s["runs"]))
                .when(x["blank"], s).otherwise(state(x["i"] + 1, F.lit(0), ended)))

    def marks(lines: Column) -> Column:
        start = F.lit(0).cast("int")
        nothing = F.struct(start.alias("first"), start.alias("words"), F.slice(run(start, start), 1, 0).alias("runs"))
        runs = F.aggregate(lines, nothing, follow, lambda s: F.when(
            s["words"] >= RUN_WORDS, F.concat(s["runs"], run(s["first"], F.size(lines)))).otherwise(s["runs"]))
        return once(runs, lambda rs: F.transform(lines, lambda x: x["goes"] & F.exists(
            rs, lambda r: (r["first"] <= x["i"]) & (x["i"] < r["end"]))))

    seen = F.transform(_bare_lines(text), lambda x: F.array_contains(repeated, F.xxhash64(x)))
    lines = once(seen, lambda g: F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        i.alias("i"), F.coalesce(F.get(g, i), F.lit(False)).alias("goes"),
        F.size(F.filter(words(x), lambda w: F.length(w) > 1)).alias("words"),
        (F.btrim(x, F.lit(BLANKS)) == "").alias("blank"))))
    return once(lines, marks)


def _with_repeated(docs: DataFrame, found: DataFrame, doc: str, text_hash: Column) -> DataFrame:
    rows = docs.withColumn("_hash", text_hash)
    return (rows.join(found, F.col(doc).eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_text")), "left")
            .drop("_doc", "_text", "_hash"))


def judge(docs: DataFrame, doc: str = "doc_id", text: str = "text", host: str = "source",
          limit: int = LINE_LIMIT, min_left: float = MIN_LEFT) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``n_repeated_lines``, ``left_share`` and ``kept``."""
    return _judged(docs, _small(_stripped(docs, doc, text, host, limit)), doc, text, min_left).drop("_own")


def _judged(docs: DataFrame, found: DataFrame, doc: str, text: str, min_left: float = MIN_LEFT) -> DataFrame:
    """The verdicts, with the hash of each text as ``_own``."""
    own = docs.select(doc, text, F.xxhash64(text).alias("_own"))
    marked = _with_repeated(own, found, doc, F.col("_own"))
    chars = lambda marks: F.aggregate(F.transform(F.split(text, "\n"), lambda x, i: F.when(
        F.get(marks, i), F.length(F.array_join(words(x), ""))).otherwise(0)), F.lit(0), lambda a, x: a + x)
    out = once(_line_marks(F.col(text), F.col("_repeated")), lambda marks: F.struct(
        F.size(F.filter(marks, lambda m: m)).alias("lines"), chars(marks).alias("chars")))
    judged = measure(marked.withColumn("_out", F.when(F.col("_repeated").isNotNull(), out)).drop("_repeated"), text)
    left = 1 - F.coalesce("_out.chars", F.lit(0)) / F.greatest("word_chars", F.lit(1))
    return (judged.withColumn("n_repeated_lines", F.coalesce("_out.lines", F.lit(0)))
            .withColumn("left_share", left).withColumn("kept", ~F.col("base_failed") & (left >= min_left))
            .drop("_out", text))


def _without(docs: DataFrame, found: DataFrame, doc: str, text: str) -> DataFrame:
    marked = _with_repeated(docs, found, doc, F.xxhash64(text))
    rest = once(_line_marks(F.col(text), F.col("_repeated")), lambda marks: F.filter(
        F.split(text, "\n"), lambda x, i: ~F.get(marks, i)))
    stripped = F.when(F.col("_repeated").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n"))
    return marked.withColumn(text, stripped).select(*docs.columns)


def strip_repeated_lines(docs: DataFrame, doc: str = "doc_id", text: str = "text", host: str = "source",
                         limit: int = LINE_LIMIT) -> DataFrame:
    """``docs`` with the repeated lines taken out of every text."""
    return _without(docs, _small(_stripped(docs, doc, text, host, limit)), doc, text)


def keep_good(docs: DataFrame, doc: str = "doc_id", text: str = "text", host: str = "source",
              length: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` that pass the rules, without repeated lines; ``length``, if there, is that of the new text."""
    found = _small(_stripped(docs, doc, text, host, LINE_LIMIT))
    bad = _small(_judged(docs, found, doc, text).where(~F.col("kept"))
                 .select(F.col(doc).alias("_bad"), F.col("_own").alias("_bad_text")).distinct())
    good = docs.join(bad, F.col(doc).eqNullSafe(F.col("_bad")) & (F.xxhash64(text) == F.col("_bad_text")), "left_anti")
    out = _without(good, found, doc, text)
    if length not in docs.columns:
        return out
    return out.withColumn(length, F.length(text).cast(docs.schema[length].dataType))
