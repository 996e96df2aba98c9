"""Personal data in documents: fixed formats, and numbers judged by weak supervision.

E-mail and IP addresses, card numbers and phone numbers have fixed formats; ``PATTERNS``
and the checks beside them find these.  Other long numbers (identity, account and local
phone numbers) have none.  For them, labelers vote: one by format, one by a gazetteer of
prefixes, one by the word before.  Each may abstain.  Expectation-maximisation over the
counts of vote patterns estimates how far each labeler can be trusted, and so how likely
a number with given votes is personal.  These probabilities, as soft labels, train the
final classifier, a naive Bayes model on features of the span, which also judges numbers
on which all abstain.

All work on texts is done by column expressions.  What reaches the driver are counts per
vote pattern and per feature value, a few dozen rows at any corpus size.

Defined results for odd input: a null or empty text has no spans; repeated rows are each
returned; with no numbers to learn from, only fixed formats are found; a table without
rows gives a result without rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import once, prefix_sums

# Possessive quantifiers and the look-behinds keep the search linear on long runs of
# matching characters; they change no match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this has no match of the pattern.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
NUMBER = r"(?<![0-9A-Za-z])[0-9](?:[\x20().-]?[0-9]){6,24}+(?![0-9A-Za-z])"

# Words before a number that speak for and against personal data.
PERSONAL_WORDS = ["account", "acct", "call", "card", "cell", "contact", "fax", "iban", "id", "mobile", "passport",
                  "phone", "ssn", "tel", "telephone", "visa", "whatsapp"]
OTHER_WORDS = ["about", "chapter", "eur", "figure", "isbn", "issue", "no", "number", "order", "page", "part", "total",
               "usd", "version", "vol", "year"]
# First digits of payment cards by issuer.
CARD_PREFIXES = ["34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"]

CERTAIN = 0.9
EM_ROUNDS = 50


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places: ``start`` and ``end`` in characters, and ``found``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def place(pair: Column) -> Column:
        lengths = F.transform(pair["found"], lambda m, i: F.length(F.get(pair["gaps"], i)) + F.length(m))
        return once(prefix_sums(lengths), lambda ends: F.transform(pair["found"], lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("found"))))

    return once(F.struct(found.alias("found"), gaps.alias("gaps")), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    # From the right, every second digit counts double, and 9 less if that has two digits.
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(found)).between(14, 19) & _luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    good = F.filter(_matches(text, PATTERNS[kind]), lambda m: _holds(kind, m["found"]))
    spans = F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(
        F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))


def _fixed(text: Column) -> Column:
    """Spans of fixed formats, by start and then in the order of ``PATTERNS``."""
    return F.array_sort(F.concat(*[_of_kind(text, rank, kind) for rank, kind in enumerate(PATTERNS)]))


def _numbers(text: Column, fixed: Column) -> Column:
    """Other long numbers: place, votes and features."""
    def free(found: Column) -> Column:
        # In the order of starts, a number that overlaps a fixed format stands next to it.
        merged = F.array_sort(F.concat(
            F.transform(fixed, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("").alias("found"))),
            found))
        return once(merged, lambda m: F.filter(m, lambda s, i: (s["found"] != "")
                    & F.coalesce(F.get(m, i - 1)["end"] <= s["start"], F.lit(True))
                    & F.coalesce(F.get(m, i + 1)["start"] >= s["end"], F.lit(True))))

    def describe(s: Column) -> Column:
        digits = _digits(s["found"])
        before = F.lower(F.regexp_extract(F.substring(text, F.greatest(s["start"] - 23, F.lit(1)),
                                                      F.least(s["start"], F.lit(24))), r"([A-Za-z]+)[^A-Za-z0-9]*$", 1))
        grouped = s["found"].rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"
                                   r"|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}$")
        card = F.length(digits).between(14, 19)
        issuer = digits.rlike("^(?:" + "|".join(CARD_PREFIXES) + ")")
        word = (F.when(before.isin(PERSONAL_WORDS), "personal").when(before.isin(OTHER_WORDS), "other")
                .otherwise("unknown"))
        votes = [F.when(grouped, 1).when(s["found"].rlike(r"^[0-9]+$"), 0).otherwise(-1),
                 F.when(card & issuer, 1).when(card, 0).otherwise(-1),
                 F.when(word == "personal", 1).when(word == "other", 0).otherwise(-1)]
        features = [F.concat(F.lit("digits="), F.length(digits).cast("string")),
                    F.concat(F.lit("marks="), F.regexp_replace(F.regexp_replace(s["found"], "[0-9]+", ""), r"(.)\1+", "$1")
                             .substr(1, 2)),
                    F.concat(F.lit("word="), word), F.concat(F.lit("first="), F.substring(digits, 1, 1))]
        return F.struct(s["start"].alias("start"), s["end"].alias("end"),
                        F.array(*votes).alias("votes"), F.array(*features).alias("features"))

    found = F.transform(_matches(text, NUMBER), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                                   m["found"].alias("found")))
    empty = F.array().cast("array<struct<start:int,end:int,votes:array<int>,features:array<string>>>")
    return F.when(text.rlike(r"[0-9][\x20().-]?[0-9][\x20().-]?[0-9]"), F.transform(once(found, free), describe)).otherwise(empty)


def labeler_reliability(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    A vote is 1, 0, or -1 for none.  Labelers are taken as independent given the truth.
    They start as right in four of five votes, which fixes which class is which.
    """
    n = len(next(iter(patterns), ()))
    share, right = 0.5, [(0.8, 0.8)] * n  # (P(1 | personal), P(0 | not)) of votes cast
    truth: dict[tuple[int, ...], float] = {}
    for _ in range(EM_ROUNDS):
        for votes in patterns:
            yes, no = share, 1 - share
            for v, (a, b) in zip(votes, right):
                if v >= 0:
                    yes *= a if v else 1 - a
                    no *= 1 - b if v else b
            truth[votes] = yes / (yes + no)
        total = sum(patterns.values())
        share = min(0.95, max(0.05, sum(truth[v] * c for v, c in patterns.items()) / total))
        # One vote either way in five beforehand keeps a labeler that hardly votes near its start.
        for k in range(n):
            cast = [(v[k], truth[v], c) for v, c in patterns.items() if v[k] >= 0]
            right[k] = ((4 + sum(t * c for v, t, c in cast if v)) / (5 + sum(t * c for _, t, c in cast)),
                        (4 + sum((1 - t) * c for v, t, c in cast if not v)) / (5 + sum((1 - t) * c for _, t, c in cast)))
    return truth


def span_classifier(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Log-odds of every feature value of long numbers, and of the classes as ``""``."""
    body = F.col(text)
    rows = (docs.where(body.rlike("[0-9]")).select(body, _fixed(body).alias("_fixed"))
            .select(F.explode(_numbers(body, F.col("_fixed"))).alias("n")))
    counts = rows.groupBy("n.votes", "n.features").count().collect()
    patterns: dict[tuple[int, ...], int] = {}
    for r in counts:
        patterns[tuple(r.votes)] = patterns.get(tuple(r.votes), 0) + r["count"]
    truth = labeler_reliability(patterns) if patterns else {}
    sums: dict[str, list[float]] = {}
    for r in counts:
        p = truth[tuple(r.votes)]
        for f in ["", *r.features]:
            both = sums.setdefault(f, [1.0, 1.0])
            both[0] += p * r["count"]
            both[1] += (1 - p) * r["count"]
    if not sums:
        return {}
    yes, no = sums[""]
    return {f: math.log(a / b) - (math.log(yes / no) if f else 0.0) for f, (a, b) in sums.items()}


def find(docs: DataFrame, text: str = "text", classifier: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``fixed``, spans of fixed formats, and ``spans``, with the personal numbers too (``number``)."""
    odds = span_classifier(docs, text) if classifier is None else classifier
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("fixed", _fixed(body))
    if not odds:
        return out.withColumn("spans", F.col("fixed"))
    table = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair])
    chance = lambda s: F.aggregate(s["features"], F.lit(odds[""]), lambda a, f: a + F.coalesce(F.get(
        F.array(F.element_at(table, f)), F.lit(0)), F.lit(0.0)))
    personal = F.filter(_numbers(body, F.col("fixed")), lambda s: chance(s) > math.log(CERTAIN / (1 - CERTAIN)))
    extra = F.transform(personal, lambda s: F.struct(s["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"),
                                                     s["end"].alias("end"), F.lit("number").alias("kind")))
    return out.withColumn("spans", F.array_sort(F.concat("fixed", extra)))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
