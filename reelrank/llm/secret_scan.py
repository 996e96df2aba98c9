"""Secrets in documents: known formats, and a character network over other key-like strings.

``FORMATS`` are the formats that need no judgement.  Other *candidates* are runs of 16
or more key characters with a digit.  A convolutional network reads each candidate with
the characters around it and gives the probability that it is a secret.

The network learns from labelled findings: candidates of the corpus (a bounded sample, chosen
by hash), and generated strings in the shapes of common keys and of harmless identifiers.  A
candidate is a secret if a known format covers it, and harmless if it is made of numbers and
plain words.  All others teach nothing, as they may be keys of another format.  Part of the findings is held back to
calibrate the probabilities, and to set the threshold: the highest one that still finds
``RECALL`` of the secrets held back.

Defined results for odd input: a null or empty text has no spans; repeated rows are each
returned; without candidates in the corpus the generated strings alone train the network;
a table without rows gives a result without rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2000
RECALL = 0.98
AROUND, INSIDE = 16, 40
WIDTH, FILTERS, EPOCHS, SEED = 5, 16, 6, 7

# Kind, pattern, group whose length counts, and least length.
FORMATS = [
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
_RUN, _DIGIT = re.compile(r"[A-Za-z0-9+/_=-]{16,}"), re.compile(r"[0-9]")
# Parts of a path or name: a word with a short number at most, or a number.
_PARTS, _PLAIN = re.compile(r"[+/_=-]+"), re.compile(r"(?:[A-Z]?[a-z]{0,11}|[A-Z]{1,11})[0-9]{0,4}|[0-9]{1,20}")
# Every text with a span or a candidate has one of these.
HINT = r"[0-9]|AKIA|[a-f]{24}|(?i:password|passwd|secret|token|api_?key)"


def known(text: str) -> list[tuple[int, int, int]]:
    """``(start, number of the format, end)`` of all known formats, in order."""
    return sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(FORMATS)
                  for m in pattern.finditer(text) if len(m[group]) >= least)


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _RUN.finditer(text) if _DIGIT.search(m[0])]


def windows(text: str, start: int, end: int) -> list[str]:
    """A candidate in windows of one size: context, up to ``INSIDE`` of its characters, context."""
    before = text[max(0, start - AROUND):start].rjust(AROUND, "\0")
    after = text[end:end + AROUND].ljust(AROUND, "\0")
    starts = [*range(start, end - INSIDE, INSIDE), max(start, end - INSIDE)]  # the last one ends with the candidate
    return [before + text[k:min(end, k + INSIDE)].ljust(INSIDE, "\0") + after for k in starts]


def harmless(run: str) -> bool:
    """Whether a candidate is made of numbers and plain words only, so that no part of it can be a random key."""
    return all(_PLAIN.fullmatch(part) for part in _PARTS.split(run))


def _codes(rows: list[str]) -> np.ndarray:
    """Characters as numbers: ASCII as it is, all others as 1."""
    raw = np.array(rows, dtype=f"U{2 * AROUND + INSIDE}").view(np.uint32).reshape(len(rows), -1)
    return np.where(raw < 128, raw, 1).astype(np.int64)


class Network:
    """One convolution over characters, the largest response of each filter, and a logistic layer."""

    def __init__(self, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, 128, FILTERS))
        self.weights, self.bias = rng.normal(0, 0.3, FILTERS), np.zeros(1)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = codes.shape[1] - WIDTH + 1
        out = sum(self.filters[k][codes[:, k:k + n]] for k in range(WIDTH))
        at = out.argmax(axis=1)
        return np.maximum(np.take_along_axis(out, at[:, None], 1)[:, 0], 0), at

    def logits(self, rows: list[str]) -> np.ndarray:
        parts = [self._respond(_codes(rows[k:k + 512]))[0] @ self.weights + self.bias for k in range(0, len(rows), 512)]
        return np.concatenate([*parts, np.zeros(0)])

    def probability(self, rows: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(rows) + self.shift, -50, 50)))

    def fit(self, rows: list[str], labels: np.ndarray, seed: int = SEED) -> Network:
        rng, codes = np.random.default_rng(seed), _codes(rows)
        part = rng.random(len(rows))
        train, held = np.flatnonzero(part < 0.7), np.flatnonzero(part >= 0.7)
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.filters, self.weights, self.bias)]
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(train)
            for k in range(0, len(order), 64):
                some, step = order[k:k + 64], step + 1
                top, at = self._respond(codes[some])
                error = (1 / (1 + np.exp(-np.clip(top @ self.weights + self.bias, -50, 50))) - labels[some]) / len(some)
                back = error[:, None] * self.weights * (top > 0)
                slope = np.zeros_like(self.filters)
                for j in range(WIDTH):
                    chars = np.take_along_axis(codes[some], at + j, 1)
                    np.add.at(slope[j], (chars, np.arange(FILTERS)[None, :]), back)
                for p, g, m in zip((self.filters, self.weights, self.bias),
                                   (slope, top.T @ error, error.sum(keepdims=True)), moments):
                    m[0] = 0.9 * m[0] + 0.1 * g
                    m[1] = 0.999 * m[1] + 0.001 * g * g
                    p -= 0.01 * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
        self._calibrate(self.logits([rows[i] for i in held]), labels[held])
        secret = np.sort(self.probability([rows[i] for i in held if labels[i]]))
        if len(secret):
            self.threshold = float(secret[int((1 - RECALL) * len(secret))])
        return self

    def _calibrate(self, z: np.ndarray, y: np.ndarray) -> None:
        """Platt scaling by gradient steps, on targets held off 0 and 1."""
        target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
        size = max(1.0, float(np.abs(z).max(initial=1.0)))
        a, b = size, 0.0
        for _ in range(500):
            p = 1 / (1 + np.exp(-np.clip(a * z / size + b, -50, 50)))
            a, b = a - 2 * float(((p - target) * z / size).mean()), b - 2 * float((p - target).mean())
        self.scale, self.shift = a / size, b


def generated_findings(n: int, seed: int = SEED) -> tuple[list[str], np.ndarray]:
    """Made-up keys in common shapes (1) and harmless strings of like length (0), each in some context."""
    rng = np.random.default_rng(seed)
    hexes, letters = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    some = lambda chars, k: "".join(rng.choice(list(chars), k))
    word = lambda: some("etaoinshrdlu", int(rng.integers(2, 9)))
    secret = [lambda: some(hexes, 40), lambda: "ghp_" + some(letters, 36), lambda: "sk_live_" + some(letters, 24),
              lambda: some(letters + "+/", 40), lambda: "eyJ" + some(letters + "-_", 60), lambda: some(letters, 32)]
    harmless = [lambda: some("0123456789", int(rng.integers(16, 20))), lambda: "-".join(word() for _ in range(4)) + some("0123456789", 2),
                lambda: f"20{some('0123456789', 2)}-0{some('123456789', 1)}-1{some('0123456789', 1)}_{word()}_{word()}",
                lambda: "/".join([word(), word(), word(), "v" + some("123456789", 1), word()]),
                lambda: word() + word() + word() + word() + some("0123456789", 1)]
    rows, labels = [], []
    for k in range(n):
        make = secret if k % 2 else harmless
        core = make[int(rng.integers(len(make)))]()
        lead = " ".join(word() for _ in range(4)) + rng.choice([" ", ": ", " = \"", "\n", "'"])
        found = windows(lead + core + " " + word() + " " + word(), len(lead), len(lead) + len(core))
        rows += found
        labels += [k % 2] * len(found)
    return rows, np.array(labels)


def _hinted(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """Texts without a hint stay in the JVM; their rows go on with a null."""
    return docs.select(F.col(doc).alias("_doc"), F.when(F.col(text).rlike(HINT), F.col(text)).alias("_text"))


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, labels = [], []
        for t in batch.column("_text"):
            text = t.as_py()
            spans = known(text)
            for a, b in candidates(text):
                secret = any(s < b and a < e for s, _, e in spans)
                if secret or harmless(text[a:b]):  # others may be keys of another format
                    found = windows(text, a, b)
                    rows += found
                    labels += [secret] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string()), pa.array(labels, pa.bool_())], names=["row", "label"])


def train(docs: DataFrame, doc: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Network:
    """A network trained on at most ``sample_rows`` findings of each label, and on generated ones."""
    found = _hinted(docs, doc, text).where(F.col("_text").isNotNull()).mapInArrow(_findings, "row string, label boolean")
    rows, labels = generated_findings(sample_rows)
    for label in (True, False):
        some = found.where(F.col("label") == label).distinct().orderBy(F.xxhash64("row")).limit(sample_rows).collect()
        rows += [r.row for r in some]
        labels = np.append(labels, np.full(len(some), int(label)))
    return Network().fit(rows, labels)


def scan(docs: DataFrame, network: Network, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``known`` and ``learned`` (kind, start and end of every span) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            fixed, open_spans, rows = [], [], []
            for k, t in enumerate(batch.column("_text")):
                body = t.as_py() or ""
                spans = known(body)
                fixed.append([{"kind": FORMATS[f][0], "start": a, "end": b} for a, f, b in spans])
                covered, last = [], 0
                for a, _, b in spans:  # joined to runs in order, so that one pass compares both lists
                    if covered and a < covered[-1][1]:
                        covered[-1][1] = max(covered[-1][1], b)
                    else:
                        covered.append([a, b])
                for a, b in candidates(body):
                    while last < len(covered) and covered[last][1] <= a:
                        last += 1
                    if last == len(covered) or covered[last][0] >= b:
                        for row in windows(body, a, b):
                            open_spans.append((k, a, b))
                            rows.append(row)
            learned: list[dict] = [{} for _ in fixed]
            for (k, a, b), p in zip(open_spans, network.probability(rows)):
                if p >= network.threshold:
                    learned[k][a] = {"kind": "key", "start": a, "end": b}
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(fixed, kind),
                                              pa.array([list(x.values()) for x in learned], kind)],
                                             names=["doc", "known", "learned"])

    own = _hinted(docs, doc, text)
    span = "array<struct<kind: string, start: int, end: int>>"
    return own.mapInArrow(run, f"doc {own.schema['_doc'].dataType.simpleString()}, known {span}, learned {span}"
                          ).withColumnRenamed("doc", doc)
