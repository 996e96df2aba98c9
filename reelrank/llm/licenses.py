"""Licence notices in documents, by an exact set-similarity join with notice templates.

A text block (a line, or a paragraph between blank lines) matches a template if it
contains ``CONTAINMENT`` of the template's distinct words.  The join finds every such
pair without comparing all of them:

- all template words are put in one order, rarest in the documents first;
- a block that misses few enough words of a template has one of the template's first,
  so only blocks with such a *prefix* word are looked at;
- a block with fewer distinct words than needed is out by its *length*;
- at the first word they share, the words still to come on either side bound the
  overlap by *position*.

Phrases that name a licence are found besides, as runs of words anywhere in the text.

Defined results for odd input: a null or empty text has no words and no labels;
repeated rows are each returned; a table without rows gives a result without rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import ascii_lower

CONTAINMENT = 0.9

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of public licence notices, and the label of each.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("reserved", "Copyright. All rights reserved. No part of this publication may be reproduced"),
]

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def tokens(text: str) -> list[str]:
    return _WORD.findall(text.translate(_LOWER))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _GAP), "")


class Templates:
    """Templates indexed by their prefix words in the given order of all their words."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[str, int], containment: float = CONTAINMENT):
        words = {w for _, t in templates for w in tokens(t)}
        self.place = {w: i for i, w in enumerate(sorted(words, key=lambda w: (frequency.get(w, 0), w)))}
        self.sets = [(label, sorted(set(tokens(t)), key=self.place.__getitem__)) for label, t in templates]
        self.need = [math.ceil(containment * len(s) - 1e-9) for _, s in self.sets]
        self.prefix: dict[str, list[int]] = {}
        for k, (_, s) in enumerate(self.sets):
            for w in s[:len(s) - self.need[k] + 1]:
                self.prefix.setdefault(w, []).append(k)

    def matches(self, block: set[str]) -> dict[int, float]:
        """Containment of every template that the block holds."""
        ordered = sorted(block & self.place.keys(), key=self.place.__getitem__)
        found: dict[int, float] = {}
        seen = set()
        for at, w in enumerate(ordered):
            for k in self.prefix.get(w, ()):
                if k in seen:
                    continue
                seen.add(k)
                s = self.sets[k][1]
                if min(len(ordered) - at, len(s) - s.index(w)) >= self.need[k]:
                    shared = len(block.intersection(s))
                    if shared >= self.need[k]:
                        found[k] = shared / len(s)
        return found


def word_frequency(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, text: str = "text") -> dict[str, int]:
    """In how many documents each template word stands."""
    vocabulary = sorted({w for _, t in templates for w in tokens(t)})
    shared = F.array_intersect(_words(F.col(text)), F.array(*map(F.lit, vocabulary)))
    rows = docs.select(F.explode(shared).alias("word")).groupBy("word").count().collect()
    return {r.word: r["count"] for r in rows}


def _places(words: list[str], phrase: list[str]) -> list[int]:
    found, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if words[at:at + len(phrase)] == phrase:
            found.append(at)


def scan(docs: DataFrame, doc: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
         templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """The licences of every document.

    ``n_words``; ``places``, where phrases start (word numbers from 0); ``phrase_labels``;
    ``labels``, those of templates too; ``score``, the largest containment, 1 for a phrase;
    ``blocks``, the matching blocks' labels and first and last characters (end exclusive).
    """
    index = Templates(templates, word_frequency(docs, templates, text), containment)
    named = [(tokens(p), label) for p, label in phrases.items()]
    # Only texts with a word that a match needs leave the JVM.
    hints = sorted({p[-1] for p, _ in named} | index.prefix.keys())

    def one(body: str | None) -> dict:
        if not body:
            return {"places": [], "phrase_labels": [], "labels": [], "score": 0.0, "blocks": []}
        words = tokens(body)
        hits = [(at, label) for phrase, label in named for at in _places(words, phrase)]
        best, blocks = 1.0 if hits else 0.0, {}
        for pattern in (r"[^\n]+", r"(?:[^\n]+\n)+[^\n]+"):
            for m in re.finditer(pattern, body):
                for k, share in index.matches(set(tokens(m[0]))).items():
                    best = max(best, share)
                    blocks.setdefault((m.start(), m.end()), set()).add(index.sets[k][0])
        labels = {label for _, label in hits}
        return {"places": sorted(at for at, _ in hits), "phrase_labels": sorted(labels),
                "labels": sorted(labels.union(*blocks.values())), "score": best,
                "blocks": [{"label": x, "start": a, "end": b} for (a, b), found in sorted(blocks.items())
                           for x in sorted(found)]}

    kind = pa.struct([("places", pa.list_(pa.int64())), ("phrase_labels", pa.list_(pa.string())),
                      ("labels", pa.list_(pa.string())), ("score", pa.float64()),
                      ("blocks", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()),
                                                     ("end", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([one(t.as_py()) for t in batch.column("_text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), batch.column("n_words"), *found.flatten()],
                                             names=["doc", "n_words", *(f.name for f in kind)])

    own = (docs.select(F.col(doc).alias("_doc"), F.col(text).alias("_text"), _words(F.col(text)).alias("_words"))
           .select("_doc", F.size("_words").cast("long").alias("n_words"),
                   F.when(F.arrays_overlap("_words", F.array(*map(F.lit, hints))), F.col("_text")).alias("_text")))
    return own.mapInArrow(run, f"doc {own.schema['_doc'].dataType.simpleString()}, n_words long, places array<long>, "
                               "phrase_labels array<string>, labels array<string>, score double, "
                               "blocks array<struct<label: string, start: int, end: int>>").withColumnRenamed("doc", doc)
