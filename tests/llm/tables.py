"""Small tables for the corpus tests.  All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string, score string"


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with ids from 0, and extra columns whose names results use too."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), 5, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(n, seed):
    """``n`` words, a line break after about every twelfth."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    return "".join(w + ("\n" if rng.random() < 0.08 else " ") for w in words)


ODD = [None, "", " \n\t ", "one", "two words", "ünï cödé 漢字 text", "a" * 50_000, "x " * 20_000, "same text here", "same text here"]
