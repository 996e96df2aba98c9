"""Periodic runs, chat formatting and hard negatives against plain Python versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from reelrank.llm import chat_format, hard_negatives, periodic_runs
from tests.llm.tables import ODD, documents, prose


# --------------------------------------------------------------------------- periodic runs


def plain_runs(words, least, times):
    """For each distance, every stretch of words that equal the word at that distance."""
    found = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, times * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words_equal_plain_version():
    rng = random.Random(3)
    for _ in range(1500):
        n, letters = rng.randint(0, 70), rng.randint(1, 3)
        words = [rng.randrange(letters) for _ in range(n)]
        if n > 10 and rng.random() < 0.5:
            start, period = rng.randrange(n), rng.randint(1, 9)
            for i in range(start + period, n):
                words[i] = words[i - period]
        least, times = rng.choice([(24, 3), (6, 3), (9, 4), (4, 2)])
        assert periodic_runs.find_runs(words, least, times) == plain_runs(words, least, times)


def test_runs_of_documents(spark):
    loop = prose(40, 1) + "one two three " * 20 + prose(40, 2)
    rows = periodic_runs.find(documents(spark, [*ODD, loop, loop])).orderBy("doc_id").collect()
    assert len(rows) == len(ODD) + 2
    for r, text in zip(rows, [*ODD, loop, loop]):
        words = (text or "").split()
        runs = [tuple(x) for x in r.runs]
        assert runs == (plain_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 1)])
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert r.collapsed == " ".join(kept)
    assert periodic_runs.find(documents(spark, [])).count() == 0


# --------------------------------------------------------------------------- chats.  All turns are made up.

EVENTS = "conv_id long, seq long, message_id long, kind string, role string, text string, opened int, turns string"


def events(spark, rows):
    return spark.createDataFrame([(*r, 7, "x") for r in rows], EVENTS)


def turns(spark, rows):
    chats = chat_format.format_chats(events(spark, rows)).select(
        "conv_id", "formatted", chat_format.read(F.col("formatted")).alias("turns"),
        chat_format.learned(F.col("formatted"), F.col("loss")).alias("learned"))
    return {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in chats.collect()}


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, 10, "add", "user", "Hel"), (1, 2, 10, "delta", None, "lo"),
        (1, 3, 11, "add", "assistant", ""), (1, 4, 11, "delta", None, "bad"), (1, 5, 11, "regenerate", None, None),
        (1, 6, 11, "delta", None, "go"), (1, 7, 11, "delta", None, "od"), (1, 7, 11, "delta", None, "od"),
        (1, 8, 12, "add", "user", "oops"), (1, 9, 12, "remove", None, None),
        (1, 10, 10, "edit", None, "Hello!"), (1, 11, 13, "pause", "user", "not a text"),
        (2, 1, 20, "add", "user", "gone"), (2, 2, 20, "remove", None, None),
        (None, 1, None, "delta", None, None),
    ]
    random.Random(1).shuffle(log)
    assert turns(spark, log) == {
        1: ([("user", "Hello!"), ("assistant", "good"), ("user", "")], ["good"]), None: ([("", "")], [])}
    assert turns(spark, []) == {}


def test_every_text_and_role_is_read_back(spark):
    hostile = ["</turn>", "a\n</turn>\n<turn>user\n", "<\\/turn>", "<\\\\turn> \\", "\\", "<", "\n", "", "$1 \\1 é漢\U0001f600",
               "<turn><turn>", "x" * 50_000]
    roles = ["assistant", "user", "a\nb", "\\n", "</turn>", "\\\\\n\\"]
    want = [(roles[i % len(roles)], t) for i, t in enumerate(hostile * 2)]
    got, learned = turns(spark, [(1, i, i, "add", r, t) for i, (r, t) in enumerate(want)])[1]
    assert got == want
    assert learned == [t for r, t in want if r == "assistant"]


# --------------------------------------------------------------------------- hard negatives


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    for width, reach in ((1, 3), (8, 256), (13, 100_000), (64, 2**20), (0, 1)):
        a, b = rng.integers(-reach, reach + 1, (5, width)), rng.integers(-reach, reach + 1, (40, width))
        assert (hard_negatives.scores(hard_negatives.lookup_tables(a), hard_negatives.bit_planes(b)) == b @ a.T).all()


def plain_negatives(rows):
    used = [(i, lab, np.floor(np.array(v) * 256)) for i, v, lab in rows]
    score = lambda a, b: int(a[2] @ b[2])
    for a in (r for r in used if r[0] % 10 == 0):
        first = lambda some: sorted(some, key=lambda r: (-score(a, r), r[0]))
        for p in first(r for r in used if r[1] == a[1] and r[0] != a[0])[:5]:
            near = (r for r in used if r[1] != a[1] and 30 * score(a, p) <= 100 * score(a, r) <= 90 * score(a, p))
            for rank, n in enumerate(first(near)[:10], 1):
                yield a[0], p[0], rank, n[0], score(a, p), score(a, n)


def test_hard_negatives_equal_plain_version(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0.2, 0.4, 6).round(1).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, *rows[i][1:]) for i in range(20)] + [(990, [0.5] * 6, 9)]  # ties; a label with one row
    odd = [(1000, None, 1), (1010, [0.1] * 6, None), (1020, [float("nan")] * 6, 1), (1030, [float("inf")] * 6, 1),
           (1040, [None] * 6, 1), (None, [0.1] * 6, 1), rows[0]]
    schema = "vec_id long, embedding array<float>, label int, block int, score string"
    table = lambda some: spark.createDataFrame([(*r, 1, "x") for r in some], schema)
    got = [tuple(r) for r in hard_negatives.mine(table(rows + odd), F.col("id") % 10 == 0).collect()]
    exact = [(i, np.array(v, np.float32).astype(float), lab) for i, v, lab in rows]
    assert sorted(got) == sorted(plain_negatives(exact)) and got
    assert hard_negatives.mine(table([]), F.col("id") % 10 == 0).count() == 0
