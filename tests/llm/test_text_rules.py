"""Quality rules, mixing, licences and personal data against plain Python versions."""

import hashlib
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from reelrank.llm import licenses, line_quality, mixture, pii
from tests.llm.tables import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again))


def test_measures_equal_plain_version(spark):
    texts = ODD + [prose(80, 1), "a b c d e f a b c d e g", "l1 #\nl1 #\n\nl2 $%", prose(30, 2) * 3]
    rows = line_quality.judge(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert len(rows) == len(texts)
    assert got == {i: measures(t) for i, t in enumerate(texts)}
    assert {r.doc_id for r in rows if r.kept} == {len(ODD)}


def test_documents_of_repeated_lines_go_and_copies_stay(spark):
    notice, menu = "All items on this host are shown here", "Home news sport weather contact about us"
    own = [f"{prose(40, i)}\n{notice}\n{menu}" for i in range(60)]
    copied = [prose(60, 999)] * 60
    docs = documents(spark, [*own, *copied, f"{notice}\n{menu}"], sources=("h",))
    good = line_quality.keep_good(docs).collect()
    assert {r.doc_id for r in good} == set(range(120))
    assert not any(notice in r.text or menu in r.text for r in good)
    assert all(r.n_chars == len(r.text) for r in good)
    stripped = line_quality.strip_repeated_lines(docs).where("doc_id = 3").first()
    assert notice not in stripped.text and stripped.text.startswith(own[3][:50])


def test_long_passages_in_different_documents_are_repeated(spark):
    passage = prose(90, 777).replace("\n", " ")
    texts = [f"{prose(60, i)}\n{passage}" for i in range(40)] + [passage]
    docs = documents(spark, texts, sources=("h",))
    assert {r.doc_id for r in line_quality.judge(docs).where("not kept").collect()} == {40}
    assert not any(passage in r.text for r in line_quality.strip_repeated_lines(docs).collect())


def test_ordinary_lines_stay(spark):
    # Made-up source files: braces, returns and headings are shared by all of them.
    def source(i):
        body, result = (prose(30, n).replace("\n", " ") for n in (i, 100 + i))
        return "\n".join(["Introduction", "", f"int f{i}(int x)", "{", f"    {body}", "    return 0;", "}", "", "int main()",
                          "{", f"    return {result};", "    }", "}", "return 0;", "}"])

    files = [source(i) for i in range(60)]
    kept = lambda texts: {r.doc_id: r.text for r in line_quality.keep_good(documents(spark, texts, sources=("h",))).collect()}
    assert kept(files) == dict(enumerate(files))
    notice = "This file is part of the tools.\n\nSee the file named COPYING for terms."
    own = [f"{text}\n{prose(9, 200 + i).split()}\n" for i, text in enumerate(files)]
    assert kept([text + notice for text in own]) == dict(enumerate(own))


def test_stubs_go_where_they_are_half_of_the_pages(spark):
    menu = "Home news sport weather contact about us and all the other pages of this host"
    notice = prose(70, 888).replace("\n", " ")  # longer than any line of the pages
    stubs = [f"{menu}\n{prose(4, i)}\n{notice}" for i in range(60)]
    pages = [f"{menu}\n{prose(150, 100 + i)}\n{notice}" for i in range(60)]
    article = prose(400, 999).split(" ")
    near = [" ".join([*article[:5 * i], f"new{i}", *article[5 * i + 1:]]) for i in range(60)]
    docs = documents(spark, [*stubs, *pages, *near], sources=("h",))
    assert {r.doc_id for r in line_quality.judge(docs).where("kept").collect()} == set(range(60, 180))


def test_mix_reaches_targets_and_repeats(spark):
    docs = documents(spark, ODD + [prose(20 + i % 50, i) for i in range(3000)])
    drawn = mixture.draw(docs).cache()
    sums = {}
    for r in drawn.join(docs.select("doc_id", "source"), "doc_id").collect():
        s = sums.setdefault(r.source, [r.target, r.source_size, 0, 0])
        s[2] += r["size"]
        s[3] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    total = sum(s[2] for s in sums.values())
    assert abs(sum(s[0] for s in sums.values()) - 1.5 * total) < 1e-6 * total
    assert all(s[1] == s[2] for s in sums.values())
    # "a" weighs 3 and stops at twice its size; "b" and null share the rest 1 to 2.
    assert sums["a"][0] == min(2 * sums["a"][1], 0.75 * total)
    assert all(abs(s[3] - s[0]) < 0.15 * s[0] for s in sums.values())
    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == drawn.agg(F.sum("copies")).first()[0] == mixture.mix(docs).count()
    assert mixture.mix(docs.limit(0)).count() == 0


def test_license_phrases_and_notices(spark):
    texts = ODD + ["Released under the MIT License.", "mit\nLicense and MIT license",
                   "x\nPermission to use, copy, modify, and distribute this software for any purpose with or without "
                   "fee is hereby granted.\ny", "the license of the apache people"]
    rows = {r.doc_id: r for r in licenses.scan(documents(spark, texts)).collect()}
    n = len(ODD)
    assert rows[n].places == [3] and rows[n].labels == ["mit"] and rows[n].score == 1
    assert rows[n + 1].places == [0, 3]
    assert rows[n + 2].labels == ["isc"] and not rows[n + 2].places and 0.9 <= rows[n + 2].score <= 1
    assert all(rows[i].labels == [] and rows[i].score == 0 for i in [*range(n), n + 3])


def test_template_join_equals_comparing_all():
    index = licenses.Templates(licenses.TEMPLATES, {})
    for _, template in licenses.TEMPLATES:
        words = licenses.tokens(template)
        for cut in range(4):
            block = set(words[cut:]) | {"other", "words"}
            want = {k for k, (_, s) in enumerate(index.sets) if len(block & set(s)) >= index.need[k]}
            assert set(index.matches(block)) == want


def plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, found):
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in found.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    found = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items())
                   for m in re.finditer(p, text) if good(kind, m[0]))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in found)


def test_personal_data_equals_plain_version(spark):
    # Made-up addresses and numbers.
    texts = ODD + ["é a.b@c.example.org_x@y.example z", "1.2.3.4.5.6.7.8 and 256.1.1.1 001.2.3.4", "4111 1111 1111 1111 or 4111111111111112",
                   "+1 (555) 010-9999, +12 +1 2 3 4 5 6 7 8 9 0.", "@@ a@b +(1) 1.2.3", "7" * 3000, "1 " * 3000,
                   "漢 4111-1111-1111-1111 a@b.c +44 20 7946 0000 10.0.0.1"]
    rows = pii.find(documents(spark, texts).select("doc_id", "text")).select(
        "doc_id", pii.joined(F.col("fixed")).alias("fixed"), F.sha2(pii.joined(F.col("fixed")), 256).alias("sha")).collect()
    for r in rows:
        want = plain_spans(texts[r.doc_id] or "")
        assert (r.fixed, r.sha) == (want, hashlib.sha256(want.encode()).hexdigest())


def test_labelers_that_agree_are_trusted():
    truth = pii.labeler_reliability({(1, 1, 1): 40, (0, 0, 0): 60, (1, 1, 0): 5, (0, 0, 1): 5, (-1, -1, -1): 30})
    assert truth[1, 1, 1] > 0.95 and truth[0, 0, 0] < 0.05 and truth[1, 1, 0] > 0.5 > truth[0, 0, 1]


def test_numbers_in_personal_context_are_learned(spark):
    # Made-up numbers: three groups of digits after a word that speaks for or against personal data.
    texts = [f"my phone 555-010-{1000 + i} thanks" for i in range(60)] + [f"order {7_000_000 + i} shipped" for i in range(60)]
    docs = documents(spark, texts).select("doc_id", "text")
    found = {r.doc_id for r in pii.find(docs).where("size(spans) > 0").collect()}
    assert found == set(range(60))


def test_filter_on_measures_does_not_split_a_long_text_again_for_every_window(spark):
    text = " ".join(f"w{i}" for i in range(60_000))  # made up for the test
    docs = documents(spark, [text, "too short"])
    began = time.monotonic()
    assert [r.doc_id for r in line_quality.measure(docs).where("not base_failed").select("doc_id").collect()] == [0]
    assert time.monotonic() - began < 30
