"""The whole corpus pipeline on made-up documents: what is planted goes, and clean text stays."""

import os
import tempfile
from collections import Counter

import corpus_pipeline
from reelrank.llm import token_files
from tests.llm.tables import documents, prose


def test_pipeline_drops_what_is_planted_and_keeps_the_rest(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="corpus-")
    item, menu = prose(60, 5000).replace("\n", " "), "Home news sport weather contact about us and all other pages"
    clean = [f"{menu}\n{prose(120, i)}\n}}" for i in range(80)]
    copies = [clean[0], clean[0] + " more"]
    poor = [None, "", "too short", "x " * 200, f"{menu}\na few words"]
    leaks = [f"{prose(50, 900)} {item} {prose(50, 901)}"]
    documents(spark, [*clean, *copies, *poor, *leaks], sources=("h",)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    written = []
    write = token_files.write
    monkeypatch.setattr(token_files, "write", lambda docs, *a, **k: (written.append(docs), write(docs, *a, **k))[1])
    index = corpus_pipeline.run(spark, folder).collect()
    taken = written[0].collect()
    assert {r.doc_id for r in taken} <= set(range(80)) and Counter(r.doc_id for r in index) == Counter(r.doc_id for r in taken)
    # One source takes 150% of its words, so every document is there once or twice.
    assert {r.doc_id for r in taken} == set(range(80)) and len(taken) > 80
    assert all(r.text == clean[r.doc_id].removeprefix(f"{menu}\n") and r.n_chars == len(r.text) for r in taken)
    assert os.path.isdir(folder)
