"""The stages in a row: what each drops, and that clean documents arrive whole."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from scdflow.sources import load_table


def test_stages_on_made_up_rows(spark, small):
    # The documents are made up: a near copy, a benchmark passage, an address, texts without letters.
    item = load_table(spark, small, "benchmark").orderBy("item_id").first().text
    long = " ".join(f"word{i % 97} and{i % 89}" for i in range(200))
    rows = [(1, long), (2, long + " end"), (3, "intro " + item), (4, "write to someone.1@mail.example.com today please"), (5, "12 !?"), (6, None), (7, ""),
            (8, "a clean text"), (None, "no id here"), (None, "no id here")]
    docs = spark.createDataFrame([(d, t, "en" if t else None, "made up", len(t or "")) for d, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = sorted(r.doc_id or 0 for r in docs.collect())
    assert left == {"language identification": [0, 0, 1, 2, 3, 4, 8], "similar documents": [0, 1, 3, 4, 8],
                    "benchmark decontamination": [0, 1, 4, 8], "personal data": [0, 1, 4, 8]}
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert texts[4] == ("write to [EMAIL] today please", 29) and texts[8] == ("a clean text", 12)


def test_similar_rows_with_shared_or_missing_ids(spark, small):
    # The documents are made up: different texts under one id, and near copies with and without ids.
    text = lambda k: " ".join(f"{k}word{i % 97} and{i % 89}" for i in range(200))
    rows = [(1, text("a")), (1, text("b")), (1, text("b")), (2, text("b") + " end"), (3, text("c")), (3, text("a") + " end"),
            (None, text("d")), (None, text("d") + " end"), (None, text("c") + " end"), (4, text("e")), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text.split("word")[0]) for r in corpus_pipeline.drop_similar(spark, docs, small).collect()]
    assert sorted(left, key=str) == [(1, "a"), (1, "b"), (3, "c"), (4, "e"), (None, "d")]


def test_run_packs_real_documents(spark, small, vocabulary):
    pieces = corpus_pipeline.run(spark, small).collect()
    texts = {r.doc_id: r.text for r in load_table(spark, small, "documents").collect()}
    assert 0.7 * len(texts) < len({p.doc_id for p in pieces}) <= len(texts)
    tokenizer = Tokenizer.from_file(vocabulary)
    first = min(p.doc_id for p in pieces)
    ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == first), key=lambda p: p.start))
    assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())[:50] == texts[first][:50]
