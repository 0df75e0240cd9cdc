"""Alignment against a plain walk over both tokenizers' tokens."""

import hashlib
import json
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scdflow.llm.token_alignment import PairHash, alignment_report, count_pairs, with_alignment
from scdflow.llm.token_counts import byte_symbols
from scdflow.sources import load_table


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _groups(texts, vocabulary, model):
    """Per text its groups of (first ids, second ids)."""
    first, second = Tokenizer.from_file(vocabulary), sentencepiece.SentencePieceProcessor(model_file=model)
    first.encode_special_tokens = True
    byte_of = {s: b for b, s in byte_symbols().items()}
    tokens = {i: bytes(byte_of.get(c, 0) for c in t) for t, i in json.load(open(vocabulary))["model"]["vocab"].items()}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        groups = []
        if text and b"".join(map(tokens.get, a)) == b"".join(map(piece, b)) == (" " + text).encode():
            here, behind, i, j = [[], []], [0, 0], 0, 0
            while i < len(a) or j < len(b):
                if behind[0] <= behind[1] and i < len(a):
                    here[0].append(a[i]); behind[0] += len(tokens[a[i]]); i += 1
                else:
                    here[1].append(b[j]); behind[1] += len(piece(b[j])); j += 1
                if behind[0] == behind[1]:
                    groups.append(here)
                    here = [[], []]
        yield groups


def _expected(texts, vocabulary, model):
    groups = list(_groups(texts, vocabulary, model))
    counts = Counter((g[0][-1], g[1][-1]) for own in groups for g in own)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    out = []
    for own in groups:
        links = [(g[0][-1], g[1][-1]) for g in own]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        out.append((sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links), sum(counts[x] == most[x[1]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return out, counts


def test_documents_and_odd_texts(spark, small, vocabulary, model, odd_texts):
    texts = [r.text for r in load_table(spark, small, "documents").collect()] + odd_texts + ["<s> </s> <unk> <0x41> ▁ x", "\x00\x01 �"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(40)  # a tree of two levels
    want, counts = _expected(texts, vocabulary, model)
    got = {r.doc_id: tuple(r)[1:] for r in alignment_report(docs, vocabulary, model).collect()}
    for i, text in enumerate(texts):
        assert got[i] == want[i], (text or "")[:80]
    assert count_pairs(docs, vocabulary, model).table() == counts


def test_other_columns_and_unknown_pairs(spark, vocabulary, model):
    learned = spark.createDataFrame([("the cat",)], "text string")
    docs = spark.createDataFrame([(1, "the cat", 5), (1, "the cat", 5), (None, "Grüße 12", None), (2, None, 6)], "doc_id int, text string, n_a int")
    found = with_alignment(docs.withColumn("branch", F.lit("x")), count_pairs(learned, vocabulary, model), vocabulary, model)
    rows = sorted(found.collect(), key=lambda r: (r.text or "", r.doc_id or 0))
    assert found.columns == ["doc_id", "text", "branch", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [(r.n_links, r.count_sum, r.n_best) for r in rows] == [(0, 0, 0), (rows[1].n_links, 0, 0), (2, 2, 2), (2, 2, 2)]
    nothing = count_pairs(learned.limit(0), vocabulary, model)
    assert nothing.table() == {} and with_alignment(docs, nothing, vocabulary, model).agg(F.sum("count_sum")).first()[0] == 0


def test_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 48, 100_000))
    hashed = PairHash(keys)
    assert sorted(hashed.numbers(keys)) == list(range(len(keys)))
    others = np.setdiff1d(np.random.default_rng(1).integers(0, 1 << 48, 100_000), keys)
    assert (hashed.numbers(others) == -1).all()
    assert sum(bits.nbytes for bits, _ in hashed.levels) * 8 < 5 * len(keys)
    assert len(PairHash(np.zeros(0, np.int64)).numbers(keys[:3])) == 3
