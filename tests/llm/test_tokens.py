"""Token counts and packed sequences against the tokenizer library itself."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from scdflow.llm.packing import pack, packed_pieces
from scdflow.llm.token_counts import count_tokens, token_report
from scdflow.sources import load_table


def _encoded(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts_match_the_library(spark, small, vocabulary):
    rows = load_table(spark, small, "documents").select("doc_id", "text").collect()
    want = {r.doc_id: len(ids) for r, ids in zip(rows, _encoded(vocabulary, [r.text for r in rows]))}
    got = token_report(load_table(spark, small, "documents"), vocabulary).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_counts_of_odd_texts(spark, vocabulary, odd_texts):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(odd_texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()}
    assert got == {i: len(ids) for i, ids in enumerate(_encoded(vocabulary, odd_texts))}
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def _check_packing(pieces, texts, vocabulary):
    want = {d: np.array(ids + [0], "<u4") for d, ids in zip(texts, _encoded(vocabulary, texts.values()))}
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for d, ids in want.items():
        own = sorted(docs[d], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    unfilled = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert len({(p.window, p.step_group) for p in own}) == 1
        length = sum(p.length for p in own)
        assert length <= own[0].window
        unfilled += length < own[0].window
    return unfilled


def test_packing_is_a_full_partition_of_all_ids(spark, small, vocabulary):
    docs = load_table(spark, small, "documents").coalesce(1)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert _check_packing(pack(docs, vocabulary).collect(), texts, vocabulary) <= 1
    assert _check_packing(pack(docs, vocabulary, buffer_tokens=20_000).collect(), texts, vocabulary) <= 15


def test_packing_odd_texts(spark, vocabulary, odd_texts):
    docs = spark.createDataFrame([(t, i, 1) for i, t in enumerate(odd_texts)], "text string, doc_id long, window int")
    pieces = pack(docs, vocabulary).collect()
    _check_packing(pieces, dict(enumerate(odd_texts)), vocabulary)
    assert pack(docs.limit(0), vocabulary).count() == 0
    checksums = {(p.doc_id, p.start): p.ids_crc32 for p in packed_pieces(docs, vocabulary).collect()}
    assert checksums == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}


def test_step_groups_are_even(spark, small, vocabulary):
    cost = defaultdict(int)
    for p in pack(load_table(spark, small, "documents").coalesce(1), vocabulary, step_tokens=16_384).collect():
        if p.window == 1024:
            cost[p.step_group] += p.length ** 2
    assert len(cost) > 3 and max(cost.values()) < 1.2 * min(cost.values())
