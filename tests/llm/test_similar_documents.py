"""Components of similar texts against all pairs compared by brute force."""

import random
import re

import numpy as np
import pyarrow as pa

from scdflow.llm.similar_documents import GROUP_BITS, index_entries, links_within, segments, similar_documents
from scdflow.sources import load_table


def _expected(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()
    label = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if x == old else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def _got(docs, *a, **b):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, *a, **b).collect()}


def test_real_documents(spark, tables_root):
    docs = load_table(spark, f"{tables_root}/sf0.01", "documents")
    want = _expected([(r.doc_id, r.text) for r in docs.collect()], 4, 85)
    assert len({c for _, c in want.values()}) < len(want)
    assert _got(docs, 4, 85) == want


def test_edited_copies(spark):
    # Texts are made up: copies with ever more edits, so that similarities lie on both sides of the limit.
    chance = random.Random(8)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, "a b c"), (1006, "A B c"), (1007, "a " * 40_000), (1008, "a a a a a a")]
    for base, size in ((0, 12), (200, 60), (400, 400)):
        words = [f"w{chance.randrange(5000)}" for _ in range(size)]
        for i in range(90):
            copy = list(words)
            for _ in range(chance.randrange(0, max(2, size // 20))):
                copy[chance.randrange(size)] = f"x{chance.randrange(5000)}"
            rows.append((base + i, " ".join(copy)))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, node int")
    want = _expected(rows, 4, 85)
    assert _got(docs, 4, 85) == want
    assert _got(docs, 4, 85, cell=20) == want
    assert similar_documents(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(3, "x y z x y z q"), (3, "x y z x y z q"), (None, "x y z x y z q"), (2, "other words"), (None, "alone here")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id or 0), (r.component_id or 0)) for r in similar_documents(docs).collect())
    assert got == [(0, 0), (0, 3), (2, 2), (3, 3), (3, 3)]


def test_links_are_few():
    base = np.arange(1000, dtype=np.uint64)
    assert len(links_within([np.append(base, np.uint64(5000 + i)) for i in range(300)], 80)) == 299


def test_similar_sets_share_keys_in_both_kinds_of_segments():
    chance, kinds = np.random.default_rng(3), set()
    for percent in (80, 85):
        bands = segments(percent)
        for size in [*range(1, 60), 100, 300]:
            values = chance.integers(0, 1 << 63, 2 * size, np.uint64)
            small = values[:size]
            for common in range(size, size // 2, -1):
                other = np.append(small[:common], values[size:size + chance.integers(0, size)])
                if 100 * common < percent * (size + len(other) - common):
                    continue
                band = int(np.searchsorted(bands.starts, min(size, len(other)), "right")) - 1
                kinds.add(bands.allocation(band)[1] > 0)
                of_band = [{k for k in bands.of(s).tolist() if (k % (1 << 64)) >> (64 - GROUP_BITS) == band} for s in (small, other)]
                assert len(of_band[0] & of_band[1]) >= bands.shared(band) > 0
    assert kinds == {True, False}


def test_small_unrelated_sets_rarely_meet():
    chance, seen = np.random.default_rng(4), {}
    sets = [chance.integers(0, 1 << 63, 5 + i % 20, np.uint64) for i in range(4_000)]
    for i, values in enumerate(sets):
        for key in segments(80).of(values).tolist():
            seen.setdefault(key, set()).add(i)
    assert max(map(len, seen.values())) < 200


def test_copies_are_indexed_once():
    batch = pa.RecordBatch.from_pydict({"text": ["One text of a few words more", "one text of a  few words more"] * 3_000 + ["", None]})
    entries = sum(b.num_rows for b in index_entries(iter([batch]), 4, 85))
    assert entries == sum(b.num_rows for b in index_entries(iter([batch.slice(0, 1)]), 4, 85)) > 0


def test_large_sets_are_compared_in_more_cells(spark, monkeypatch):
    rows = [(i, " ".join(f"w{j}" for j in range(200)) + f" end{i}") for i in range(60)]
    monkeypatch.setattr("scdflow.llm.similar_documents.CELL_SHINGLES", 2_000)
    assert {c for _, c in _got(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).values()} == {0}
