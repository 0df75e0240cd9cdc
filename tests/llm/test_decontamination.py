"""Greedy string tiling against a plain version, and benchmark passages that the test hides in documents."""

import random

from scdflow.llm.decontamination import Benchmark, contaminated_documents, with_benchmark_matches
from scdflow.sources import load_table


def _plain_tiling(text, item, least):
    """Mark the longest common free run until none of the least length is left."""
    free_text, free_item, tiles = [True] * len(text), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and free_text[i + n] and free_item[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append(n)
        free_text[i:i + n], free_item[j:j + n] = [False] * n, [False] * n


def test_tiling_matches_the_plain_version():
    chance = random.Random(3)
    for _ in range(150):
        item = [chance.choice("abcde") for _ in range(chance.randint(4, 18))]
        text = [chance.choice("abcdef") for _ in range(chance.randint(1, 40))]
        at = chance.randint(0, len(text))
        text[at:at] = item[len(item) // 2:] + item[:len(item) // 2]
        index = Benchmark([("1", " ".join(item))], 3)
        got = index.tiles(index.words.of(" ".join(text)), index.words.items[0])
        assert sorted(got) == sorted(_plain_tiling(text, item, 3))


def test_finds_whole_reordered_and_restyled_passages(spark):
    # The passages and documents are made up for this test.
    passage = "the quick brown fox jumps over the lazy dog while seven clever ducks watch from the river bank"
    words = passage.split()
    around = " ".join(f"word{i}" for i in range(300))
    docs = [(1, f"{around} {passage} {around}"), (2, around + " ".join([""] + words[9:] + ["and"] + words[:9]) + " " + around),
            (3, passage.upper().replace(" ", ", ")), (4, around), (5, " ".join(words[:5]) + " " + around), (6, None), (7, ""),
            (None, passage), (1, passage), (8, "tiny one")]
    items = spark.createDataFrame([(1, passage), (2, "tiny one"), (3, None), (4, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item_id int")
    got = sorted(((r.doc_id or 0), r.item_id) for r in contaminated_documents(docs, items).collect())
    assert got == [(0, "1"), (1, "1"), (1, "1"), (2, "1"), (3, "1"), (8, "2")]
    blocks = with_benchmark_matches(docs, items, block_bytes=10).collect()
    assert len(blocks) == 10 and sum(len(r.benchmark_matches) for r in blocks) == 6
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert contaminated_documents(docs, items.limit(0)).count() == 0


def test_real_passages_are_found_and_no_others(spark, small):
    docs, items = load_table(spark, small, "documents"), load_table(spark, small, "benchmark")
    plain = lambda text: " ".join(Benchmark([], 4).words.plain(w) for w in text.split())
    texts = {r.doc_id: plain(r.text) for r in docs.collect()}
    passages = {str(r.item_id): plain(r.text) for r in items.collect()}
    want = {(d, i) for d, text in texts.items() for i, passage in passages.items() if passage in text}
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()} == want
