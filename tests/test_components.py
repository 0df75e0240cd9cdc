"""Components of chains in bad orders, stars and odd edges; the number of rounds is counted by their checkpoints."""

import random

import pytest

from scdflow.operators.components import connected_components


def _order(kind, n):
    if kind == "ascending":
        return list(range(n))
    if kind == "random":
        return random.Random(4).sample(range(n), n)
    return [i // 2 if i % 2 else n - 1 - i // 2 for i in range(n)]  # small and large nodes in turn


@pytest.mark.parametrize("kind", ["ascending", "random", "alternating"])
def test_long_chain_settles_in_few_rounds(spark, monkeypatch, kind):
    rounds, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: rounds.append(1) or checkpoint(self))
    chain = _order(kind, 2_000)
    got = connected_components(spark.createDataFrame(list(zip(chain, chain[1:])), "x int, y int")).collect()
    assert len(got) == 2_000 and {r.label for r in got} == {0}
    assert len(rounds) <= 14


def test_odd_edges(spark):
    edges = [("b", "a"), ("a", "b"), ("c", "c"), (None, "a"), ("d", None), ("z", "y"), ("x", "z")] + [("hub", f"s{i}") for i in range(500)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "x string, y string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "x": "x", "y": "x", "z": "x", "hub": "hub"} | {f"s{i}": "hub" for i in range(500)}
    assert connected_components(spark.createDataFrame([], "x int, y int")).count() == 0
