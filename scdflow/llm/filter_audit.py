"""How the filters of a corpus overlap: what each removes in every order, and its fair share of all removals.

The filters play a removal game: a coalition of filters is worth the rows that fail at least one of them. A row
only matters by the set of filters that it fails, so a few counts per part of the corpus say everything, and
all further work is on coalitions, not on rows:

* Steps. A filter that runs after others removes what the coalition with it is worth beyond the one without it.
* Shares. The potential of a game (Hart and Mas-Colell) is the average over its coalition's members of the
  potential without the member, plus the coalition's worth divided by its size. A filter's Shapley value is the
  potential of all filters less the potential without it. Potentials are multiplied by the factorial of the
  coalition's size, which keeps every number whole.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, functions as F

WORDS = "[ \t-\r]+"


def _size(coalition: int) -> int:
    return coalition.bit_count()


def with_potentials(parts: DataFrame, n_filters: int, worth: str = "removed") -> DataFrame:
    """Add `potential`: for each coalition its potential times the factorial of its size, from the array `worth`."""
    everyone = (1 << n_filters) - 1
    name = lambda s: f"potential_{s}"
    parts = parts.withColumn(name(0), F.lit(0).cast("long"))
    for size in range(1, n_filters + 1):  # a level needs only the one before it
        level = [s for s in range(everyone + 1) if _size(s) == size]
        without = lambda s: [F.col(name(s & ~(1 << i))) for i in range(n_filters) if s >> i & 1]
        parts = parts.withColumns({name(s): sum(without(s), F.get(worth, F.lit(s)) * factorial(size - 1)) for s in level})
    coalitions = [name(s) for s in range(everyone + 1)]
    return parts.withColumn("potential", F.array(*coalitions)).drop(*coalitions)


def filter_interactions(judged: DataFrame, filters: list[str], part: str = "part", losses: tuple[str, ...] = ()) -> DataFrame:
    """One row for each part, order of the filters and step, with whole numbers:

    `kept` rows after the step, `removed` by it, `redundant` (the step's filter fails them, but an earlier one
    removed them), `unique_fails` (this filter alone fails them), `<loss>_lost` (removed rows for which the
    boolean column `loss` holds), and `shapley`: the filter's removals summed over all orders.

    `filters` names boolean columns that are true where a row fails; null counts as passed. Rows count as often
    as they occur, a null part is a part of its own, and an empty table gives no rows. The result has n! * n
    rows a part, so this is for a handful of filters.
    """
    n = len(filters)
    everyone = (1 << n) - 1
    fails = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counted = judged.groupBy(F.col(part).alias("part"), fails.alias("fails")).agg(
        F.count("*").alias("removed"), *(F.count_if(F.coalesce(F.col(x), F.lit(False))).alias(x) for x in losses))
    worth = lambda c: F.array(*(F.sum(F.when(F.col("fails").bitwiseAND(s) != 0, F.col(c)).otherwise(0)) for s in range(everyone + 1)))
    parts = counted.groupBy("part").agg(F.sum("removed").alias("rows"), *(worth(c).alias(c) for c in ("removed", *losses)))

    orders = F.from_json(F.lit(json.dumps(list(permutations(range(n))))), "array<array<int>>")
    steps = (with_potentials(parts, n).withColumn("order", F.explode(orders))
             .select("*", F.posexplode("order").alias("place", "filter"))
             .withColumn("own", F.expr("shiftleft(1, filter)"))
             .withColumn("before", F.aggregate(F.slice("order", F.lit(1), F.col("place")), F.lit(0), lambda s, f: s + F.call_function("shiftleft", F.lit(1), f))))
    of = lambda c, coalition: F.get(c, coalition)
    more = lambda c: of(c, F.col("before") + F.col("own")) - of(c, F.col("before"))
    names = F.array(*map(F.lit, filters))
    return steps.select(
        "part", F.array_join(F.transform("order", lambda f: F.get(names, f)), "").alias("filter_order"), (F.col("place") + 1).alias("step"),
        (F.col("rows") - of("removed", F.col("before") + F.col("own"))).alias("kept"), more("removed").alias("removed"),
        (of("removed", F.col("own")) - more("removed")).alias("redundant"),
        (of("removed", F.lit(everyone)) - of("removed", everyone - F.col("own"))).alias("unique_fails"),
        *(more(c).alias(f"{c}_lost") for c in losses),
        (of("potential", F.lit(everyone)) - n * of("potential", everyone - F.col("own"))).alias("shapley"))


def with_later_copies(rows: DataFrame, same: str, output: str) -> DataFrame:
    """Add `output`: whether a row with an equal value of `same` has a smaller `doc_id`; a null id comes after all others.

    The least id of each value is found by partial sums, and joined back by value and id together, so the
    copies of a frequent text never meet in one task.
    """
    first = rows.groupBy(F.col(same).alias("same__")).agg(F.min("doc_id").alias("least__"), F.lit(True).alias("first__"))
    found = rows.join(first, (F.col(same) == F.col("same__")) & F.col("doc_id").eqNullSafe(F.col("least__")), "left")
    return found.withColumn(output, F.col("first__").isNull()).drop("same__", "least__", "first__")


def failed_conditions(text: Column) -> dict[str, Column]:
    """Four conditions under which a text is dropped: short, repetitive, shouting, or with signs of markup."""
    words = F.array_remove(F.split(text, WORDS), "")
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def corpus_filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of five filters per language: those of :func:`failed_conditions`, and E, copies of an earlier text.

    A null text is empty, and a null language is the part ''. Documents without a label count as neither good
    nor toxic; of several labels of one id, any that says so counts. Texts are compared by SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), *(c.alias(k) for k, c in failed_conditions(text).items()),
                         F.unhex(F.sha2(text, 256)).alias("same")).checkpoint()
    marked = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = with_later_copies(judged, "same", "E").join(marked, F.col("doc_id") == F.col("labelled"), "left")
    return filter_interactions(judged, list("ABCDE"), losses=("good", "toxic"))
