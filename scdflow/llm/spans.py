"""Places of pattern matches in texts, from Spark's own functions and in time linear in a text's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

BLOCK = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value that is worked out once, even where `use` names it inside functions over arrays."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, the result of `step` over all values up to it; `step` must be associative.

    It works in blocks, so that very long arrays don't take quadratic time.
    """
    whole = lambda a: F.aggregate(a, start, step)

    def blocks(a: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.greatest(F.floor((F.size(a) - 1) / BLOCK), F.lit(0)).cast("int"))
        part = lambda b: F.slice(a, b * BLOCK + 1, BLOCK)
        bases = F.aggregate(F.transform(numbers, lambda b: whole(part(b))), F.array(start), lambda s, x: F.concat(s, F.array(step(F.element_at(s, -1), x))))
        inside = lambda b, base: bound(part(b), lambda p: F.transform(p, lambda _, i: step(base, whole(F.slice(p, F.lit(1), i + 1)))))
        return F.flatten(F.zip_with(numbers, F.slice(bases, F.lit(1), F.size(numbers)), inside))

    return bound(values, blocks)


def running_totals(values: Column) -> Column:
    return running(values, F.lit(0).cast("long"), lambda s, x: s + x)


def _cut(text: Column, pattern: str, use: Callable[[Column, Column, Column], Column]) -> Column:
    """`use` gets the pattern's matches, the stretches between them, and where each stretch ends with the match after it."""
    pieces = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))

    def placed(p: Column) -> Column:
        lengths = F.zip_with(p["gaps"], p["found"], lambda gap, m: (F.length(gap) + F.coalesce(F.length(m), F.lit(0))).cast("long"))
        return bound(running_totals(lengths), lambda ends: use(p["found"], p["gaps"], ends))

    return bound(pieces, placed)


def matches(text: Column, pattern: str, possible: Column | None = None, context: int = 0) -> Column:
    """Non-overlapping matches from the left as (start, end, value, before); only texts for which `possible` holds are searched.

    Places count code points. `before` is the text in front of the match, `context` code points at most. A match must
    have a character at least, and with a context of more than 0, `context` / 2 characters.
    """
    def spans(found: Column, gaps: Column, ends: Column) -> Column:
        piece = lambda i: F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), F.coalesce(F.get(gaps, i), F.lit("")))

        def span(value: Column, i: Column) -> Column:
            end = F.get(ends, i).cast("int")
            before = F.right(F.concat(piece(i - 2), piece(i - 1), piece(i)), F.lit(context)) if context else F.lit("")
            return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), before.alias("before"))

        return F.transform(found, span)

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    holds = text.rlike(pattern) if possible is None else possible & text.rlike(pattern)
    return F.when(holds, _cut(text, pattern, spans)).otherwise(none)


def between(text: Column, pattern: str) -> Column:
    """The stretches of a text between the matches of a pattern, as (start, value)."""
    def stretches(found: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(gaps, lambda gap, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).cast("int").alias("start"), gap.alias("value")))

    return _cut(text, pattern, stretches)
