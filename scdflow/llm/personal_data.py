"""Find and mask personal data with Spark's own functions alone.

Four kinds follow fixed patterns: email and IP addresses, card and phone numbers. Other private values, such as
access tokens and account numbers, have no certain pattern. For them several labelers vote on every long word
with digits: patterns of the value, a list of telling words before it, and its context. Nobody labelled the
data, so expectation-maximisation estimates from the votes on the whole corpus how reliable each labeler is,
and a logistic classifier is trained on the resulting probabilities. Only counts of vote combinations, at most
two to the number of labelers, leave Spark for that; the classifier comes back as an expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from scdflow.llm.spans import bound, matches, running

#: The fixed kinds in the order in which spans with one start are listed. The patterns start at the border of a
#: run of characters or where the last match ended, and never step back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A long word with a digit anywhere in it.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
#: Words that announce a private value.
TELLING = ["token", "secret", "password", "passwd", "key", "apikey", "api_key", "auth", "credential", "login", "account", "iban",
           "card", "konto", "passwort", "clave", "cuenta", "compte", "carte"]
CONTEXT = 24
BLOCK = 64
SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: from the right, every second digit counts twice, by its digits."""
    backwards = F.reverse(digits)

    def add(s: Column, i: Column) -> Column:
        d = F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return s + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def with_fixed_kinds(docs: DataFrame) -> DataFrame:
    """Add a column for each kind in PATTERNS with its valid matches."""
    text = F.coalesce("text", F.lit(""))
    possible = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = docs.withColumns({k: matches(text, p, possible.get(k)) for k, p in PATTERNS.items()})
    valid = lambda kind: F.filter(kind, lambda m: is_valid(kind, m.value))
    return found.withColumns({kind: valid(kind) for kind in PATTERNS})


def votes(candidate: Column) -> list[Column]:
    """What each labeler says of a candidate (`value`, and `before`, the text in front of it)."""
    value, before = candidate["value"], F.lower(candidate["before"])
    return [
        value.rlike("^[0-9a-f]{24,}$"),
        value.rlike("^[0-9]{12,19}$"),
        value.rlike("^[^0-9]*+[0-9][^A-Za-z]*+[A-Za-z][^0-9]*+[0-9][^A-Za-z]*+[A-Za-z][^0-9]*+[0-9]"),
        before.rlike(r"(?:^|[^a-z])(?:" + "|".join(TELLING) + r")[^a-z]*$"),
        before.rlike("[=:#]\\s*[\"']?$"),
        F.length(value) >= 16,
    ]


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add `candidates`: long words with digits that are no valid card number, with all votes as one number."""
    text = F.coalesce("text", F.lit(""))
    found = F.filter(matches(text, CANDIDATE, context=CONTEXT), lambda m: ~is_valid("card", m.value))

    def voted(m: Column) -> Column:
        number = sum((v.cast("int") * (1 << i) for i, v in enumerate(votes(m))), F.lit(0))
        return F.struct(m.start.alias("start"), m.end.alias("end"), m.value.alias("value"), number.alias("votes"))

    return docs.withColumn("candidates", F.transform(found, voted))


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds that a candidate is private: a constant, and a weight for each vote."""

    constant: float
    weights: tuple[float, ...]

    def accepts(self, combination: Column) -> Column:
        odds = F.lit(self.constant)
        for i, w in enumerate(self.weights):
            odds = odds + F.when(combination.bitwiseAND(1 << i) != 0, w).otherwise(0.0)
        return odds > 0


def estimate_reliability(fired: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each combination of votes marks a private value, by expectation-maximisation.

    `fired` has a row of votes per combination. The start takes the share of votes for private.
    """
    private = np.clip(fired.mean(1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * private, counts * (1 - private)])
        share = weight.sum(1) / weight.sum()
        rate = np.clip((weight @ fired + 0.5) / (weight.sum(1, keepdims=True) + 1), 1e-4, 1 - 1e-4)
        log = np.log(rate) @ fired.T + np.log(1 - rate) @ (1 - fired).T + np.log(np.maximum(share, 1e-9))[:, None]
        private = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
    return private


def train_spans(docs: DataFrame) -> SpanClassifier:
    """Learn from the votes on all candidates of `docs`; with no candidates, nothing is accepted."""
    counted = (with_candidates(docs).select(F.explode("candidates.votes").alias("votes")).groupBy("votes").count().orderBy("votes").collect())
    n = len(votes(F.struct(F.lit("").alias("value"), F.lit("").alias("before"))))
    if not counted:
        return SpanClassifier(-1.0, (0.0,) * n)
    fired = np.array([[r.votes >> i & 1 for i in range(n)] for r in counted], float)
    counts = np.array([r["count"] for r in counted], float)
    target = estimate_reliability(fired, counts)
    inputs, weights = np.column_stack([np.ones(len(fired)), fired]), np.zeros(n + 1)
    share = counts / counts.sum()
    for _ in range(50):  # Newton's method for logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (target - p)) - 1e-3 * weights
        bend = (inputs * (share * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(n + 1)
        weights = weights + np.linalg.solve(bend, slope)
    return SpanClassifier(float(weights[0]), tuple(map(float, weights[1:])))


def with_private_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add `private_spans` (start, place, end, kind) in order of start, then kind; borders count code points.

    Kinds are those of PATTERNS, then `secret` and `account` (digits alone) for what the classifier accepts.
    A null or empty text has no spans. All rows and columns stay, except columns named like a kind,
    `candidates` or `private_spans`.
    """
    columns = [c for c in docs.columns if c != "private_spans"]
    found = with_candidates(with_fixed_kinds(docs.drop(*PATTERNS, "candidates", "private_spans")))
    kept = [c for c in columns if c not in (*PATTERNS, "candidates")]
    spans = lambda place, kind: F.transform(kind, lambda m: _span(m, place, F.lit(kind)))
    fixed = [spans(i, k) for i, k in enumerate(PATTERNS)]
    accepted = F.filter("candidates", lambda m: classifier.accepts(m.votes))
    kind = lambda m: F.when(m.value.rlike("^[0-9_-]+$"), "account").otherwise("secret")
    added = F.transform(accepted, lambda m: _span(m, len(PATTERNS), kind(m)))
    return found.select(*kept, F.sort_array(F.concat(*(s.cast(SPAN) for s in [*fixed, added]))).alias("private_spans"))


def _span(match: Column, place: int, kind: Column) -> Column:
    return F.struct(match.start.alias("start"), F.lit(place).alias("place"), match.end.alias("end"), kind.alias("kind"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one, named by the first.

    `spans` are in order of start. Many of them are cut from one piece of the text at a time, as finding a place takes
    longer the further it is from the start.
    """
    def joined(spans: Column, reached: Column) -> Column:
        """`reached` is the furthest end of all spans up to each one."""
        before = lambda i: F.coalesce(F.get(reached, i - 1), F.lit(0))
        first = F.filter(F.transform(spans, lambda s, i: F.struct(before(i).alias("at"), s["start"].alias("start"), s["kind"].alias("kind"))),
                         lambda s: s["start"] >= s["at"])

        def block(own: Column) -> Column:
            base = F.get(own, F.lit(0))["at"]
            piece = F.substring(text, base + 1, F.element_at(own, -1)["start"] - base)
            return bound(piece, lambda p: F.array_join(F.transform(own, lambda s: F.concat(
                F.substring(p, s["at"] - base + 1, s["start"] - s["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))), ""))

        blocks = lambda all: F.transform(F.sequence(F.lit(0), F.floor((F.size(all) - 1) / BLOCK).cast("int")),
                                         lambda b: bound(F.slice(all, b * BLOCK + 1, BLOCK), block))
        return F.concat(F.array_join(bound(first, blocks), ""), F.substring(text, F.element_at(reached, -1) + 1, F.length(text)))

    ends = lambda s: running(F.transform(s, lambda x: x["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, bound(spans, lambda s: bound(ends(s), lambda reached: joined(s, reached)))).otherwise(text)


def private_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each fixed kind, a digest of these, and all spans as `kind:start:end`."""
    spans = with_private_spans(docs.select("doc_id", "text"), train_spans(docs.select("text")))
    listed = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda k: F.size(F.filter("private_spans", lambda s: s.kind == k)).cast("long").alias(f"n_{k}")
    return spans.select("doc_id", *map(count, PATTERNS),
                        F.sha2(listed(F.filter("private_spans", lambda s: s.place < len(PATTERNS))), 256).alias("base_sha256"),
                        listed(F.col("private_spans")).alias("spans"))
