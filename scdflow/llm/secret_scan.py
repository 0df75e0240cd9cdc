"""Find secrets in texts, also those that only their company gives away, with Spark's own functions alone.

Three kinds are certain: values assigned to a telling name, cloud access keys, and long hexadecimal strings. Others are
weak candidates: a user name, a random-looking word or a web address is harmless by itself. A credential has several
parts, though, so a weak candidate is reported where its complement stands nearby in the same scope, a stretch of text
without an empty line: a user name next to a secret, a random word next to an identifier, an address next to both.

Parts are rows with an interval of their text. They meet in an interval join over stretches of `reach` characters, so a
part is only compared with the few around it, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from scdflow.llm.spans import between, matches

#: The certain kinds in the order in which spans with one start are listed.
CERTAIN = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
}
#: Kinds that need company, listed after the certain ones.
WEAK = {
    "identity": r"""(?i)(?<![a-z0-9])(?:user(?:_?name)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}+""",
    "value": r"(?<![A-Za-z0-9+/_-])(?!AKIA[A-Z0-9]{12})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+",
    "endpoint": r"""(?i)(?<![a-z0-9])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""",
}
IDENTIFIERS, SECRETS = ("access", "identity"), ("assign", "hex", "value")
EMPTY_LINE = r"\n[ \t\r]*\n"
SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def _spans(text: Column, kind: str, shift: Column) -> Column:
    """The valid matches of a kind as (start, place, end, kind)."""
    pattern = (CERTAIN | WEAK)[kind]
    found = matches(text, pattern)
    if kind == "assign":  # the value counts, not its name
        found = F.filter(found, lambda m: F.length(F.regexp_extract(m.value, pattern, 2)) >= 8)
    place = F.lit([*CERTAIN, *WEAK].index(kind))
    return F.transform(found, lambda m: F.struct((m.start + shift).alias("start"), place.alias("place"), (m.end + shift).alias("end"), F.lit(kind).alias("kind")))


def linked_parts(docs: DataFrame, reach: int = 200) -> DataFrame:
    """`doc_id`, `same` (a hash of the text) and `linked`: the weak candidates of each text that have company within `reach` characters.

    Only texts with an identifier can have any, so the others are left out at once.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(
        F.col("text").rlike(CERTAIN["access"]) | F.col("text").rlike(WEAK["identity"]))
    scopes = texts.select("doc_id", F.xxhash64("text").alias("same"), F.explode(between(F.col("text"), EMPTY_LINE)).alias("scope"))
    scopes = scopes.select("doc_id", "same", F.col("scope.start").alias("scope"), F.col("scope.value").alias("stretch"))
    every = F.concat(*(_spans(F.col("stretch"), k, F.col("scope")).cast(SPAN) for k in CERTAIN | WEAK))
    parts = scopes.select("doc_id", "same", "scope", F.explode(every).alias("part")).distinct()

    stretches = lambda low, high: F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach)))
    weak = (parts.where(F.col("part.kind").isin(*WEAK))
            .withColumn("stretch", stretches(F.col("part.start") - reach, F.col("part.end") + reach)))
    company = parts.select(F.col("doc_id").alias("d"), F.col("same").alias("s"), F.col("scope").alias("c"), F.col("part").alias("other")).withColumn(
        "b", stretches(F.col("other.start"), F.col("other.end")))
    near = (F.col("other.end") >= F.col("part.start") - reach) & (F.col("other.start") <= F.col("part.end") + reach)
    met = weak.join(company, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("same") == F.col("s")) & (F.col("scope") == F.col("c"))
                    & (F.col("stretch") == F.col("b")) & near)
    overlaps = (F.col("other.start") < F.col("part.end")) & (F.col("other.end") > F.col("part.start"))
    beside = lambda kinds: F.bool_or(F.col("other.kind").isin(*kinds) & ~overlaps)
    judged = met.groupBy("doc_id", "same", "part").agg(
        beside(IDENTIFIERS).alias("identified"), beside(SECRETS).alias("secret"), F.bool_or(F.col("other.kind").isin(*CERTAIN) & overlaps).alias("known"))
    kind = F.col("part.kind")
    complete = F.when(kind == "identity", F.col("secret")).when(kind == "value", F.col("identified")).otherwise(F.col("identified") & F.col("secret"))
    return judged.where(complete & ~F.col("known")).groupBy("doc_id", "same").agg(F.collect_list("part").alias("linked"))


def secret_spans(docs: DataFrame, keep: tuple[str, ...] = (), reach: int = 200) -> DataFrame:
    """`doc_id`, the columns `keep`, and `secrets`: (start, place, end, kind) in order of start, then kind, for every row.

    Borders count code points. Certain kinds are always listed, weak ones by the company they keep, and not where they
    overlap a certain one. A null or empty text has none; repeated rows and rows without an id stay, each with its own
    text's spans. Further columns are left out, as texts need not be shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    certain = F.concat(*(_spans(text, k, F.lit(0)).cast(SPAN) for k in CERTAIN))
    found = docs.select("doc_id", *keep, F.xxhash64(text).alias("same_text__"), certain.alias("secrets"))
    linked = linked_parts(docs, reach).select(F.col("doc_id").alias("id__"), F.col("same").alias("same__"), "linked")
    joined = found.join(linked, F.col("doc_id").eqNullSafe(F.col("id__")) & (F.col("same_text__") == F.col("same__")), "left")
    every = F.concat("secrets", F.coalesce(F.col("linked").cast(SPAN), F.array().cast(SPAN)))
    return joined.select("doc_id", *keep, F.sort_array(every).alias("secrets"))


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each certain kind, a digest of these, and all spans as `kind:start:end`."""
    listed = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda k: F.size(F.filter("secrets", lambda s: s.kind == k)).cast("long").alias(f"n_{k}")
    return secret_spans(docs).select("doc_id", *map(count, CERTAIN), F.sha2(listed(F.filter("secrets", lambda s: s.place < len(CERTAIN))), 256).alias("base_sha256"),
                                     listed(F.col("secrets")).alias("spans"))
