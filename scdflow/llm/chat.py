"""Format conversations for training, in windows of a token budget.

Running totals of the turns' tokens decide where windows end, always between turns. A later window starts
with the conversation's system turn and the last few turns before it, as context: these repeated turns
are masked, so that every assistant text is a target exactly once.

Everything is built from Spark's own functions. Windows are chosen on token counts alone, and texts join them
afterwards. Running totals are taken within short stretches of turns
that start from the sums of the stretches before them, so one endless conversation is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates, as (first character, rest); a text never shows one unescaped.
CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
STRETCH = 256


def escape(text: Column) -> Column:
    """Put one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def most_tokens(role: Column, text: Column) -> Column:
    """The bytes of a formatted turn: no tokenizer makes more tokens of it."""
    return F.octet_length(escape_role(role)) + F.octet_length(escape(text)) + len(TURN_START + "\n" + TURN_END)


def _with_running_tokens(turns: DataFrame) -> DataFrame:
    """Add `before` and `after`, tokens of the conversation before each turn and with it, and its first `system` turn."""
    key = ["conv_id", "stretch"]
    system = F.min(F.when(F.col("place.role") == "system", F.struct("place", "tokens")))
    sums = turns.groupBy(key).agg(F.sum("tokens").alias("own"), system.alias("system"))
    whole = Window.partitionBy("conv_id")
    earlier = sums.select(F.col("conv_id").alias("c"), F.col("stretch").alias("s"), F.min("system").over(whole).alias("system"), F.coalesce(
        F.sum("own").over(whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    joined = turns.join(earlier, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s")))
    inside = F.sum("tokens").over(Window.partitionBy(key).orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumn("after", F.col("earlier") + inside).withColumn("before", F.col("after") - F.col("tokens"))


def _placements(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Which turns each window shows, in the order of `before`, and whether they are repeated. Needs no texts."""
    room = F.greatest(budget - F.coalesce("system.tokens", F.lit(0)), F.lit(0))
    placed = _with_running_tokens(turns).withColumn("history", F.least(F.lit(history), F.floor(room / 2)))
    placed = placed.withColumn("fresh", F.greatest(F.floor((room - F.col("history")) / 2), F.lit(1)))
    placed = placed.withColumn("window", F.floor(F.col("before") / F.col("fresh")))
    own = Window.partitionBy("conv_id", "window")
    placed = placed.withColumns({"start": F.min("before").over(own), "end": F.max("after").over(own)})
    following = F.floor(F.col("end") / F.col("fresh"))

    def shown(window: Column, before: Column, row: str, repeated: bool) -> Column:
        return F.struct(window.alias("window"), before.cast("long").alias("before"), F.col(row).alias("row"), F.lit(repeated).alias("repeated"))

    is_system = F.col("place").eqNullSafe(F.col("system.place"))
    recent = (F.col("before") >= F.col("end") - F.col("history")) & (following > F.col("window")) & ~is_system
    opens = (F.col("before") == F.col("start")) & (F.col("place") > F.col("system.place"))
    return placed.select("conv_id", F.explode(F.array_compact(F.array(
        shown(F.col("window"), F.col("before"), "place.row", False),
        F.when(recent, shown(following, F.col("before"), "place.row", True)),
        F.when(opens, shown(F.col("window"), F.lit(-1), "system.place.row", True))))).alias("shown")).select("conv_id", "shown.*")


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None) -> DataFrame:
    """One row per window of a conversation (`conv_id`, `turn`, `role`, `text`).

    `formatted` is the text to train on, `loss_spans` are the code points that count as targets, and
    `n_repeated` tells how many turns at the start are repeated context. `window` orders a conversation's
    windows. The system turn and at most `history` tokens of earlier turns are repeated, and new turns fill at
    most half of what is left before a window closes. So a window exceeds the budget only if it shows
    a turn, new or the system's, of more than a quarter of the budget.

    `tokens` gives each turn's tokens, marks included, such as a column of counts made beforehand. Without it, or where
    it is null, a turn counts as many tokens as it has bytes: the budget holds for every tokenizer, in shorter windows.

    Turns follow `turn`, those without a number last, then `role`, then how `text` begins; repeated rows are
    repeated turns. A null role or text is empty, a null `conv_id` is a conversation of its own, further columns are
    ignored, and an empty table gives no windows.
    """
    last = F.lit((1 << 63) - 1)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    counted = most_tokens(role, text) if tokens is None else F.coalesce(tokens, most_tokens(role, text))
    turns = conversations.select("conv_id", F.coalesce(F.col("turn").cast("long"), last).alias("turn"), role.alias("role"), text.alias("text"),
                                 counted.cast("long").alias("tokens"))
    row = F.unhex(F.md5(F.to_json(F.struct("conv_id", "turn", "role", "text")))).alias("row")
    places = turns.select("conv_id", F.floor(F.col("turn") / STRETCH).alias("stretch"), "tokens",
                          F.struct("turn", "role", F.substring("text", 1, 64).alias("begin"), row).alias("place"))
    texts = turns.select(row, "role", "text").groupBy("row").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    windows = (_placements(places, budget, history).join(texts, "row").groupBy("conv_id", "window")
               .agg(F.sort_array(F.collect_list(F.struct("before", "role", "text", "repeated"))).alias("turns"))
               .where(F.exists("turns", lambda t: ~t.repeated)))

    escaped = windows.select("conv_id", "window", F.transform("turns", lambda t: F.struct(
        escape_role(t.role).alias("role"), escape(t.text).alias("text"),
        (~t.repeated & (t.role == "assistant")).alias("target"), t.repeated.alias("repeated"))).alias("turns"))
    start = F.lit(len(TURN_START) + 1)
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        text_at = state["at"] + start + F.length(t.role)
        text_end = text_at + F.length(t.text)
        span = F.array(F.struct(text_at.alias("start"), text_end.alias("end")))
        return F.struct((text_end + len(TURN_END)).alias("at"),
                        F.when(t.target, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return escaped.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(TURN_START), t.role, F.lit("\n"), t.text, F.lit(TURN_END))), "").alias("formatted"),
        F.aggregate("turns", none, step, lambda s: s["spans"]).alias("loss_spans"),
        F.size(F.filter("turns", lambda t: t.repeated)).alias("n_repeated"))


def read_back(windows: DataFrame) -> DataFrame:
    """Recover `turns` (role and text of the new turns) and `targets` (the texts under the loss mask) of each window."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - F.col("n_repeated") - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(unescape_role(F.substring(role, F.lit(len(TURN_START) + 1), F.length(role))).alias("role"),
                        unescape(F.substring(piece, F.length(role) + 2, F.length(piece))).alias("text"))

    return windows.select(
        "conv_id", "window", F.transform(new, turn).alias("turns"), F.length("formatted").alias("formatted_chars"),
        F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s.start + 1, s.end - s.start))).alias("targets"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows say: turns, targets and length. A digest needs its whole conversation at once."""
    read = read_back(windows).select(
        "conv_id", "formatted_chars", F.size("turns").cast("long").alias("n"), F.struct(
            "window", F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("turns"),
            F.array_join("targets", "").alias("targets")).alias("said"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list("said")).alias("said"))
    loss = F.array_join("said.targets", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("said.turns", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
