"""Conversations formatted into windows that fit a token budget.

A turn is written as ``<|turn|>role\\ntext<|end|>\\n``. Windows are cut between
turns. Each one opens with the conversation's system turn and a few turns of
history; both are repeated there as context, and only assistant texts that
are new in a window count towards the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
# Share of the budget that the last two turns may take when they are repeated at the
# start of a window, and that a system turn may take to be repeated in all of them.
HISTORY_SHARE = 0.25
SYSTEM_SHARE = 0.5
TURN, END = "<|turn|>", "<|end|>\n"


def escape(text: F.Column) -> F.Column:
    """Write control strings so that no tokenizer or reader takes them for marks.

    Covers marks such as ``<|end|>``, ``</s>`` and ``[INST]``. ``unescape`` gives
    the text back exactly.
    """
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    return F.regexp_replace(F.regexp_replace(text, r"<(?=\||/?s>)", "&lt;"), r"\[(?=/?INST\])", "&#91;")


def unescape(text: F.Column) -> F.Column:
    for written, meant in (("&lt;", "<"), ("&#91;", "["), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(written), F.lit(meant))
    return text


def token_estimate(text: F.Column) -> F.Column:
    """Tokens that a byte-pair tokenizer makes of a text, rather too many than too few.

    Counts up to three ASCII letters as one, other ASCII characters and
    additional white space one each, and all else by its bytes.
    """
    ascii_tokens = F.regexp_count(text, F.lit(r"[A-Za-z]{1,3}|[^A-Za-z\s]|\s(?=\s)|[\n\r\t](?!\s)"))
    return (ascii_tokens + F.octet_length(text) - F.length(text)).cast("int")


def choose_windows(turns: DataFrame, budget: int) -> DataFrame:
    """Windows of numbered turns (conv_id, position, role, tokens): conv_id, window, first, last and ``context``.

    A running sum of tokens closes a window before the turn that would exceed
    its room. ``context`` lists the positions repeated at its start: the system
    turn, and as many of the last turns before it as fit. Only numbers are
    gathered for each conversation, and every turn is looked at once.
    """
    listed = F.array_sort(F.collect_list(F.struct("position", "tokens", "role")))
    talks = turns.groupBy("conv_id").agg(listed.alias("turns")).withColumn("opening", F.col("turns")[0])
    repeated = (F.col("opening.role") == "system") & (F.col("opening.tokens") <= budget * SYSTEM_SHARE)
    talks = talks.withColumn("system", F.when(repeated, F.col("opening.tokens")).otherwise(0))
    history = int(budget * HISTORY_SHARE)

    number = lambda value: value.cast("int") if isinstance(value, F.Column) else F.lit(value).cast("int")
    window = lambda first, used, back, further: F.struct(
        number(first).alias("first"), number(0).alias("last"), number(used).alias("used"), number(back).alias("back"), number(further).alias("further")
    )
    empty = F.array().cast("array<struct<first:int,last:int,used:int,back:int,further:int>>")
    start = F.struct(empty.alias("closed"), window(0, 0, 0, 0).alias("open"), number(0).alias("back"), number(0).alias("further"))

    def take(state: F.Column, turn: F.Column) -> F.Column:
        own = state["open"]
        room = F.when(own["first"] == 0, budget).otherwise(budget - F.col("system") - history)
        alone = (turn["position"] == own["first"]) | ((turn["position"] == 1) & (F.col("system") > 0))
        full = (own["used"] + turn["tokens"] > room) & ~alone
        closed = F.concat(state["closed"], F.array(own.withField("last", turn["position"])))
        longer = window(own["first"], own["used"] + turn["tokens"], own["back"], own["further"])
        return F.struct(
            F.when(full, closed).otherwise(state["closed"]).alias("closed"),
            F.when(full, window(turn["position"], turn["tokens"], state["back"], state["further"])).otherwise(longer).alias("open"),
            turn["tokens"].alias("back"),
            state["back"].alias("further"),
        )

    found = F.aggregate("turns", start, take, lambda state: F.concat(state["closed"], F.array(state["open"].withField("last", F.size("turns")))))
    windows = talks.select("conv_id", "system", F.posexplode(found).alias("window", "w")).select("conv_id", "system", "window", "w.*")
    first, back, further = F.col("first"), F.col("back"), F.col("further")
    left = F.least(F.lit(history), F.lit(budget) - F.col("system") - F.col("used"))
    before = first - (F.col("system") > 0).cast("int")
    recent = F.when((before >= 2) & (back + further <= left), F.array(first - 2, first - 1)).when((before >= 1) & (back <= left), F.array(first - 1))
    none = F.array().cast("array<int>")
    context = F.concat(F.when(F.col("system") > 0, F.array(F.lit(0))).otherwise(none), F.coalesce(recent, none))
    return windows.select("conv_id", "window", "first", "last", F.when(first > 0, context).otherwise(none).alias("context"))


def format_conversations(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """One row per window: conv_id, ``window``, ``formatted``, ``context_turns`` and ``loss``.

    ``turns`` has conv_id, turn, role and text; rows go in order of turn, ties
    in order of role and text, nulls first. Null roles and texts count as
    empty. ``loss`` lists start and length, in characters of ``formatted``, of
    the texts to learn. ``context_turns`` says how many turns at the start are
    repeated. A turn that exceeds the budget by itself, or together with the
    system turn, is kept whole in a window of its own. A system turn of over
    half the budget isn't repeated.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select("conv_id", "turn", blank("role").alias("role"), blank("text").alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    head = F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    numbered = rows.select("conv_id", (F.row_number().over(order) - 1).alias("position"), "role", head.alias("head"), escape(F.col("text")).alias("body"))

    costs = numbered.withColumn("tokens", token_estimate(F.concat("head", "body", F.lit(END))))
    windows = choose_windows(costs, budget)
    own = F.sequence("first", F.col("last") - 1)
    places = windows.select(F.col("conv_id").alias("talk"), "window", F.size("context").alias("context_turns"), F.posexplode(F.concat("context", own)).alias("slot", "at"))
    shown = places.join(numbered, F.col("talk").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("position")))
    pieces = F.array_sort(F.collect_list(F.struct("slot", "head", "body", "role")))
    written = shown.groupBy("conv_id", "window", "context_turns").agg(pieces.alias("pieces"))

    # A window has few turns, since each takes some tokens of the budget.
    ends = F.aggregate(
        "pieces",
        F.array(F.lit(0)),
        lambda at, p: F.concat(at, F.array(F.element_at(at, -1) + F.length(p["head"]) + F.length(p["body"]) + len(END))),
    )
    spans = F.transform(
        "pieces",
        lambda p, i: F.struct(
            (F.get("places", i) + F.length(p["head"])).alias("start"),
            F.length(p["body"]).alias("length"),
            ((p["role"] == "assistant") & (i >= F.col("context_turns"))).alias("learned"),
        ),
    )
    return written.withColumn("places", ends).select(
        "conv_id",
        "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        "context_turns",
        F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["length"])).alias("loss"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per conversation its turns and learned texts as counts and SHA-256."""
    written = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda t: t != "")
    new = F.slice(written, F.col("context_turns") + 1, F.greatest(F.size(written) - F.col("context_turns"), F.lit(0)))
    lines = F.transform(new, lambda t: F.substring(t, len(TURN) + 1, 1 << 30))
    read = windows.select(
        "conv_id",
        "window",
        F.size(new).alias("n"),
        F.array_join(F.transform(lines, lambda t: F.concat(unescape(t), F.lit("\n"))), "").alias("text"),
        F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "").alias("learned"),
        F.length("formatted").alias("chars"),
    )
    parts = F.array_sort(F.collect_list(F.struct("window", "text", "learned")))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), parts.alias("parts"))
    learned = F.array_join(F.transform("parts", lambda p: p["learned"]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(F.transform("parts", lambda p: p["text"]), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
