"""Chat formatting in budgeted windows, in DataFrame functions only.

Turns stand between marks, and whatever in a text or role could pass for a control string of this or
another common chat template gets a backslash, which reading back removes. Prefix sums of the turns' tokens
cut a conversation into windows of whole turns. Each window repeats the system turn and a limited history
as context; only its own assistant turns are targets, so each is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"

#: What follows the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, [INST], [/INST].
_CONTROL = r"(\||/?s>|</?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string; ``unescape`` takes one away."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """Tokens that a subword tokenizer makes of a text at most or nearly so: four letters or digits, or one mark, each."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) as windows of about ``budget`` tokens.

    Returns ``conv_id, window, formatted, n_context, n_turns, n_tokens, loss``: ``formatted`` holds first
    ``n_context`` repeated turns (the system turn, then at most ``history`` tokens of what came before), then
    ``n_turns`` new ones; ``loss`` lists start and length, in characters, of the escaped text of each new
    assistant turn. ``tokens`` counts a text's tokens; by default they are estimated.

    Turns go by ``turn``, then role and text, nulls first; a null role or text is empty. Repeated rows are
    turns of their own, and all turns without a conversation id form one conversation. Turns are never cut: one
    that exceeds the budget has a window of its own, which is then longer. A leading system turn is repeated whole.
    """
    count = estimated_tokens(F.col("text")) if tokens is None else tokens
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = W.partitionBy("conv_id")
    room = max(1, (budget - history) // 2)
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("size", (count + 6).cast("long"))
        .withColumn("n", F.row_number().over(order))
        .withColumn("after", F.sum("size").over(order.rowsBetween(W.unboundedPreceding, W.currentRow)))
        .withColumn("before", F.col("after") - F.col("size"))
        # A long turn, and what comes after one, start a new window; so does every room-th token.
        .withColumn("long", (F.col("size") > room).cast("int"))
        .withColumn("breaks", F.sum(F.col("long") * 2).over(order.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("long"))
        .withColumn("spot", F.struct("breaks", F.floor(F.col("before") / room).alias("step")))
        .withColumn("window", F.dense_rank().over(whole.orderBy("spot")) - 1)
        .withColumn("turn_text", F.concat(F.lit(START), escape(F.col("role")), F.lit(BODY), escape(F.col("text")), F.lit(END)))
    )
    system = F.when((F.col("n") == 1) & (F.col("role") == "system"), F.col("turn_text"))
    first = F.row_number().over(W.partitionBy("conv_id", "window").orderBy("n")) == 1
    past = F.when(~((F.col("n") == 1) & (F.col("role") == "system")), F.struct("n", "turn_text", "before"))
    recent = F.collect_list(past).over(whole.orderBy("before").rangeBetween(-history, -1))
    rows = (
        rows.withColumn("system", F.max(system).over(order.rowsBetween(W.unboundedPreceding, W.currentRow)))
        .withColumn("recent", recent).withColumn("first", first)
    )
    context = F.when(
        F.col("first") & (F.col("n") > 1),
        F.concat(
            F.when(F.col("system").isNotNull(), F.array("system")).otherwise(F.array().cast("array<string>")),
            F.transform("recent", lambda t: t["turn_text"]),
        ),
    )
    windows = rows.withColumn("context", context).groupBy("conv_id", "window").agg(
        F.max("context").alias("context"), F.sum("size").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("n", "turn_text", "role"))).alias("turns"),
    )
    head = F.coalesce(F.array_join("context", ""), F.lit(""))
    return windows.select(
        "conv_id", "window", F.concat(head, F.array_join(F.transform("turns", lambda t: t["turn_text"]), "")).alias("formatted"),
        F.coalesce(F.size("context"), F.lit(0)).alias("n_context"), F.size("turns").alias("n_turns"), "n_tokens",
        _targets(F.length(head)).alias("loss"),
    )


def _targets(head: Column) -> Column:
    """Where the assistant texts among ``turns`` stand after ``head`` characters of context."""
    lead = len(START) + len("assistant") + len(BODY)
    place = F.struct(F.lit(0).alias("start"), F.lit(0).alias("length"))
    ends = F.aggregate(
        "turns", F.struct(head.alias("at"), F.array(place).alias("found")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["turn_text"])).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(s["found"], F.array(F.struct(
                    (s["at"] + lead).alias("start"), (F.length(t["turn_text"]) - (lead + len(END))).alias("length"),
                ))),
            ).otherwise(s["found"]).alias("found"),
        ),
        lambda s: s["found"],
    )
    return F.slice(ends, 2, F.size("turns"))


def read_back(windows: DataFrame) -> DataFrame:
    """Recover each conversation from its formatted windows.

    Returns ``conv_id, turns, targets, formatted_chars``: role and text of every turn in order, the text under
    the loss mask in order, and the characters in all windows.
    """
    parts = F.slice(F.split("formatted", F.lit(r"\Q" + END + r"\E")), F.col("n_context") + 1, F.col("n_turns"))
    turn = lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescape(F.substring_index(p, BODY, -1)).alias("text"),
    )
    masked = F.transform("loss", lambda m: unescape(F.col("formatted").substr(m["start"] + 1, m["length"])))
    own = windows.select("conv_id", "window", F.transform(parts, turn).alias("turns"), masked.alias("targets"), F.length("formatted").alias("chars"))
    return own.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("windows"), F.sum("chars").alias("formatted_chars")
    ).select(
        "conv_id", F.flatten("windows.turns").alias("turns"), F.flatten("windows.targets").alias("targets"), "formatted_chars"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and describe what was read with hashes.

    ``turns_sha256`` covers role and text of each turn, each ended by a line break; ``loss_sha256`` and
    ``loss_chars`` cover the text to learn.
    """
    back = read_back(format_windows(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("targets", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
