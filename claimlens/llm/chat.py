"""Conversations as training texts of a bounded size, with masks for the loss.

A long conversation becomes several windows.  Prefix sums of the turns' sizes
say which turns share a window, so windows begin and end with turns.  Each
later window starts with the system turn and the last turns of the window
before, which the mask leaves out: every answer is learned from once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import saved

ROLE, TEXT, END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
BLOCK = 256

# What follows the first character of control strings in common chat templates.
_TAIL = r"(?=\||/?s>|</?SYS>>|/?INST\])"
_PIECES = r"[\p{L}\p{M}]+|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[]\\*){_TAIL}", r"$1\\")


def unescape(text: Column) -> Column:
    """Take back what ``escape`` put in."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_TAIL}", "$1")


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """Formatted turns with their number and the tokens and characters before them.

    Sums run within blocks of turns first and then over the blocks' totals, so
    no task sorts a whole conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.concat(F.lit(ROLE), escape(role), F.lit(TEXT))
    pieces = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK).alias("block"), F.length(header).alias("header"),
        F.concat(header, escape(text), F.lit(END)).alias("piece"),
        (F.regexp_count(text, F.lit(_PIECES)) + 4).cast("long").alias("tokens"))
    pieces = pieces.withColumn("chars", F.length("piece").cast("long"))
    totals = pieces.groupBy("conv_id", "block").agg(
        F.count("*").alias("seq"), F.sum("tokens").alias("at"), F.sum("chars").alias("char_at"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), *[
        F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in ("seq", "at", "char_at")])
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (pieces.withColumn("seq", F.row_number().over(inside))
            .withColumn("at", F.sum("tokens").over(so_far) - F.col("tokens"))
            .withColumn("char_at", F.sum("chars").over(so_far) - F.col("chars"))
            .join(offsets, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
            .select("conv_id", (F.col("seq") + F.col("seq_before")).alias("seq"), "role", "piece", "header",
                    "chars", (F.col("at") + F.col("at_before")).alias("at"), "tokens",
                    (F.col("char_at") + F.col("char_at_before")).alias("char_at")))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256,
                   learn_from: str = "assistant") -> DataFrame:
    """Format conversations as windows of at most ``budget`` tokens.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out.  Turns go by ``turn`` (NULL first), then role, then text, so
    repeated rows are repeated turns; NULL roles and texts are empty, and a
    NULL conv_id is one conversation.  A token is a word, up to three digits or
    a mark, and each turn costs four more for its control strings.

    Returns ``conv_id``, ``window`` (ascending within a conversation), ``text``,
    ``n_turns``, ``n_repeated`` (how many turns at its start repeat earlier
    ones) and ``loss``: start and length, in code points, of the texts to learn
    from.  Up to ``history`` tokens are repeated besides the system turn.  A turn
    is never cut, so one that exceeds the budget together with what its window
    repeats makes a larger window.
    """
    numbered = saved(_numbered_turns(turns), "turns")
    opening = (numbered.where("seq = 1 and role = 'system'")
               .select(F.col("conv_id").alias("c"), F.col("piece").alias("system"),
                       F.col("tokens").alias("system_tokens")))
    # Half the room each, and one more turn of at most that size, fit a window.
    step = F.greatest(F.floor((budget - history - F.coalesce("system_tokens", F.lit(0))) / 2),
                      F.lit(budget // 8))
    placed = (numbered.join(opening, F.col("conv_id").eqNullSafe(F.col("c")), "left")
              .withColumn("step", step)
              .withColumn("past", F.col("at") - F.coalesce("system_tokens", F.lit(0)))
              .withColumn("window", F.when(F.col("system").isNotNull() & (F.col("seq") == 1), F.lit(0)).otherwise(
                  2 * F.floor(F.col("past") / F.col("step")) + (F.col("tokens") > F.col("step")).cast("long"))))
    turn = F.struct("seq", "role", "piece", "header", "chars", "char_at", "at")
    windows = saved(placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.max("seq").alias("last"), F.max(F.col("at") + F.col("tokens")).alias("stop"),
        F.first("system").alias("system")), "windows")
    tails = windows.select(
        F.col("conv_id").alias("c"), (F.col("last") + 1).alias("next"),
        F.filter("turns", lambda t: (F.col("stop") - t["at"] <= history)
                 & ~((t["seq"] == 1) & F.col("system").isNotNull())).alias("tail"))
    first = F.col("turns")[0]["seq"]
    joined = (windows.join(tails, F.col("conv_id").eqNullSafe(F.col("c")) & (first == F.col("next")), "left")
              .withColumn("tail", F.coalesce("tail", F.slice("turns", 1, 0)))
              .withColumn("system", F.when(first > 1, F.col("system")))
              .withColumn("opening", F.concat(F.coalesce("system", F.lit("")),
                                              F.array_join(F.col("tail.piece"), ""))))
    body = F.array_join(F.col("turns.piece"), "")
    before = F.length("opening") - F.col("turns")[0]["char_at"]
    return joined.select(
        "conv_id", "window", F.concat("opening", body).alias("text"),
        (F.size("turns") + F.size("tail") + F.col("system").isNotNull().cast("int")).alias("n_turns"),
        (F.size("tail") + F.col("system").isNotNull().cast("int")).alias("n_repeated"),
        F.transform(F.filter("turns", lambda t: t["role"] == learn_from), lambda t: F.struct(
            (before + t["char_at"] + t["header"]).alias("start"),
            (t["chars"] - t["header"] - len(END)).alias("length"))).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back, one row per conversation.

    Returns ``conv_id``, ``turns`` (role and text of every turn, once and in
    order), ``learned`` (the texts under the loss masks) and ``formatted_chars``.
    """
    pieces = F.split("text", r"<\|eot_id\|>")
    fresh = F.slice(pieces, F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated"))
    turns = F.transform(fresh, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(ROLE) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, TEXT) + len(TEXT))).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), (s["start"] + 1).cast("int"),
                                                              s["length"].cast("int"))))
    part = F.struct("window", turns.alias("turns"), learned.alias("learned"))
    return (windows.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(part)).alias("parts"),
                 F.sum(F.length("text").cast("long")).alias("formatted_chars"))
            .select("conv_id", F.flatten("parts.turns").alias("turns"),
                    F.flatten("parts.learned").alias("learned"), "formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what came back.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` all text under the loss masks without anything between.
    """
    back = read_windows(format_windows(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"),
                       F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
