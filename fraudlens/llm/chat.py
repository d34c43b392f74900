"""Conversations as training text in windows of a token budget.

A window opens with the system turn, repeats a limited amount of history, and goes on with new
turns as far as the budget reaches. Windows begin and end between turns. Only assistant texts that are new in
a window carry loss, so each of them is learned once.

Turns are written ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
Inside roles and texts, a backslash goes into every ``<|`` (and one more where some are
there already), so no text can look like a control string, and removing one restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens of a window, and how many of them repeated history may take.
BUDGET, HISTORY = 1024, 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """As ``escape``, with line breaks written out, for a role ends at the first one."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def count_tokens(text: Column) -> Column:
    """An estimate without a vocabulary: every started run of four letters or digits, and every symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``repeated_turns`` and ``loss_spans``.

    Turns are taken in the order of ``turn``, then role and text; repeated rows are turns of
    their own. Null roles and texts count as empty, and rows without a ``conv_id`` as one conversation.
    The budget left by the system turn and the history goes to new turns. A turn that exceeds it
    gets a window of its own, which is then longer than the budget, so no text is cut or lost.
    ``repeated_turns`` come first in the window. ``loss_spans`` are code point ranges
    (``start``, ``length``) in ``text``: the new assistant texts. Other columns are not read.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    through = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
             .withColumns({"head": F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")), "said": escape(F.col("text"))})
             .withColumn("shown", F.concat("head", "said", F.lit(f"{END}\n")))
             .withColumns({"tokens": count_tokens(F.col("shown")), "chars": F.char_length("shown")})
             .withColumns({"pos": F.row_number().over(order) - 1, "tokens_through": F.sum("tokens").over(through),
                           "chars_through": F.sum("chars").over(through)})
             .withColumn("tokens_before", F.col("tokens_through") - F.col("tokens")))
    recent = Window.partitionBy("conv_id").orderBy("tokens_before").rangeBetween(-history, Window.currentRow)
    turns = turns.withColumn("recent_from", F.min("pos").over(recent))

    # Only numbers are gathered per conversation. Texts join the windows that show them, so none is copied into others.
    size = F.struct("pos", F.col("role").isin("system").alias("system"), "tokens_before", "tokens_through", "recent_from")
    sizes = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(size)).alias("turns"))
    at = F.col("turns")
    room = F.lit(budget - history) - F.when(at[0]["system"], at[0]["tokens_through"]).otherwise(0)
    starts = F.aggregate("turns", F.array(F.lit(0)), lambda found, t: F.when(
        (t["pos"] > F.element_at(found, -1)) & (t["tokens_through"] - at[F.element_at(found, -1)]["tokens_before"] > room),
        F.concat(found, F.array(t["pos"]))).otherwise(found))
    spans = F.transform("starts", lambda new, i: F.struct(
        new.alias("new"), (F.coalesce(F.get("starts", i + 1), F.size("turns")) - 1).alias("last"), at[new]["recent_from"].alias("recent_from")))
    windows = (sizes.withColumn("starts", starts).select("conv_id", at[0]["system"].alias("has_system"), F.posexplode(spans).alias("window", "span"))
               .select("conv_id", "has_system", "window", "span.*"))
    shown = F.when(F.col("has_system") & (F.col("new") > 0), F.concat(
        F.array(F.lit(0)), F.sequence(F.greatest("recent_from", F.lit(1)), "last"))).otherwise(F.sequence("recent_from", "last"))
    windows = windows.select(F.col("conv_id").alias("of"), "window", "new", F.explode(shown).alias("at"))

    is_new = F.col("pos") >= F.col("new")
    chars_before = F.col("chars_through") - F.col("chars")
    told = F.when(is_new & F.col("role").isin("assistant"), F.struct(
        (chars_before + F.char_length("head")).alias("start"), F.char_length("said").cast("long").alias("length")))
    return (windows.join(turns, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("pos"))).groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "shown"))).alias("turns"), F.count_if(~is_new).cast("int").alias("repeated_turns"),
                 F.sort_array(F.collect_list(told)).alias("told"),
                 # From places in the conversation to places in the window.
                 (F.coalesce(F.sum(F.when(~is_new, F.col("chars"))), F.lit(0)) - F.min(F.when(is_new, chars_before))).alias("shift"))
            .select("conv_id", "window", F.array_join(F.col("turns")["shown"], "").alias("text"), "repeated_turns",
                    F.transform("told", lambda s: F.struct((s["start"] + F.col("shift")).alias("start"), s["length"].alias("length")))
                    .alias("loss_spans")))


def read_turns(windows: DataFrame) -> DataFrame:
    """Every conversation as its windows tell it: ``turns`` (role, text), ``learned`` texts and ``formatted_chars``.

    Repeated turns are left out, so each turn of the conversation is there once, in order.
    """
    parts = F.split("text", START.replace("|", r"\|"), -1)
    shown = F.slice(parts, F.col("repeated_turns") + 2, F.greatest(F.size(parts) - 1 - F.col("repeated_turns"), F.lit(0)))
    turns = F.transform(shown, lambda p: F.struct(
        unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    window = F.struct("window", turns.alias("turns"), learned.alias("learned"), F.char_length("text").cast("long").alias("chars"))
    return (windows.groupBy("conv_id").agg(F.sort_array(F.collect_list(window)).alias("w"))
            .select("conv_id", F.flatten(F.col("w")["turns"]).alias("turns"), F.flatten(F.col("w")["learned"]).alias("learned"),
                    F.aggregate("w", F.lit(0).cast("long"), lambda n, w: n + w["chars"]).alias("formatted_chars")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations; digests of their turns and of what carries loss, as read back from the windows."""
    told = read_turns(format_windows(conversations))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("learned", "")
    return told.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
                       F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
