"""Chat training text from turn rows, in column expressions only.

The turns of a conversation are collected, sorted and written as one string::

    <|im_start|>user
    first text<|im_sep|>next text of the same role<|im_end|>

Adjacent turns of one role share a block.  Inside roles and texts every ``<|`` gets a backslash
(``<\\|``; one more where there are some already), so no text can forge a marker and
``parse_turns`` returns exactly the turns that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEWLINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id, segments``: the pieces of each conversation's text, in order, and whether each
    counts for the training loss (the texts of ``loss_role`` do; markers never do).

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Ties of ``turn`` are
    ordered by role and text, a NULL turn comes first, NULL roles and texts count as empty, and
    repeated rows stay repeated turns.  A conversation is one output row, so its turns must meet
    in one place; only they do.
    """
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        all_turns = F.col("turns")
        goes_on = F.when(i > 0, F.get(all_turns, i - 1)["role"] == turn["role"]).otherwise(F.lit(False))
        closes = F.coalesce(F.get(all_turns, i + 1)["role"] != turn["role"], F.lit(True))
        header = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))

        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(piece(F.when(goes_on, F.lit(SEPARATOR)).otherwise(header), F.lit(False)),
                       piece(escape(turn["text"]), turn["role"] == loss_role),
                       piece(F.when(closes, F.lit(END)).otherwise(F.lit("")), F.lit(False)))

    return ordered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def parse_turns(formatted: Column) -> Column:
    """The turns, as an array of ``(role, text)``, that a formatted conversation was made from."""
    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(NEWLINE), F.lit("\n")))
        header = F.length(F.substring_index(block, "\n", 1)) + 2
        body = block.substr(header, F.length(block) - header + 1 - len(END))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def formatted_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, read turns and loss text back from the result, and digest both."""
    done = format_conversations(turns).withColumn("formatted", formatted_text(F.col("segments"))) \
        .withColumn("turns", parse_turns(F.col("formatted"))) \
        .withColumn("loss", unescape(F.array_join(F.transform(
            F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
