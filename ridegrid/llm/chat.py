"""Chat formatting: one training example per assistant reply.

An example holds the conversation up to and including one assistant reply, and
only that reply is trainable. Turns are written as

    <|turn|>role<|text|>words of the turn<|end|>

Control strings inside roles and texts, those of this template and of other
common ones, are escaped with a backslash after their first character. Texts
that already look escaped get one more, so reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.columns import let

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Control strings without their first character, by that character.
_CONTROL = r"(<|\[)(\\*)(\|[a-z_]+\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` (null: empty) without any control string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def format_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Examples of every conversation, from one row per turn.

    Columns: the conversation's id, ``example`` (from 0), ``formatted``, and the
    trainable reply as ``loss_start`` and ``loss_length``, counted in characters
    of ``formatted``. Turns after the last reply, or all turns of a conversation
    without a reply, come in one more example with ``loss_length`` null: it keeps
    the conversation whole and serves as a prompt.

    Turns are ordered by number (null first), role and text. Null roles and texts
    count as empty. Repeated rows are repeated turns. Other columns of the input
    are not used. No turns give no examples.
    """
    said = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    talks = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list(said)).alias("said"))
    written = F.transform("said", lambda t: let(
        F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body")),
        lambda w: F.struct(
            F.concat(w["head"], w["body"], F.lit(END)).alias("all"), F.length(w["head"]).alias("head"),
            F.length(w["body"]).alias("body"), (t["role"] == trained_role).alias("trained"))))

    def examples(w: Column) -> Column:
        # running length of the conversation after each turn
        ends = F.aggregate(w, F.array(F.lit(0)), lambda a, t: F.array_append(
            a, F.element_at(a, -1) + t["head"] + t["body"] + len(END)))
        last = F.size(w) - 1

        def spans(e: Column) -> Column:
            each = F.transform(w, lambda t, i: F.struct(
                F.get(e, i + 1).alias("end"),
                F.when(t["trained"], F.get(e, i) + t["head"]).alias("loss_start"),
                F.when(t["trained"], t["body"]).alias("loss_length"),
                (t["trained"] | (i == last)).alias("used")))
            return F.filter(each, lambda x: x["used"])

        return let(ends, spans)

    laid_out = talks.select(conv_col, written.alias("w")).select(
        conv_col, F.array_join(F.transform("w", lambda t: t["all"]), "").alias("whole"),
        let(F.col("w"), examples).alias("spans"))
    return laid_out.select(conv_col, "whole", F.posexplode("spans").alias("example", "x")).select(
        conv_col, "example", F.expr("substring(whole, 1, x.end)").alias("formatted"), "x.loss_start", "x.loss_length")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted example."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.lit(2_000_000_000))
    return F.transform(parts, lambda p: let(F.split(p, r"<\|text\|>"), lambda x: F.struct(
        unescape(F.get(x, F.lit(0))).alias("role"),
        unescape(F.replace(F.get(x, F.lit(1)), F.lit(END))).alias("text"))))


def read_replies(examples: DataFrame) -> Column:
    """The unescaped text under the loss mask of each example; null where there is none."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_length"]))
