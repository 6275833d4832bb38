"""Chat formatting with Spark expressions only.

A conversation becomes a list of segments, each with a loss flag; joined they are the
training text.  Adjacent turns of one role share one block, parted by a separator mark, so
the turns can be read back.  Control marks inside texts are escaped by a backslash after
their first character, and so are marks that already are: escaping is reversible.

Defined cases: a NULL text or role is empty; turns sort by number, then role and text, NULL
first; repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.tables import let

START, END, NEXT = "<|im_start|>", "<|im_end|>", "<|im_next|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    plain = F.replace(unescape(role), F.lit("\\\\"), F.lit("\x00"))
    return F.replace(F.replace(plain, F.lit("\\n"), F.lit("\n")), F.lit("\x00"), F.lit("\\"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, segments, formatted) for every conversation of ``turns`` (conv_id, turn, role,
    text).

    ``segments`` is an array of (text, loss); ``loss`` is true exactly for the texts of
    ``trained_role``.  ``formatted`` joins them.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", _escape_role(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    trained = _escape_role(F.lit(trained_role))

    def segments(sorted_turns: Column) -> Column:
        def rendered(t: Column, i: Column) -> Column:
            opens = ~F.coalesce(F.get(sorted_turns, i - 1)["role"] == t["role"], F.lit(False))
            closes = ~F.coalesce(F.get(sorted_turns, i + 1)["role"] == t["role"], F.lit(False))
            head = F.when(opens, F.concat(F.lit(START), t["role"], F.lit("\n"))).otherwise(F.lit(NEXT))
            tail = F.when(closes, F.lit(END + "\n")).otherwise(F.lit(""))
            return F.array(_segment(head), _segment(t["text"], t["role"] == trained), _segment(tail))

        return F.filter(F.flatten(F.transform(sorted_turns, rendered)), lambda s: s["text"] != "")

    return (
        turns_by_conversation(rows).select("conv_id", let(F.col("turns"), segments).alias("segments"))
        .select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))
    )


def turns_by_conversation(rows: DataFrame) -> DataFrame:
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))


def _segment(text: Column, loss: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs that ``formatted`` was made from."""
    def block(b: Column) -> Column:
        return let(F.split(b, "\n", 2), lambda x: F.transform(
            F.split(x[1], r"<\|im_next\|>"),
            lambda text: F.struct(_unescape_role(x[0]).alias("role"), unescape(text).alias("text"))))

    blocks = F.transform(F.split(formatted, r"<\|im_end\|>\n"), lambda b: F.substring(b, len(START) + 1, 1 << 30))
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), block))


def loss_text(segments: Column) -> Column:
    """What the loss mask covers, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
