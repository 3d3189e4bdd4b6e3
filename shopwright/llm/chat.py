"""Chat transcripts as one training text each, with a mask of the text to learn from.

Turns are collected for each conversation, sorted, and joined by array functions alone.
Neighbouring turns of one role share a header:

    ### User: Hello</turn>Anyone there?</turn>
    ### Assistant: Yes.</turn>

Control strings inside texts are escaped and can be restored exactly, so no text can
open or close a turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "### ", "</turn>"
ROLES = {"system": "System", "user": "User", "assistant": "Assistant"}
#: What stands for each control string inside a text, after each backslash is doubled.
ESCAPES = {"###": r"\h\h\h", END: r"\l/turn>"}
_CODES = {r"\h": "#", r"\l": "<", r"\c": ":"}


def escape(text: Column) -> Column:
    """The text without any control string."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, kv: F.replace(t, F.lit(kv[0]), F.lit(kv[1])), ESCAPES.items(), doubled)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""

    def plain(part: Column) -> Column:
        return reduce(lambda t, kv: F.replace(t, F.lit(kv[0]), F.lit(kv[1])), _CODES.items(), part)

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def _title(role: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.coalesce(
        F.try_element_at(known, role),
        F.concat(F.lit("@"), F.replace(escape(role), F.lit(":"), F.lit(r"\c"))),
    )


def _role(title: Column) -> Column:
    known = F.create_map(*[F.lit(x) for role, name in ROLES.items() for x in (name, role)])
    return F.coalesce(F.try_element_at(known, title), unescape(F.substring(title, 2, 1 << 30)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Return (conv_id, formatted, loss_spans) for every conversation of (conv_id, turn, role, text).

    ``loss_spans`` lists the (start, length) of each assistant text, in characters. Turns
    go by ``turn``, ties by role and text; nulls first. A null text or role counts as
    empty. Repeated rows are turns of their own. Other columns are not read.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    row = F.struct("turn", role.alias("role"), text.alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("t"))

    def piece(turn: Column, i: Column) -> Column:
        """The header, where the role changes, and the escaped text of a turn."""
        before = F.try_element_at(F.col("t"), F.greatest(i, F.lit(1)))
        same = (i > 0) & (before["role"] == turn["role"])
        header = F.concat(F.when(i > 0, "\n").otherwise(""), F.lit(HEADER), _title(turn["role"]), F.lit(": "))
        return F.struct(
            F.when(same, "").otherwise(header).alias("header"),
            escape(turn["text"]).alias("text"),
            (turn["role"] == "assistant").alias("learn"),
        )

    spans = F.expr(f"""aggregate(pieces,
        named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, length: int>>)),
        (acc, p) -> named_struct(
            'at', acc.at + char_length(p.header) + char_length(p.text) + {len(END)},
            'spans', if(p.learn, concat(acc.spans, array(named_struct(
                'start', acc.at + char_length(p.header), 'length', char_length(p.text)))), acc.spans)),
        acc -> acc.spans)""")
    joined = F.transform("pieces", lambda p: F.concat(p["header"], p["text"], F.lit(END)))
    return collected.select("conv_id", F.transform("t", piece).alias("pieces")).select(
        "conv_id", F.array_join(joined, "").alias("formatted"), spans.alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    runs = F.split(formatted, f"\n?{HEADER}", -1)

    def turns(run: Column) -> Column:
        title = F.substring_index(run, ": ", 1)
        texts = F.split(F.substr(run, F.char_length(title) + 3), END, -1)
        return F.transform(
            F.slice(texts, 1, F.size(texts) - 1),
            lambda t: F.struct(_role(title).alias("role"), unescape(t).alias("text")),
        )

    return F.flatten(F.transform(F.slice(runs, 2, F.size(runs)), turns))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(
        loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))
    )
