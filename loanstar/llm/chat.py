"""Conversations written as training text, with the part a model learns from marked.

Turns arrive one per row.  They are collected per conversation, sorted, joined
into one block for neighbouring turns of one role, and written with markers:

    <|turn|>user
    Hello<|part|>Are you there?<|end|><|turn|>assistant
    Yes.<|end|>

Control strings inside a text (these markers, and those that tokenizers and
other templates treat specially) get a backslash after their first character,
and one that has backslashes there gets one more.  A text can therefore never
open or close a turn, and reading back removes exactly what was added.
Everything is built with Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, PART, END = "<|turn|>", "<|part|>", "<|end|>"
LEARNED_ROLE = "assistant"
# What follows the first character of a control string: <|...|>, <s>, </s>, <unk>, <pad>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|unk>|pad>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1$2\\")


def _escape_role(role: Column) -> Column:
    """A role ends at its line's end, so line ends inside it are percent-encoded."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def _blocks(turns: Column) -> Column:
    """Sorted turns (role, text) as blocks (role, texts): neighbours of one role share a block."""
    empty = F.expr("cast(array() as array<struct<role: string, texts: array<string>>>)")

    def join(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        alone = F.array(F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts")))
        longer = F.array(F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts")))
        kept = F.slice(blocks, F.lit(1), F.size(blocks) - 1)
        return F.when(last["role"] == turn["role"], F.concat(kept, longer)).otherwise(F.concat(blocks, alone))

    return F.aggregate(turns, empty, join)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, formatted (the text) and loss_spans.

    loss_spans holds start and end (code points, end exclusive) of every
    assistant text in the formatted text, in order.  Turns are sorted by
    number, ties by role and text; repeated turns stay.  Null roles and texts
    count as empty; turns without a number come first; turns without a
    conversation id form one conversation of their own.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    cell = F.struct(
        F.col(turn).alias("turn"),
        _escape_role(F.coalesce(F.col(role), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    )
    collected = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(cell)).alias("turns"))
    blocks = collected.select(conversation, F.explode(F.array(_blocks(F.col("turns")))).alias("blocks"))
    written = F.transform(
        "blocks", lambda b: F.concat(F.lit(TURN), b["role"], F.lit("\n"), F.array_join(b["texts"], PART), F.lit(END))
    )
    return blocks.select(conversation, F.array_join(written, "").alias("formatted"), _loss_spans().alias("loss_spans"))


def _loss_spans() -> Column:
    """Spans of the learned role's texts, from running lengths over the blocks."""
    start = F.expr("named_struct('at', 0L, 'spans', cast(array() as array<struct<start: bigint, end: bigint>>))")

    def add_text(state: Column, text: Column) -> Column:
        end = state["at"] + F.length(text)
        span = F.struct(state["at"].alias("start"), end.alias("end"))
        return F.struct((end + len(PART)).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        body = F.struct((state["at"] + len(TURN) + F.length(block["role"]) + 1).alias("at"), state["spans"].alias("spans"))
        learned = F.aggregate(block["texts"], body, add_text)
        texts = F.aggregate(block["texts"], F.lit(0).cast("long"), lambda n, t: n + F.length(t) + len(PART))
        after = body["at"] + texts - len(PART) + len(END)
        return F.struct(
            after.alias("at"), F.when(block["role"] == LEARNED_ROLE, learned["spans"]).otherwise(state["spans"]).alias("spans")
        )

    return F.aggregate("blocks", start, add_block, lambda state: state["spans"])


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, one for each turn that went in, unescaped."""
    bodies = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.greatest(F.lit(0), F.size(F.split(formatted, r"<\|turn\|>")) - 1))

    def turns_of(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        texts = F.split(F.regexp_replace(F.substring(body, F.length(role) + 2, F.length(body)), r"<\|end\|>$", ""), r"<\|part\|>", -1)
        return F.transform(texts, lambda t: F.struct(_unescape_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(bodies, turns_of))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), ""
    )
