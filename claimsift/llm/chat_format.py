r"""Chat transcripts rendered as training text, with a grammar that reads them back.

A transcript is a sequence of turns, each written as::

    [INST]role[/INST]text</s>

Control strings inside a role or text would break this grammar. Every turn is
therefore first written as it is and parsed again; if the parser does not give
the same turn back, the conflicting strings are escaped with one more backslash
(``<\/s>``), which the parser takes off. Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
# A control string with any number of backslashes after its first character.
_ESCAPE = (r"([<\[]\\*)(/s>|/?INST\])", r"$1\\$2")
_UNESCAPE = (r"([<\[]\\*)\\(/s>|/?INST\])", "$1$2")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, _ESCAPE))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, _UNESCAPE))


def parse(formatted: Column) -> Column:
    """The turns of a rendered transcript as array<struct<role, text>>.

    A turn without a role mark gets a null role, and one with a bare control
    string inside its text a null text: neither fits the grammar.
    """
    # Every turn closes with END, so what follows the last one is empty.
    turns = F.split(formatted, F.lit(r"\Q</s>\E"), F.lit(-1))
    turns = F.slice(turns, F.lit(1), F.greatest(F.size(turns) - 1, F.lit(0)))

    def turn(raw: Column) -> Column:
        parts = F.split(raw, F.lit(r"\Q[/INST]\E"), F.lit(2))
        head = F.get(parts, F.lit(0))
        role = F.when(head.startswith(OPEN), unescape(F.substring(head, len(OPEN) + 1, 2**31 - 1)))
        text = F.get(parts, F.lit(1))
        text = F.when(~(text.contains(OPEN) | text.contains(CLOSE)), unescape(text))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(turns, turn)


def render_turn(role: Column, text: Column) -> Column:
    """One turn, escaped only if it does not survive the parser as it is."""

    def write(role: Column, text: Column) -> Column:
        return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))

    plain = write(role, text)
    same = F.to_json(parse(plain)) == F.to_json(F.array(F.struct(role.alias("role"), text.alias("text"))))
    # Only a text with a control string can fail, and looking for one is cheap.
    risky = F.concat(role, F.lit("\n"), text).rlike(_ESCAPE[0])
    return F.when(~risky | (risky & same), plain).otherwise(write(escape(role), escape(text)))


def format_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its key and ``formatted``, the rendered turns in order.

    Null roles and texts count as empty. Turns with equal numbers, repeated rows
    included, follow in the order of role and text; null numbers come first.
    Rows with a null key form one conversation. Other columns are ignored.
    """
    rows = df.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    rows = rows.select("conversation", F.struct("turn", "role", "text", render_turn(F.col("role"), F.col("text")).alias("written")).alias("one"))
    ordered = F.array_sort(F.collect_list("one"))
    return rows.groupBy("conversation").agg(
        F.concat_ws("", F.transform(ordered, lambda t: t["written"])).alias("formatted")
    ).withColumnRenamed("conversation", conversation)


def loss_segments(formatted: Column, learned: str = "assistant") -> Column:
    """The rendered text cut into array<struct<text, loss>>: only texts of ``learned`` turns count for the loss.

    The segments' texts, put together, are the rendered text again; END after a
    learned text is not part of the mask.
    """
    turns = F.split(formatted, F.lit(r"\Q</s>\E"), F.lit(-1))
    turns = F.slice(turns, F.lit(1), F.greatest(F.size(turns) - 1, F.lit(0)))
    head = OPEN + learned + CLOSE

    def cut(raw: Column) -> Column:
        counts = raw.startswith(head)
        return F.when(counts, F.array(
            F.struct(F.lit(head).alias("text"), F.lit(False).alias("loss")),
            F.struct(F.substring(raw, len(head) + 1, 2**31 - 1).alias("text"), F.lit(True).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )).otherwise(F.array(F.struct(F.concat(raw, F.lit(END)).alias("text"), F.lit(False).alias("loss"))))

    return F.flatten(F.transform(turns, cut))
