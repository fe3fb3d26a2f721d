"""Format conversations as training text that reads back exactly.

Every turn is put between the marks of its role. A deterministic parser reads
the rendered text again; where the turns it finds differ from the source,
because a text spells a mark, that text is escaped and the conversation is
rendered anew, until both are identical.

A mark inside a text is escaped by one backslash more than stand before it,
so escaping is reversible for any text.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
#: Turns of any other role carry its name as their first line.
OTHER = ("<<ROLE>> ", " <</ROLE>>")
CONTROL = "|".join(re.escape(m.strip()) for pair in (*MARKS.values(), OTHER) for m in pair)
IN_TEXT = re.compile(rf"(?<!\\)(\\*+)({CONTROL})")
ESCAPED = re.compile(rf"(?<!\\)\\(\\*+)({CONTROL})")
MARK = re.compile(rf"(?<!\\)(?:{CONTROL})")
CLOSES = {opening.strip(): (role, closing) for role, (opening, closing) in (*MARKS.items(), (None, OTHER))}


def escape(text: str) -> str:
    return IN_TEXT.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and where the assistant's texts stand in it."""
    out, at, loss = [], 0, []
    for i, (role, text) in enumerate(turns):
        opening, closing = MARKS.get(role, OTHER)
        body = text if role in MARKS else f"{role}\n{text}"
        body = escape(body) if i in escaped else body
        if role == "assistant":
            loss.append((at + len(opening), at + len(opening) + len(body)))
        out += opening, body, closing
        at += len(opening) + len(body) + len(closing)
    return "".join(out), loss


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns of a formatted text; None if it isn't well formed."""
    turns, at = [], 0
    while at < len(formatted):
        opening = MARK.match(formatted, at)
        if not opening or opening[0] not in CLOSES:
            return None
        role, closing = CLOSES[opening[0]]
        end = MARK.search(formatted, opening.end() + 1)
        if not end or end[0] != closing.strip() or end.start() - 1 < opening.end() + 1:
            return None
        body = unescape(formatted[opening.end() + 1:end.start() - 1])
        turns.append((role, body) if role else tuple(body.split("\n", 1)))
        at = end.end()
    return turns


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    escaped: set[int] = set()
    while True:
        formatted, loss = render(turns, escaped)
        if parse(formatted) == turns:
            return formatted, loss
        conflicting = {i for i, turn in enumerate(turns) if i not in escaped and IN_TEXT.search("\n".join(turn))}
        if not conflicting:
            raise ValueError("a role name with a line break cannot be formatted")
        escaped |= conflicting


FORMATTED = "formatted string, loss array<struct<start:int,end:int>>"
READ = "turns array<struct<role:string,text:string>>, learned string"


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(id_col, formatted, loss) for every conversation.

    formatted holds all its rows in the order of `turn_col`; rows with equal
    turns follow each other by role and text, and repeated rows stay. loss
    lists the spans (code points, end exclusive) that hold assistant text. A
    null role or text counts as empty, null turns come first, and rows with a
    null id form one conversation. A conversation becomes one value, so it
    must fit in memory, as any single text.
    """
    @F.pandas_udf(f"struct<{FORMATTED.replace('formatted ', 'formatted:').replace('loss ', 'loss:')}>")
    def formatted(turns: pd.Series) -> pd.DataFrame:
        made = [format_turns([(t["role"], t["text"]) for t in conversation]) for conversation in turns]
        return pd.DataFrame({"formatted": [m[0] for m in made],
                             "loss": [[{"start": a, "end": b} for a, b in m[1]] for m in made]})

    role = F.translate(F.coalesce(role_col, F.lit("")), "\n", " ")
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("id", formatted(F.expr("transform(turns, t -> struct(t.role, t.text))")).alias("made")).select(
        F.col("id").alias(id_col), "made.*")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """`formatted` with what it says: turns (role, text), and learned, the text
    under the loss spans, unescaped and joined without anything between."""
    @F.pandas_udf(f"struct<{READ.replace('turns ', 'turns:').replace('learned ', 'learned:')}>")
    def read(texts: pd.Series, loss: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": r, "text": t} for r, t in parse(text)] for text in texts],
            "learned": ["".join(unescape(text[s["start"]:s["end"]]) for s in spans) for text, spans in zip(texts, loss)]})

    return formatted.withColumn("read", read("formatted", "loss")).select(*formatted.columns, "read.*")
