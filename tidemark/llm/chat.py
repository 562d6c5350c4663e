"""Format each conversation as a single string with a loss mask, and parse it back into turns.

A turn is `<|role|>`, a newline, the text, `</s>` and a newline. Roles and texts are escaped by
inserting a backslash after the first character of every control string and doubling backslashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

# This template's delimiters, plus the special tokens of common chat tokenizers.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

_UNSAFE_PATTERN = re.compile(
    "|".join(
        [
            r"\\",
            *(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in CONTROL_STRINGS
            ),
        ]
    )
)
_ESCAPED_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)

_TURNS_SCHEMA = "array<struct<role:string,text:string>>"


def format_chats(
    df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Add or replace `formatted` and `loss_spans` using `turns`, an array of (`role`, `text`) structs.

    The spans are 0-based, half-open code point ranges (`start`, `end`) over the texts of `trained_roles`.
    Null roles and texts are treated as empty, and null or empty `turns` produce an empty string.
    """

    @pandas_udf("formatted string, loss_spans array<struct<start:long,end:long>>")
    def format_udf(chats: pd.Series) -> pd.DataFrame:
        rows = [
            _write(() if turns is None else turns, trained_roles) for turns in chats
        ]
        return pd.DataFrame(rows, columns=["formatted", "loss_spans"])

    chat = format_udf("turns")
    return df.withColumns({name: chat[name] for name in ("formatted", "loss_spans")})


def parse_chat(formatted: Column, loss_spans: Column) -> Column:
    """Invert `format_chats`, returning the `turns` and the unescaped `loss_text` covered by the spans."""

    @pandas_udf(f"turns {_TURNS_SCHEMA}, loss_text string")
    def parse_udf(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = [
            _read(text or "", () if spans is None else spans)
            for text, spans in zip(texts, masks)
        ]
        return pd.DataFrame(rows, columns=["turns", "loss_text"])

    return parse_udf(formatted, loss_spans)


def _escape(text: str | None) -> str:
    return _UNSAFE_PATTERN.sub(r"\g<0>\\", text or "")


def _unescape(text: str) -> str:
    return _ESCAPED_PATTERN.sub(r"\1", text)


def _write(
    turns: Iterable[dict | None], trained_roles: Sequence[str]
) -> tuple[str, list[dict]]:
    formatted_turns, spans, offset = [], [], 0
    for turn in turns:
        role, text = (turn["role"], _escape(turn["text"])) if turn else (None, "")
        header = f"<|{_escape(role)}|>\n"
        if role in trained_roles:
            spans.append(
                {"start": offset + len(header), "end": offset + len(header) + len(text)}
            )
        formatted_turns.append(f"{header}{text}</s>\n")
        offset += len(formatted_turns[-1])
    return "".join(formatted_turns), spans


def _read(formatted: str, spans: Iterable[dict]) -> tuple[list[dict], str]:
    turns = [
        {"role": _unescape(role), "text": _unescape(text)}
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
    return turns, "".join(
        _unescape(formatted[span["start"] : span["end"]]) for span in spans
    )
