"""Conversations as training text, with the spans that a model learns to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.templates import compile_template, unescape

# Control strings mark the turns; the escape filter keeps them out of roles and texts.
CHAT_TEMPLATE = """
{%- for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>
{%- if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}
{%- else %}{{ turn.text | escape }}{% endif %}<|im_end|>{% endfor %}"""
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` -> ``(conv_id, formatted, spans)``, one row per conversation.

    Rows go by ``turn`` (null first), ties by role and text; null roles and
    texts count as empty; rows with a null ``conv_id`` form one conversation.
    ``spans`` are the marked stretches of ``formatted``, in characters.  Rows
    stream through a task sorted, so it holds one conversation at a time."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select(F.col("conv_id").cast("string").alias("key"), F.col("conv_id"), "turn", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template)
        key, waiting, done = None, [], []

        def finish() -> None:
            if waiting:
                text, spans = run(turns=waiting)
                done.append((key, text, [{"start": a, "end": b} for a, b in spans]))

        def table() -> pd.DataFrame:
            return pd.DataFrame(done, columns=["key", "formatted", "spans"])

        for frame in frames:
            for own, role, text in zip(frame["key"], frame["role"], frame["text"]):
                if own != key and waiting:
                    finish()
                    waiting = []
                key = own
                waiting.append({"role": role or "", "text": text or ""})
            yield table()
            done.clear()
        finish()
        yield table()

    formatted = rows.select("key", "role", "text").mapInPandas(
        render, "key string, formatted string, spans array<struct<start: int, end: int>>")
    return formatted.select(F.col("key").cast(kind).alias("conv_id"), "formatted", "spans")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that the chat template was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def digests(formatted: DataFrame) -> DataFrame:
    """Fingerprints of what formatted conversations hold, read back from their text and spans.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` the original text under the spans."""
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marked in zip(texts, spans):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in marked)
            rows.append((len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), sha(loss), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digest("formatted", "spans").alias("d")).select("conv_id", "d.*")
