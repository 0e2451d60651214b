"""Format conversations as training texts, with a mask of what the model should learn."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.llm.common import field, map_batches
from yardline.llm.template import Template

# Control strings of this format and of other common ones.
CONTROLS = ("<|start|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")
CHAT = ("{% for turn in turns %}<|start|>{{ turn.role | escape }}<|text|>"
        "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
        "{% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}")

_CONTROL = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str | None) -> str:
    """Put a backslash, or one more, behind the first character of each control string."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text or "")


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][:-1], text)


def format_conversations(turns: DataFrame, template: str = CHAT, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_col, formatted, loss``: each conversation's text and the parts to learn, (start, end) in code points.

    Turns follow ``turn_col``, null first; turns that tie follow role and text.
    Null roles and texts are empty.  Rows without a conversation id form one
    conversation.
    """
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([field(turns, conv_col, "id"), T.StructField("formatted", T.StringType()),
                           T.StructField("loss", spans)])

    def work():
        render = Template(template, {"escape": escape}).render

        def step(batch: pa.RecordBatch):
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                done = [render(turns=rows.as_py()) for rows in part.column(1)]
                loss = [[{"start": a, "end": b} for a, b in found] for _, found in done]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([text for text, _ in done], pa.string()),
                     pa.array(loss, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["id", "formatted", "loss"])
        return step

    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    whole = turns.select(F.col(conv_col).alias("id"), turn.alias("turn")).groupBy("id").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))
    return map_batches(whole, schema, work).withColumnRenamed("id", conv_col)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
