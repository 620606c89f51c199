"""Render conversation turns as training text with a loss mask, and parse that text back."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor

from logsluice.llm.batches import BATCH_BYTES, arrow_schema, split_batches_by_size
from logsluice.llm.chat_template import ChatTemplate
from logsluice.llm.columns import text_or_empty

TURN_TEMPLATE = r"""
{%- for message in messages -%}
    {%- if message.role in known_roles -%}
        {{ '### ' + capitalize(message.role) + ': ' }}
    {%- else -%}
        {{ '### <role>' + escape(message.role) + '</role>: ' }}
    {%- endif -%}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ escape(message.content) }}{% endgeneration %}
    {%- else -%}
        {{ escape(message.content) }}
    {%- endif -%}
    {{ '</turn>\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}### Assistant: {% endif -%}
"""
KNOWN_ROLES = ("system", "user", "assistant", "tool")

PARTS_SCHEMA = """conv_id bigint, first_turn bigint, n_turns bigint, formatted string,
    loss_spans array<struct<start: int, end: int>>"""
DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint"""

_CONTROL_START = re.compile(r"\\|#(?=##)|<(?=/turn>|/role>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### (?:(\w+)|<role>(.*?)</role>): (.*?)</turn>\n", re.DOTALL)
_ROWS_PER_BATCH = 256


def escape(text: str) -> str:
    """Double each backslash, and insert a backslash after the first character of each delimiter."""
    return _CONTROL_START.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Return the built-in ``### Role: text</turn>`` template. Escaping prevents turn injection."""
    constants = {
        "known_roles": KNOWN_ROLES,
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(TURN_TEMPLATE, constants, {"escape": escape})


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` pairs from text rendered with ``turn_template``."""
    for known_role, custom_role, text in _TURN.findall(formatted):
        yield known_role.lower() or unescape(custom_role), unescape(text)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns the ``formatted`` text and its ``loss_spans``, in code points. Conversations are split
    into parts by turn range so that very long ones are distributed across tasks; most fit in one
    part. Concatenate the parts in ``first_turn`` order to get the full text.

    Null roles and texts are treated as empty. Null turn numbers sort last, with ties broken by
    role and text. Duplicate rows are all rendered. Rows with a null ID form one conversation.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    partition_cols = ["conv_id", "band"]
    banded_df = turns_df.select(
        col("conv_id").cast("bigint"),
        floor(col("turn") / turns_per_part).alias("band"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("content"),
    )

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, _), band_rows in groupby(rows, itemgetter(*partition_cols)):
            header = next(band_rows)
            first_turn = header["first_turn"]
            for batch in batched(band_rows, turns_per_part):
                messages = [
                    {"role": row["role"], "content": row["content"]} for row in batch
                ]
                rendered = template.render(messages, first_turn, header["n_turns"])
                yield conv_id, first_turn, len(batch), *rendered
                first_turn += len(batch)

    sort_cols = [*partition_cols, "first_turn", "turn", "role", "content"]
    sorted_df = (
        banded_df.unionByName(_build_band_headers(banded_df), allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*map(asc_nulls_last, sort_cols))
    )
    return _map_in_batches(sorted_df, "content", render_partition, PARTS_SCHEMA)


def _build_band_headers(df: DataFrame) -> DataFrame:
    """Build a header row per band with its first turn index and the conversation's turn count."""
    conv_window = Window.partitionBy("conv_id")
    band_size = col("count")
    first_turn = (
        F.sum(band_size).over(conv_window.orderBy(asc_nulls_last("band"))) - band_size
    )
    header_cols = {
        "first_turn": first_turn,
        "n_turns": F.sum(band_size).over(conv_window),
    }
    return df.groupBy("conv_id", "band").count().withColumns(header_cols).drop("count")


def digest_conversations(parts_df: DataFrame) -> DataFrame:
    """Parse parts in the built-in format and hash each conversation's turns and loss text.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Partial SHA-256 digests cannot be
    merged, so a conversation's parts stream through a single task, one part in memory at a time.
    """

    def hash_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            turns_sha = hashlib.sha256()
            loss_sha = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for part in conv_parts:
                n_chars += len(part["formatted"])
                for role, text in parse_turns(part["formatted"]):
                    turns_sha.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in part["loss_spans"]:
                    text = unescape(part["formatted"][span["start"] : span["end"]])
                    loss_sha.update(text.encode())
                    loss_chars += len(text)
            yield conv_id, n_turns, turns_sha.hexdigest(), loss_chars, loss_sha.hexdigest(), n_chars

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_in_batches(sorted_df, "formatted", hash_partition, DIGESTS_SCHEMA)


def _map_in_batches(
    df: DataFrame,
    text_col: str,
    map_fn: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    row_type = pa.struct(arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_size(batches, text_col, BATCH_BYTES)
        results = map_fn(row for chunk in chunks for row in chunk.to_pylist())
        for batch in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    return df.mapInArrow(map_batches, schema)
