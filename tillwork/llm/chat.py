"""Format conversations for fine-tuning, escaping content to prevent turn injection."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwork.llm.arrays import Batches, rows_to_batches, iter_rows
from tillwork.llm.chat_template import ChatTemplate, Turn

# Conversations are partitioned across tasks in sections of this many turn numbers.
SECTION_TURNS = 256

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text with a loss mask.

    Each output row has a `conv_id`, the formatted `text` and `loss_spans`: the [`start`, `stop`)
    code point ranges of the `trained_role` messages. A typical conversation produces one row.
    Those with many turns or more than `part_chars` characters are split at turn boundaries into
    rows ordered by `section` and `part`, so no task has to hold a whole conversation in memory.

    Each turn is escaped until it round-trips, and each output row is parsed again to validate it.
    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null `conv_id` are dropped, other columns
    are ignored, and empty input returns no rows.
    """
    turn_number = F.col("turn").cast("long")
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(turn_number / SECTION_TURNS), F.lit(2**63 - 1)).alias(
            "section"
        ),
        turn_number,
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )

    def render_parts(batches: Batches) -> Iterator[tuple]:
        for key, section in groupby(iter_rows(batches), lambda row: row[:2]):
            section_turns = (Turn(role, text) for *_, role, text in section)
            for part, chunk in enumerate(_chunk_turns(section_turns, part_chars)):
                yield *key, part, *_render_with_loss_spans(
                    chunk, template, trained_role
                )

    sorted_rows = rows.repartition("conv_id", "section").sortWithinPartitions(
        *rows.columns
    )
    return sorted_rows.mapInArrow(
        lambda batches: rows_to_batches(render_parts(batches), _PARTS_SCHEMA),
        from_arrow_schema(_PARTS_SCHEMA),
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and summarize the training data per conversation.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over every role and text, each
    followed by a newline), `loss_chars` and `loss_sha256` (over the unescaped text in the loss
    spans) and `formatted_chars`. Digests are order-dependent, so each conversation's parts are
    streamed sequentially through a single task.
    """

    def audit_partition(batches: Batches) -> Iterator[tuple]:
        for conv_id, parts in groupby(iter_rows(batches), lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, text, spans in parts:
                turns = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["stop"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    parts = formatted.select(_PARTS_SCHEMA.names).repartition("conv_id")
    return parts.sortWithinPartitions("conv_id", "section", "part").mapInArrow(
        lambda batches: rows_to_batches(audit_partition(batches), _AUDIT_SCHEMA),
        from_arrow_schema(_AUDIT_SCHEMA),
    )


def _chunk_turns(turns: Iterator[Turn], target_chars: int) -> Iterator[list[Turn]]:
    chunk, size = [], 0
    for turn in turns:
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    yield chunk


def _render_with_loss_spans(
    turns: list[Turn], template: ChatTemplate, trained_role: str
) -> tuple[str, list]:
    fragments, spans, offset = [], [], 0
    for turn in turns:
        prefix, body, suffix = template.render(turn)
        if turn.role == trained_role:
            spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
        fragments += prefix, body, suffix
        offset += len(prefix) + len(body) + len(suffix)
    text = "".join(fragments)
    if template.parse(text) != turns:
        raise ValueError("the template is ambiguous where one turn meets the next")
    return text, spans
