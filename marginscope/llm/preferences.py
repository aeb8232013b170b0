"""Format chosen and rejected conversations as a shared prompt and two completions with loss masks.

The two sides are compared turn by turn in long format, and each output row holds a bounded
number of turns, so even a very long conversation is never collected in a single task.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from marginscope.llm.arrays import to_lists
from marginscope.llm.frames import column
from marginscope.operators.joins import join_lookup
from marginscope.sources.scratch import stage

SECTIONS = ("prompt", "chosen", "rejected")
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenisation regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LAST_TURN = 2**63 - 1
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def split_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    trained_role: str = ChatTemplate.trained_role,
    turns_per_row: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Split each conversation pair, given as one row per turn, at the first differing turn.

    Returns ``pair_id``, ``part``, ``shared_turns`` (common-prefix turns in that part), ``usable``
    (both completions contain a ``trained_role`` turn) and arrays of (role, text): ``prompt_turns``,
    ``chosen_turns`` and ``rejected_turns``. Turns are aligned by number. Those numbered below
    ``turns_per_row`` form part 0, and longer conversations continue in subsequent parts.

    Null roles become ``unknown``, null texts become empty, and null turn numbers sort last. Rows
    with a null id are dropped. Exact duplicates are removed; distinct rows with the same turn
    number are all kept, ordered by role and text. Identical conversations yield only a prompt, a
    missing side is treated as empty, and neither case is usable. Texts are never truncated. Empty
    inputs return no rows. Other columns are ignored.
    """

    def normalise_turns(df: DataFrame, is_chosen: bool) -> DataFrame:
        message = struct(
            coalesce(make_valid_utf8(column(role_col)), lit("unknown")).alias("role"),
            coalesce(make_valid_utf8(column(text_col)), lit("")).alias("text"),
        )
        return df.where(column(id_col).isNotNull()).select(
            column(id_col).alias("pair_id"),
            coalesce(column(turn_col).cast("long"), lit(_LAST_TURN)).alias("turn"),
            when(lit(is_chosen), message).alias("chosen"),
            when(lit(not is_chosen), message).alias("rejected"),
        )

    sides = SECTIONS[1:]
    by_turn = (
        normalise_turns(chosen, True)
        .union(normalise_turns(rejected, False))
        .groupBy("pair_id", "turn")
    )
    messages = (sort_array(collect_set(side)).alias(side) for side in sides)
    aligned_df = stage(
        by_turn.agg(*messages).withColumn("same", col("chosen") == col("rejected"))
    )

    def last_trained_turn(side: str) -> Column:
        return F.max(when(array_contains(f"{side}.role", trained_role), col("turn")))

    divergence_turn = F.min(when(~col("same"), col("turn")))
    is_usable = (last_trained_turn("chosen") >= divergence_turn) & (
        last_trained_turn("rejected") >= divergence_turn
    )
    divergence_df = aligned_df.groupBy("pair_id").agg(
        divergence_turn.alias("fork"),
        coalesce(is_usable, lit(False)).alias("usable"),
        expr(f"nvl(max(nullif(turn, {_LAST_TURN})), 0) AS last_number"),
    )
    is_shared = coalesce(col("turn") < col("fork"), lit(True))

    def collect_turns(side: str, condition: Column) -> Column:
        numbered_turns = collect_list(when(condition, struct("turn", side)))
        return flatten(sort_array(numbered_turns)[side])

    part = expr(f"least(turn, last_number) DIV {int(turns_per_row)}").alias("part")
    by_part = join_lookup(aligned_df, divergence_df, ["pair_id"]).groupBy(
        "pair_id", part, "usable"
    )
    return by_part.agg(
        count_if(is_shared).alias("shared_turns"),
        collect_turns("chosen", is_shared).alias("prompt_turns"),
        *(collect_turns(side, ~is_shared).alias(f"{side}_turns") for side in sides),
    )


def render_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    rank_file: str | None = None,
) -> DataFrame:
    """Replace the turn arrays from :func:`split_preferences` with text, token ids and loss masks.

    Returns text, ``_ids`` and ``_mask`` columns for ``prompt``, ``chosen`` and ``rejected``.
    Concatenating the prompt and a completion gives the full conversation. The mask is 1 for the
    text and end token of the trained role's turns in a completion, and 0 elsewhere. The two special
    tokens take the next ids after the vocabulary; inside a turn's text they are encoded as
    ordinary text.

    ``rank_file`` is a byte-level BPE vocabulary in tiktoken format. By default it is loaded from
    the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    encoding = pairs.sparkSession.sparkContext.broadcast(
        load_encoding(template, rank_file)
    )
    passthrough_schema = pairs.drop(
        *(f"{section}_turns" for section in SECTIONS)
    ).schema
    rendered_ddl = ", ".join(
        f"{s} string, {s}_ids array<int>, {s}_mask array<tinyint>" for s in SECTIONS
    )
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(rendered_ddl)])

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                columns = chunk.select(passthrough_schema.names).columns
                for section in SECTIONS:
                    turns = chunk[f"{section}_turns"].to_pylist()
                    columns += _render_section(
                        turns, section != "prompt", template, encoding.value
                    )
                yield pa.record_batch(columns, output_schema.names)

    return pairs.mapInArrow(render_batches, output_schema)


def load_encoding(
    template: ChatTemplate, rank_file: str | None = None
) -> tiktoken.Encoding:
    """Load the vocabulary from ``rank_file`` and add the template's two special tokens."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    next_id = max(ranks.values()) + 1
    special_tokens = {template.start: next_id, template.end: next_id + 1}
    return tiktoken.Encoding(
        path.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _render_section(
    rows: list[list[dict]],
    is_completion: bool,
    template: ChatTemplate,
    encoding: tiktoken.Encoding,
) -> list[pa.Array]:
    """Return one section's text, token ids and loss mask for each row."""
    start_id, end_id = map(encoding.encode_single_token, (template.start, template.end))
    newline_ids = encoding.encode_ordinary("\n")
    texts = []
    token_ids = []
    mask = bytearray()
    lengths = []
    for turns in rows:
        rendered_turns, row_offset = [], len(token_ids)
        for turn in turns:
            role, content = turn["role"], turn["text"]
            header_ids = [start_id, *encoding.encode_ordinary(f"{role}\n")]
            body_ids = [*encoding.encode_ordinary(content), end_id]
            is_target = is_completion and role == template.trained_role
            rendered_turns.append(f"{template.start}{role}\n{content}{template.end}\n")
            token_ids += header_ids + body_ids + newline_ids
            mask += (
                bytes(len(header_ids))
                + bytes([is_target]) * len(body_ids)
                + bytes(len(newline_ids))
            )
        texts.append("".join(rendered_turns))
        lengths.append(len(token_ids) - row_offset)
    return [
        pa.array(texts, pa.string()),
        to_lists(np.array(token_ids, np.int32), np.array(lengths)),
        to_lists(np.frombuffer(mask, np.int8), np.array(lengths)),
    ]
