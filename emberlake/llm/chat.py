"""Build training examples from multi-party conversations, one per participant.

In each example, one participant's messages take the assistant role and contribute to the loss. All
other participants are rendered as named users, and system messages keep their role:

    <|im_start|>user name=Ana
    Is the hydrant clear?<|im_end|>
    <|im_start|>assistant
    It is.<|im_end|>
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from emberlake.llm import arrays
from emberlake.operators.groups import broadcast_if_small
from emberlake.operators.sequences import with_running_aggregate
from emberlake.storage.scratch import ScratchSpace, materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PART_BYTES = 1 << 20

# Chat template bytes per message, excluding the speaker name and text.
_MESSAGE_OVERHEAD_BYTES = len(f"{START}user name=\n{END}\n")
# Conversations with more speakers are rendered across several tasks, in groups of this size.
_ASSISTANT_GROUP_SIZE = 16
# Range partitioning collects a sample of the sort keys, so sort on only a prefix of each text.
_PREFIX_CHARACTERS = 256
# A longer unbroken run of characters can overflow the tokenizer's stack.
_ENCODE_CHUNK_CHARACTERS = 100_000
_EXAMPLE_SCHEMA = pa.schema(
    {
        "assistant": pa.string(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a tiktoken rank file, assigning the next two IDs to `START` and `END`.

    Defaults to `DEFAULT_VOCABULARY` in the directory set by the TOKENIZER_DIR environment variable.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, vocab_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    next_id = max(ranks.values()) + 1
    return tiktoken.Encoding(
        vocab_path.name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={START: next_id, END: next_id + 1},
    )


def rotate_perspectives(
    messages: DataFrame, tokenizer: tiktoken.Encoding, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render each full conversation once per participant, with that participant as the assistant.

    `messages` requires `conv_id`, `turn`, `role` (the speaker) and `text`; other columns are ignored.
    To bound memory, an example larger than about `part_bytes` is split into several rows at message
    boundaries. These parts are not standalone examples: concatenating their texts, tokens and masks
    reproduces the full example exactly. Parts in which the participant has no messages are included.

    Returns `conv_id`, `part` (consecutive from 0), `assistant`, the rendered `text`, `loss_spans`
    (in code points, end-exclusive), `token_ids` and `loss_mask`. Spans are relative to the part,
    which starts `text_offset` code points and `token_offset` tokens into the full example. The loss
    covers the assistant's texts and their end tokens, so every non-system message contributes to it
    exactly once. Special tokens inside a text are tokenized as plain text, and names are
    percent-encoded, so neither can inject a message.

    Rows are deduplicated. Null text is treated as empty, a null role becomes the speaker `unknown`,
    and null IDs form one conversation. Null turns sort first, and messages within a turn are ordered
    by speaker and text. System-only conversations and empty input produce no examples.
    """
    if part_bytes < 1:
        raise ValueError("need part_bytes >= 1")
    tokenizer_bc = messages.sparkSession.sparkContext.broadcast(tokenizer)
    size = (
        octet_length("text").cast("long")
        + octet_length("speaker")
        + _MESSAGE_OVERHEAD_BYTES
    )
    normalized = messages.select(
        struct("conv_id").alias("key"),
        "turn",
        make_valid_utf8(coalesce("role", lit(UNKNOWN_SPEAKER))).alias("speaker"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    ).withColumn("size", size)
    is_large = (F.sum("size") > part_bytes) | (
        count_distinct("speaker") > _ASSISTANT_GROUP_SIZE
    )
    large_keys = (
        normalized.groupBy("key").agg(is_large.alias("is_large")).where("is_large")
    )
    large_keys = broadcast_if_small(materialize(large_keys.select("key")))

    zero = lit(0).cast("long")
    small_convs = _group_dialogues(
        normalized.join(large_keys, "key", "left_anti").withColumn("part", zero)
    )
    participants = array_remove(array_distinct("messages.speaker"), SYSTEM)
    examples = _render_dialogues(
        small_convs.withColumn("assistants", participants), tokenizer_bc
    )
    examples = examples.withColumns({"text_offset": zero, "token_offset": zero})
    if not large_keys.isEmpty():
        large_conv_messages = _assign_parts(
            normalized.join(large_keys, "key", "left_semi"), part_bytes
        )
        examples = examples.unionByName(
            _render_in_parts(large_conv_messages, tokenizer_bc)
        )
    return examples.select(
        "key.conv_id", "part", *_EXAMPLE_SCHEMA.names, "text_offset", "token_offset"
    )


def _assign_parts(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Deduplicate messages and assign each a `part` by start offset. Long ones leave numbering gaps."""
    order_cols = ["turn", "speaker", "opening"]
    deduped = messages.distinct().withColumn(
        "opening", substring("text", 1, _PREFIX_CHARACTERS)
    )
    tie_window = Window.partitionBy("key", *order_cols)
    start = (
        F.min("earlier").over(tie_window)
        + F.sum("size").over(tie_window.orderBy("text"))
        - col("size")
    )
    with ScratchSpace(messages.sparkSession) as scratch:
        with_totals = with_running_aggregate(
            deduped, ["key"], order_cols, F.sum, "size", "earlier", scratch
        )
        with_parts = with_totals.fillna(0, "earlier").withColumn(
            "part", floor(start / part_bytes)
        )
        return materialize(with_parts.select("key", "part", "turn", "speaker", "text"))


def _group_dialogues(messages: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with a sorted array of its distinct `messages`."""
    sorted_messages = sort_array(collect_set(struct("turn", "speaker", "text")))
    return messages.groupBy("key", "part").agg(sorted_messages.alias("messages"))


def _render_in_parts(messages: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Render each part for every participant in its conversation, renumber parts and add offsets.

    Parts are rendered twice, first to compute lengths, to avoid materializing the rendered output.
    """
    speakers = (
        messages.where(col("speaker") != SYSTEM).select("key", "speaker").distinct()
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("speaker"))
    speaker_groups = speakers.withColumn(
        "team", ceil(rank / _ASSISTANT_GROUP_SIZE)
    ).groupBy("key", "team")
    speaker_groups = materialize(
        speaker_groups.agg(collect_list("speaker").alias("assistants"))
    )
    dialogues = _group_dialogues(messages).join(
        broadcast_if_small(speaker_groups), "key"
    )
    # Set the partition count explicitly, since AQE coalesces by input size rather than output size.
    num_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = _render_dialogues(
        dialogues.repartition(num_partitions, "key", "part", "team"), tokenizer
    )

    join_keys = ["key", "part", "assistant"]
    part_window = Window.partitionBy("key", "assistant").orderBy("part")
    lengths = examples.selectExpr(
        *join_keys, "length(text) AS characters", "size(token_ids) AS tokens"
    )
    offsets = lengths.select(
        *join_keys,
        (count("*").over(part_window) - 1).alias("number"),
        (F.sum("characters").over(part_window) - col("characters")).alias(
            "text_offset"
        ),
        (F.sum("tokens").over(part_window) - col("tokens")).alias("token_offset"),
    )
    with_offsets = examples.join(broadcast_if_small(materialize(offsets)), join_keys)
    return with_offsets.drop("part").withColumnRenamed("number", "part")


def _render_dialogues(dialogues: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Render one row per part and assistant, in size-bounded Arrow batches."""

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], examples: list[dict]
    ) -> pa.RecordBatch:
        keys = batch.select(["key", "part"]).take(row_indices)
        rendered = pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)
        names = keys.column_names + rendered.column_names
        return pa.record_batch(keys.columns + rendered.columns, names)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, examples, size = [], [], 0
            for row_index, (dialogue, assistants) in enumerate(
                zip(batch["messages"], batch["assistants"])
            ):
                for example in _render_perspectives(
                    dialogue.as_py(), assistants.as_py(), tokenizer.value
                ):
                    row_indices.append(row_index)
                    examples.append(example)
                    size += len(example["text"])
                    if size >= arrays.SLICE_BYTES:
                        yield build_batch(batch, row_indices, examples)
                        row_indices, examples, size = [], [], 0
            if examples:
                yield build_batch(batch, row_indices, examples)

    key_schema = dialogues.select("key", "part").schema
    return dialogues.mapInArrow(
        render_batches, StructType([*key_schema, *from_arrow_schema(_EXAMPLE_SCHEMA)])
    )


class _TokenizedSegment(NamedTuple):
    text: str
    tokens: np.ndarray


def _render_perspectives(
    dialogue: list[dict], assistants: list[str], tokenizer: tiktoken.Encoding
) -> Iterator[dict]:
    """Render one part for each assistant. Each text is tokenized once and reused for all of them."""

    def tokenize(text: str) -> _TokenizedSegment:
        chunk_starts = range(0, len(text) + 1, _ENCODE_CHUNK_CHARACTERS)
        chunks = (
            tokenizer.encode_ordinary(text[i : i + _ENCODE_CHUNK_CHARACTERS])
            for i in chunk_starts
        )
        return _TokenizedSegment(
            text, np.concatenate([np.array(chunk, np.int32) for chunk in chunks])
        )

    start_token, end_token = (
        _TokenizedSegment(
            token, np.array([tokenizer.encode_single_token(token)], np.int32)
        )
        for token in (START, END)
    )
    newline = tokenize("\n")
    assistant_header = tokenize("assistant\n")
    speakers = {message["speaker"] for message in dialogue}
    speaker_headers = {
        speaker: tokenize(f"user name={quote(speaker)}\n") for speaker in speakers
    }
    speaker_headers[SYSTEM] = tokenize(f"{SYSTEM}\n")
    bodies = [tokenize(message["text"]) for message in dialogue]

    for assistant in sorted(assistants):
        segments, loss_flags = [], []
        for message, body in zip(dialogue, bodies):
            is_assistant = message["speaker"] == assistant
            header = (
                assistant_header
                if is_assistant
                else speaker_headers[message["speaker"]]
            )
            segments += [start_token, header, body, end_token, newline]
            loss_flags += [False, False, is_assistant, is_assistant, False]
        offsets = arrays.lengths_to_offsets([len(segment.text) for segment in segments])
        spans = offsets[np.flatnonzero(np.diff(loss_flags)) + 1].reshape(-1, 2)
        yield {
            "assistant": assistant,
            "text": "".join(segment.text for segment in segments),
            "loss_spans": [
                {"start": start, "end": end} for start, end in spans.tolist()
            ],
            "token_ids": np.concatenate([segment.tokens for segment in segments]),
            "loss_mask": np.repeat(
                loss_flags, [len(segment.tokens) for segment in segments]
            ),
        }
