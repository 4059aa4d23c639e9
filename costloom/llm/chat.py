"""Tokenize conversations into token IDs with a loss mask.

Each role and text is encoded separately, and the template's special token IDs are inserted between
them. Tokens never span a marker, message content cannot inject one, and the mask is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from costloom.errors import require_columns
from costloom.llm import arrays
from costloom.llm.chat_template import ChatVocabulary
from costloom.llm.corpus import materialise, text_or_empty
from costloom.operators.joins import join_group_summary, broadcast_if_small
from costloom.operators.ordering import GROUP_SIZE, RANK, rank_within_groups
from costloom.operators.sequential import scan_groups

# Long conversations are split into parts of about this many bytes (roughly 64,000 tokens).
PART_BYTES = 256 * 1024

_MARKER_BYTES = 16
_PART_KEYS = ["conv_id", "part", "is_last"]
_PART_SCHEMA = "conv_id long, part long, is_last boolean"
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def format_conversations(
    turns_df: DataFrame,
    vocabulary: ChatVocabulary,
    trained_roles: Collection[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize conversations into ``conv_id``, ``part``, ``is_last``, ``input_ids`` and ``loss_mask``.

    The loss mask covers the text of ``trained_roles``. Each conversation produces one row with
    part 0, unless it exceeds ``part_bytes``. It is then split at turn boundaries so that no task
    has to hold all of it in memory; concatenate the rows in ``part`` order through ``is_last``
    to reassemble it. Text is never truncated.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces an empty result.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "turns", 2_000):
            yield _encode_batch(batch, vocabulary, trained_roles)

    schema = f"{_PART_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
    return _split_into_parts(turns_df, part_bytes).mapInArrow(encode_batches, schema)


def decode_conversations(
    formatted_df: DataFrame, vocabulary: ChatVocabulary
) -> DataFrame:
    """Decode each part's token IDs and loss mask into ``turns``, ``loss_text`` and ``rendering``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "input_ids", 500_000):
            yield _decode_batch(batch, vocabulary)

    return formatted_df.select(*_PART_KEYS, "input_ids", "loss_mask").mapInArrow(
        decode_batches,
        f"{_PART_SCHEMA}, turns array<struct<role: string, text: string>>, "
        "loss_text string, rendering string",
    )


def compute_conversation_digests(
    formatted_df: DataFrame, vocabulary: ChatVocabulary
) -> DataFrame:
    """Compute counts and SHA-256 digests of the decoded tokens, for auditing against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text selected by the loss mask. Single-part conversations are hashed in the task that
    decodes them. Multi-part conversations are decoded in parallel, then hashed incrementally.
    """
    is_single_part = (col("part") == 0) & col("is_last")

    def hash_if_single_part(text: Column) -> Column:
        return when(is_single_part, sha2(text, 256)).otherwise(text)

    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts_df = decode_conversations(formatted_df, vocabulary).select(
        "conv_id",
        "part",
        is_single_part.alias("is_whole"),
        size("turns").alias("n_turns"),
        hash_if_single_part(array_join(lines, "")).alias("transcript"),
        length("loss_text").alias("n_loss_chars"),
        hash_if_single_part(col("loss_text")).alias("loss_text"),
        length("rendering").alias("n_chars"),
    )
    return scan_groups(
        parts_df,
        ["conv_id"],
        ["part"],
        ["is_whole", "n_turns", "transcript", "n_loss_chars", "loss_text", "n_chars"],
        _digest_parts,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _digest_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    total_turns = loss_chars = formatted_chars = 0
    for is_single_part, n_turns, transcript, n_loss_chars, loss_text, n_chars in parts:
        if is_single_part:
            yield n_turns, transcript, n_loss_chars, loss_text, n_chars
            return
        turns_hash.update(transcript.encode())
        loss_hash.update(loss_text.encode())
        total_turns += n_turns
        loss_chars += n_loss_chars
        formatted_chars += n_chars
    yield total_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Collect sorted ``turns`` per ``conv_id`` and ``part``. Only oversized conversations need a range sort."""
    require_columns(
        turns_df.columns, ["conv_id", "turn", "role", "text"], "The conversation table"
    )
    df = turns_df.select(
        col("conv_id").cast("long"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    ).withColumn("bytes", octet_length("role") + octet_length("text") + _MARKER_BYTES)
    sort_cols = ["unnumbered", "turn", "role", "text"]

    sizes_df = df.groupBy("conv_id").agg(F.sum("bytes").alias("total"))
    oversized_df = broadcast_if_small(
        materialise(sizes_df.filter(col("total") > part_bytes))
    )
    unsplit_df = join_group_summary(df, oversized_df, ["conv_id"], "left_anti")
    unsplit_df = unsplit_df.withColumns(
        {"part": lit(0).cast("long"), "is_last": lit(True)}
    )
    split_df = rank_within_groups(
        join_group_summary(df, oversized_df, ["conv_id"], "left_semi"),
        ["conv_id"],
        sort_cols,
        ["bytes"],
    )
    split_df = split_df.withColumn(
        "part", floor((col("running_bytes") - col("bytes")) / part_bytes)
    )
    split_df = split_df.withColumn("is_last", col(RANK) == col(GROUP_SIZE))
    return (
        unsplit_df.unionByName(split_df.select(*unsplit_df.columns))
        .groupBy("conv_id", "part")
        .agg(
            F.max("is_last").alias("is_last"),
            sort_array(collect_list(struct(*sort_cols))).alias("turns"),
        )
    )


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: ChatVocabulary, trained_roles: Collection[str]
) -> pa.RecordBatch:
    turns = batch["turns"].flatten()
    part_offsets = arrays.lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
    roles = turns.field("role").to_pylist()
    role_ids, role_lengths = _encode_segments(roles, vocabulary)
    text_ids, text_lengths = _encode_segments(
        turns.field("text").to_pylist(), vocabulary
    )

    # Compute the position of every marker and segment from prefix sums of the segment lengths.
    is_first_turn = np.zeros(len(turns), bool)
    is_first_turn[part_offsets[:-1]] = batch["part"].to_numpy() == 0
    turn_offsets = arrays.lengths_to_offsets(
        is_first_turn + role_lengths + text_lengths + 3
    )
    text_ends = turn_offsets[1:] - 1
    text_starts = text_ends - text_lengths
    role_starts = text_starts - 1 - role_lengths

    ids = np.empty(turn_offsets[-1], np.int32)
    ids[turn_offsets[:-1][is_first_turn]] = vocabulary.begin
    ids[role_starts - 1] = vocabulary.open_role
    ids[arrays.concat_ranges(role_starts, role_lengths)] = role_ids
    ids[text_starts - 1] = vocabulary.close_role
    ids[arrays.concat_ranges(text_starts, text_lengths)] = text_ids
    ids[text_ends] = vocabulary.end

    # Build the mask from a difference array: +1 where a trained role's text starts, -1 where it ends.
    is_trained = np.array([role in trained_roles for role in roles], bool)
    mask_deltas = np.zeros(len(ids), np.int8)
    mask_deltas[text_starts[is_trained]] += 1
    mask_deltas[text_ends[is_trained]] -= 1
    return (
        batch.select(_PART_KEYS)
        .append_column(
            "input_ids", arrays.to_list_array(ids, turn_offsets[part_offsets])
        )
        .append_column(
            "loss_mask",
            arrays.to_list_array(mask_deltas.cumsum() > 0, turn_offsets[part_offsets]),
        )
    )


def _encode_segments(
    segments: list[str], vocabulary: ChatVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of all segments and the token count of each."""
    ids_by_segment = {segment: vocabulary.encode(segment) for segment in set(segments)}
    encoded = [ids_by_segment[segment] for segment in segments]
    return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
        map(len, encoded), int
    )


def _decode_batch(batch: pa.RecordBatch, vocabulary: ChatVocabulary) -> pa.RecordBatch:
    all_ids, offsets = arrays.flatten_lists(batch["input_ids"])
    masks = np.split(arrays.flatten_lists(batch["loss_mask"])[0], offsets[1:-1])
    turns, loss_texts, renderings = [], [], []
    for ids, mask in zip(np.split(all_ids, offsets[1:-1]), masks):
        tokens, decode = ids.tolist(), vocabulary.decode
        markers = (vocabulary.open_role, vocabulary.close_role, vocabulary.end)
        marker_positions = zip(
            *(np.flatnonzero(ids == marker) for marker in markers), strict=True
        )
        turns.append(
            [
                (decode(tokens[a + 1 : b]), decode(tokens[b + 1 : c]))
                for a, b, c in marker_positions
            ]
        )
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        loss_texts.append("".join(decode(tokens[start:end]) for start, end in spans))
        renderings.append(vocabulary.render(tokens))
    return (
        batch.select(_PART_KEYS)
        .append_column("turns", pa.array(turns, _TURNS_TYPE))
        .append_column("loss_text", pa.array(loss_texts, pa.string()))
        .append_column("rendering", pa.array(renderings, pa.string()))
    )
