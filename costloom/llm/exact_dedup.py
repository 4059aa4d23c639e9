"""Exact deduplication by Grace hashing.

Records are hash-partitioned into buckets by content, and each bucket is loaded into a
bounded-size open-addressing hash table. Records that don't fit spill to files in the shared folder
and are repartitioned with a new hash until every bucket fits. Hashes are only used for lookup:
two records are duplicates only if their full contents are equal.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, pmod, xxhash64

from costloom.llm.arrays import after_all_input, slice_batches
from costloom.llm.corpus import (
    select_document_texts,
    materialise,
    get_shuffle_partitions,
)
from costloom.operators.joins import join_group_summary

HASH_TABLE_BYTES = 32 * 1024**2
FAN_OUT = 16

# Python memory overhead per table entry (excluding its content) and per stored document ID.
_ENTRY_BYTES, _MEMBER_BYTES = 256, 40

_RECORD_SCHEMA = "leader long, copies long, text_sha256 string, content binary"


class ContentHashTable:
    """An open-addressing hash table that indexes distinct contents within a memory budget.

    The load factor is at most 0.5, which keeps linear probe sequences short.
    """

    def __init__(self, budget_bytes: int) -> None:
        self.free_bytes = budget_bytes
        self.contents: list[bytes] = []
        self._slots = [-1] * (2 * (budget_bytes // _ENTRY_BYTES + 1))

    def entry_for(self, content: bytes, hash_code: int) -> int | None:
        """Return the index of ``content``, inserting it if new, or None if it doesn't fit.

        An empty table accepts content of any size, which guarantees progress.
        """
        slot = hash_code % len(self._slots)
        while (entry_index := self._slots[slot]) >= 0:
            if self.contents[entry_index] == content:
                return entry_index
            slot = (slot + 1) % len(self._slots)
        if self.contents and len(content) + _ENTRY_BYTES > self.free_bytes:
            return None
        self.free_bytes -= len(content) + _ENTRY_BYTES
        self._slots[slot] = len(self.contents)
        self.contents.append(content)
        return self._slots[slot]


def find_copies(
    documents: DataFrame,
    normalise: Callable[[bytes], bytes] = bytes.lower,
    table_bytes: int = HASH_TABLE_BYTES,
) -> DataFrame:
    """Group exact duplicates and mark which document to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared as UTF-8 bytes after applying ``normalise``, which lowercases ASCII letters
    by default; the digest is computed from the same bytes. The largest ``doc_id`` in each group is
    kept. Null and empty texts form one group, and a text larger than ``table_bytes`` gets its own
    hash table. IDs follow :func:`~costloom.llm.corpus.select_document_texts`, and empty input
    produces an empty result.

    To limit skew, each input task first combines its duplicates into one record, which is shuffled
    without their IDs. Even a text that makes up a third of the corpus is therefore sent to its
    bucket only once per map-side hash table.
    """
    texts = select_document_texts(documents).withColumn(
        "text", col("text").cast("binary")
    )
    deduplicate = partial(_deduplicate_partition, normalise, table_bytes)
    records = materialise(
        texts.mapInArrow(deduplicate, f"{_RECORD_SCHEMA}, members array<long>")
    )

    entries = _assign_entry_ids(records.drop("members"), table_bytes)
    group_stats = entries.groupBy("entry").agg(
        F.max("leader").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    leader_groups = join_group_summary(
        entries.select("leader", "entry"), group_stats, ["entry"]
    )
    return (
        records.select("leader", "members", "text_sha256")
        .join(leader_groups, "leader")
        .withColumn("doc_id", explode("members"))
        .withColumn("kept", col("doc_id") == col("keep_id"))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def _assign_entry_ids(records: DataFrame, table_bytes: int) -> DataFrame:
    """Assign the same ``entry`` to records with equal content, repartitioning spills as needed."""
    total_bytes = records.agg(F.sum(length("content") + _ENTRY_BYTES)).first()[0] or 0
    # Buckets sized at half a hash table rarely spill, and several per task balance the load.
    fan_out = max(
        math.ceil(2 * total_bytes / table_bytes), 8 * get_shuffle_partitions(records)
    )
    spilled = records.withColumn("bucket", lit(0).cast("long"))
    levels: list[DataFrame] = []
    while not levels or not spilled.isEmpty():
        sub_bucket = pmod(xxhash64(lit(len(levels)), "text_sha256"), lit(fan_out))
        bucketed = spilled.withColumn("bucket", xxhash64("bucket", sub_bucket))
        result = materialise(_read_buckets(bucketed, table_bytes))
        levels.append(
            result.filter("entry IS NOT NULL").select("leader", "copies", "entry")
        )
        spilled = result.filter("entry IS NULL").drop("entry")
        fan_out = FAN_OUT
    return reduce(DataFrame.unionByName, levels)


def _read_buckets(records: DataFrame, table_bytes: int) -> DataFrame:
    """Stream each bucket through a hash table to assign entry IDs.

    If a record is found or inserted, its content is set to null and its ``entry`` is the leader of
    the first record with that content. Otherwise it spills with a null ``entry``. Free space never
    increases, so records with equal content are either all assigned or all spilled.
    """

    def read_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentHashTable(table_bytes)
        leader_by_index: dict[int | None, int | None] = {None: None}
        for batch in slice_batches(batches, "content"):
            entry_ids, spilled_contents = [], []
            for leader, content in zip(
                batch["leader"].to_pylist(), batch["content"].to_pylist()
            ):
                entry_index = table.entry_for(content, hash(content))
                entry_ids.append(leader_by_index.setdefault(entry_index, leader))
                spilled_contents.append(content if entry_index is None else None)
            output = batch.drop_columns("content").select(passthrough_columns)
            output = output.append_column(
                "content", pa.array(spilled_contents, pa.binary())
            )
            yield output.append_column("entry", pa.array(entry_ids, pa.int64()))

    passthrough_columns = ["bucket", "leader", "copies", "text_sha256"]
    schema = f"bucket long, {_RECORD_SCHEMA}, entry long"
    return records.groupBy("bucket").applyInArrow(read_bucket, schema)


@after_all_input
def _deduplicate_partition(
    normalise: Callable[[bytes], bytes],
    table_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one record per distinct content in a partition, flushing the hash table when full."""
    table, members = ContentHashTable(table_bytes), {}
    for batch in slice_batches(batches, "text"):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            content = normalise(text)
            entry_index = (
                table.entry_for(content, hash(content))
                if table.free_bytes > 0
                else None
            )
            if entry_index is None:
                yield from slice_batches(
                    [_build_record_batch(table, members)], "content"
                )
                table, members = ContentHashTable(table_bytes), {}
                entry_index = table.entry_for(content, hash(content))
            members.setdefault(entry_index, []).append(doc_id)
            table.free_bytes -= _MEMBER_BYTES
    yield from slice_batches([_build_record_batch(table, members)], "content")


def _build_record_batch(
    table: ContentHashTable, members: dict[int, list[int]]
) -> pa.RecordBatch:
    groups = list(members.values())
    digests = [hashlib.sha256(content).hexdigest() for content in table.contents]
    return pa.record_batch(
        {
            "leader": pa.array(map(max, groups), pa.int64()),
            "copies": pa.array(map(len, groups), pa.int64()),
            "text_sha256": pa.array(digests, pa.string()),
            "content": pa.array(table.contents, pa.binary()),
            "members": pa.array(groups, pa.list_(pa.int64())),
        }
    )
