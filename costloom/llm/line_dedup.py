"""Exact and near-duplicate line removal, using a partition-based edit distance join.

Each line is split into one more segment than its allowed number of edits, so a near-duplicate
contains at least one segment unchanged (Li, Deng, Wang and Feng, 2011). Segments are indexed by
text, segment number and line length. Each line probes the index with the few substrings that could
match a segment, and candidate pairs are verified with bit-parallel edit distance.

Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    encode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from costloom.llm.components import with_component
from costloom.llm.corpus import WORD_PATTERN, select_document_texts, materialise
from costloom.llm.edit_distance import (
    banded_edit_distance,
    character_sketch,
    character_difference_lower_bound,
)
from costloom.llm.linking import CandidateFilter, cluster_postings
from costloom.operators.joins import join_group_summary
from costloom.operators.partitioning import repartition_for_parallelism

MAX_EDITS = 2
MIN_LENGTH = 30

# A character sketch is only worth computing for lines in a bucket larger than this.
_LARGE_BUCKET_SIZE = 8


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus.

    Returns ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` (zero-based) and the
    remaining ``text``.

    Text is split on line feeds, and lines are compared with surrounding spaces trimmed. Two lines
    match if their edit distance is at most ``max_edits``. A few edits can turn a short line into an
    unrelated one, so below ``min_length`` code points the limit scales with the shorter line's
    length, rounded down: by default two edits from length 30, one from 15, and otherwise none. In
    each connected component of matching lines, only the first by ``doc_id`` and position is kept,
    even within a single document.

    Blank lines are always kept, and lines are compared in full regardless of length. A null text is
    treated as empty, which counts as one blank line. IDs follow
    :func:`~costloom.llm.corpus.select_document_texts`, and empty input produces an empty result.
    """
    if min_length <= max_edits:
        raise ValueError(
            "Lines must be longer than the number of edits to be cut into segments."
        )
    texts = select_document_texts(documents)
    lines = (
        texts.select("doc_id", posexplode(split("text", "\n")).alias("place", "line"))
        .withColumn("line", trim("line"))
        .filter((F.ascii("line") > ord(" ")) | col("line").rlike(WORD_PATTERN))
    )
    removed_by_doc = (
        _find_duplicate_occurrences(
            lines, _cluster_similar_lines(lines, max_edits, min_length)
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("place")).alias("removed_lines"))
    )

    parts = col("parts")
    removed_positions = col("removed_lines")
    kept_positions = array_except(sequence(lit(0), size(parts) - 1), removed_positions)
    return (
        texts.join(removed_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            split("text", "\n").alias("parts"),
            coalesce(removed_positions, array()).alias("removed_lines"),
        )
        .select(
            "doc_id",
            size(parts).cast("long").alias("n_lines"),
            size(removed_positions).cast("long").alias("n_removed"),
            removed_positions,
            array_join(transform(kept_positions, lambda pos: parts[pos]), "\n").alias(
                "text"
            ),
        )
    )


def _line_digest() -> Column:
    return unhex(substring(sha2("line", 256), 1, 32)).alias("digest")


def _find_duplicate_occurrences(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``place`` for every line except the first in each cluster."""
    occurrences = join_group_summary(
        lines.select("doc_id", "place", _line_digest()), clusters, ["digest"], "left"
    )
    cluster_id = coalesce("family", "digest").alias("family")
    occurrences = materialise(
        occurrences.select(cluster_id, struct("doc_id", "place").alias("at"))
    )
    cluster_stats = occurrences.groupBy("family").agg(
        F.min("at").alias("first"), count("*").alias("n")
    )
    duplicates = join_group_summary(
        occurrences, cluster_stats.filter("n > 1"), ["family"]
    )
    return duplicates.filter("at != first").select("at.*")


def _allowed_edits(max_edits: int, min_length: int, length: Column) -> Column:
    """Return the edit distance limit for a pair whose shorter line has the given length."""
    scaled_edits = least(length, lit(min_length)).cast("long") * max_edits / min_length
    return scaled_edits.cast("int")


def _cluster_similar_lines(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return ``digest`` and ``family`` (the cluster ID) for each distinct candidate line."""
    edit_limit = partial(_allowed_edits, max_edits, min_length)
    eligible = lines.select(
        "line", F.length("line").alias("size"), xxhash64("line").alias("key")
    )
    eligible = eligible.filter(edit_limit(col("size")) > 0)
    segment_matches = materialise(
        _find_segment_matches(eligible, max_edits, min_length)
    )

    # Segment matches carry only line hashes. Join the text back for the few candidate lines.
    with_bucket_size = join_group_summary(
        segment_matches, segment_matches.groupBy("bucket").count(), ["bucket"]
    )
    candidate_keys = with_bucket_size.groupBy("key").agg(
        (F.max("count") > _LARGE_BUCKET_SIZE).alias("crowded")
    )
    candidates = materialise(
        repartition_for_parallelism(
            join_group_summary(eligible, candidate_keys, ["key"]).distinct(), "key"
        ).select(
            "*",
            monotonically_increasing_id().alias("node"),
            when(col("crowded"), character_sketch(col("line"))).alias("tally"),
        )
    )

    def can_match(first: Column, second: Column) -> Column:
        # A substitution changes two character counts; an insertion or deletion changes only one.
        allowed_edits = edit_limit(least(first["size"], second["size"]))
        max_difference = 2 * allowed_edits - F.abs(first["size"] - second["size"])
        min_difference = coalesce(
            character_difference_lower_bound(first["tally"], second["tally"]), lit(0)
        )
        return (first["priority"] | second["priority"]) & (
            min_difference <= max_difference
        )

    postings = segment_matches.join(candidates, "key").select(
        "bucket",
        "node",
        col("indexed").alias("priority"),
        "size",
        (col("size") + edit_limit(col("size"))).alias("reach"),
    )
    verify = partial(
        _verify_line_pairs, candidates.select("node", "line"), max_edits, min_length
    )
    candidate_filter = CandidateFilter(candidates.select("node", "tally"), can_match)
    components = cluster_postings(materialise(postings), candidate_filter, verify)
    labelled = with_component(candidates.select("node", _line_digest()), components)
    return labelled.select("digest", unhex(F.hex("component")).alias("family"))


def _verify_line_pairs(
    lines: DataFrame, max_edits: int, min_length: int, pairs: DataFrame
) -> DataFrame:
    line_pairs = pairs.join(lines.toDF("a", "first"), "a").join(
        lines.toDF("b", "second"), "b"
    )
    distance = banded_edit_distance(col("first"), col("second"), max_edits)
    allowed_edits = _allowed_edits(
        max_edits, min_length, least(F.length("first"), F.length("second"))
    )
    is_match = (distance <= allowed_edits).alias("close")
    compared_pairs = materialise(
        repartition_for_parallelism(line_pairs, "a", "b").select("a", "b", is_match)
    )
    # The pairs were repartitioned to spread CPU cost. Rebalance by size to write far fewer files.
    return compared_pairs.filter("close").hint("rebalance")


def _generate_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (length difference, segment, shift) for each place a near-duplicate's segment can occur.

    The length difference is how much shorter the near-duplicate is. Some unchanged segment ``i``
    has at most ``i`` edits before it and ``max_edits - i`` after it, which bounds its shift on both
    sides.
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                yield length_diff, segment, shift


def _segment_bucket_key(length: Column, allowed_edits: Column) -> Column:
    """Return a probe's index key, given that a line of ``length`` is split into even segments."""
    start, end = (
        call_function("div", length.cast("long") * boundary, allowed_edits + 1).cast(
            "int"
        )
        for boundary in (col("segment"), col("segment") + 1)
    )
    segment_bytes = substring(
        "code_points", 4 * (start + col("shift")) + 1, 4 * (end - start)
    )
    return xxhash64(length, "segment", segment_bytes).alias("bucket")


def _find_segment_matches(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return ``bucket``, ``key`` and ``indexed`` wherever a probe matches another line's segment."""
    index_specs = [(0, segment, 0) for segment in range(max_edits + 1)]
    # UTF-32 is fixed-width, so a substring can be located without scanning the line.
    lines = lines.select("key", "size", encode("line", "UTF-32").alias("code_points"))
    length = col("size") - col("shorter")
    allowed_edits = _allowed_edits(max_edits, min_length, length)

    def build_probe(length_diff: int, segment: int, shift: int) -> Column:
        return struct(
            "code_points",
            lit(length_diff).alias("shorter"),
            lit(segment).alias("segment"),
            lit(shift).alias("shift"),
            lit(max(1, segment + abs(length_diff - shift))).alias("edits_needed"),
            lit((length_diff, segment, shift) in index_specs).alias("own"),
        )

    def compute_bucket_keys(specs: Iterable[tuple[int, int, int]]) -> DataFrame:
        # With one row per probe, codegen emits the key expression once and the code stays small.
        probe_rows = lines.select(
            "key", "size", inline(array(*[build_probe(*spec) for spec in specs]))
        )
        valid_probes = probe_rows.filter(allowed_edits >= col("edits_needed"))
        return valid_probes.select(
            _segment_bucket_key(length, allowed_edits), "key", "own"
        )

    index = (
        compute_bucket_keys(index_specs)
        .groupBy("bucket")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
    )
    probes = compute_bucket_keys(_generate_probes(max_edits))
    hits = join_group_summary(probes, index, ["bucket"]).filter(
        "key != low OR key != high"
    )
    # A bucket's only indexed line matches just itself and is dropped above, so each hit re-emits it.
    indexed_line = struct(col("low").alias("key"), lit(True).alias("own"))
    matches = hits.select("bucket", inline(array(struct("key", "own"), indexed_line)))
    return matches.groupBy("bucket", "key").agg(F.max("own").alias("indexed"))
