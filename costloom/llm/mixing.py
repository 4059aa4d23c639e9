"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Implemented entirely with DataFrame operations. Sizes are word counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    least,
    lit,
    log1p,
    regexp_count,
    try_divide,
    when,
)

from costloom.llm.corpus import (
    WORD_PATTERN,
    select_document_texts,
    materialise,
    deterministic_uniform,
)
from costloom.operators.joins import join_group_summary, broadcast_if_small
from costloom.operators.ordering import RANK, rank_within_groups

# Takes a DataFrame with ``source`` and ``source_size`` columns and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches the null source."""
    _require_non_negative([*weights.values(), default])

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""
    _require_non_negative(pattern)

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((col(RANK) - 1) % len(pattern)).cast("int")
        weight = lit([float(value) for value in pattern])[index].alias("weight")
        return rank_within_groups(sources, [], [asc_nulls_last("source")]).select(
            *sources.columns, weight
        )

    return add_weights


def _require_non_negative(weights: Sequence[float]) -> None:
    if not weights or not all(weight >= 0 for weight in weights):
        raise ValueError("Give at least one weight, and none below zero.")


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    preference: Callable[[Column], Column] = log1p,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words
    selected), ``copies`` and ``source``. A budget of ``total_share`` times the total word count is
    split across sources by weight. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed to the other sources.

    Each full epoch in a target contributes one copy of every document. The remainder is a sample
    with a fixed word budget: documents are ranked by random odds divided by inclusion odds and
    selected in that order until the running total is closest to the target. A source therefore
    misses its target by at most half a document. Inclusion odds are proportional to
    ``preference(size)``, which must be positive; the default favours longer documents.

    Null, empty and blank texts have size 0 and no copies. A null source is treated as a regular
    source. Random values depend only on ``seed`` and ``doc_id``, and ties go to the smaller id. Ids
    are handled as in :func:`~costloom.llm.corpus.select_document_texts`. Empty input returns an
    empty result.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("The share and the number of epochs can't be negative.")
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = materialise(
        select_document_texts(documents, "source").select(
            "doc_id", "source", word_count
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_source_targets(
        materialise(weighting(sources)), total_share, max_epochs
    )
    joined_df = join_group_summary(doc_sizes, broadcast_if_small(targets), ["source"])

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    full_epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    sample_words = target - full_epochs * source_size
    inclusion_odds = preference(size) * try_divide(
        sample_words, source_size - sample_words
    )
    uniform = deterministic_uniform(lit("mixing"), lit(seed), "doc_id")
    order_by = [try_divide(uniform / (1 - uniform), inclusion_odds), "doc_id"]

    is_sampled = col("running_size") - size / 2 < sample_words
    copies = when(size > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return rank_within_groups(
        joined_df, ["source"], order_by, accumulate=["size"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * size).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(cap, weight * level).alias("target")
            return sources.select("source", "source_size", target)
        level = next_level
