"""Corpus preprocessing pipeline: filter, deduplicate, mix and encode documents into training tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.llm import stages
from costloom.session import make_scratch_path

STAGES = [
    ("quality", stages.keep_good_documents),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("mixing", stages.mix_documents),
    ("encoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the token table.

    Each stage's output is written to ``output_dir``, by default a new shared scratch directory.
    """
    return stages.run_stages(
        spark, STAGES, sf_dir, output_dir or make_scratch_path(spark, "corpus")
    )
