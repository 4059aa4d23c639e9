"""Pipeline stages that turn a raw corpus into training tokens, and their settings.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input columns, regardless of their names or null values. These stages also
drop rows with a null ``doc_id`` and deduplicate by ``doc_id``, keeping the row with the greatest
text. Every stage accepts empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    lit,
    sequence,
    sha2,
    size,
    struct,
)

from costloom.llm.corpus import (
    deduplicate_by_doc_id,
    read_corpus_table,
    get_tokenizer_path,
)
from costloom.llm.exact_dedup import find_copies
from costloom.llm.jaccard_join import similar_groups
from costloom.llm.mixing import mix_sources, round_robin_weights
from costloom.llm.quality import select_by_importance
from costloom.llm.sentence_pieces import SentencePieces

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def classify_document_quality(documents: DataFrame, data_dir: str) -> DataFrame:
    """Score and select documents using the quality labels in the data directory."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return select_by_importance(documents, labels)


def plan_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, with at most two epochs per source."""
    return mix_sources(
        documents, round_robin_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def compute_token_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's ``input_ids``, token count, and digests of the ids and decoded text."""
    tokenizer = SentencePieces(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    ids = col("trip.ids")
    return documents.select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        ids.alias("input_ids"),
    )


def keep_good_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return _replicate_documents(
        documents,
        classify_document_quality(documents, data_dir).select("doc_id", "kept"),
    )


def drop_exact_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ``doc_id``."""
    return _replicate_documents(
        documents, find_copies(documents).select("doc_id", "kept")
    )


def drop_near_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate group. Texts with no words are all kept."""
    groups = similar_groups(documents)
    return _replicate_documents(
        documents, groups.selectExpr("doc_id", "doc_id = component_id")
    )


def mix_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Emit one row per copy of each document in the mix. Documents with no words are dropped."""
    return _replicate_documents(
        documents, plan_mix(documents).select("doc_id", "copies")
    )


def encode_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Apply :func:`compute_token_digests` to all rows, even duplicates. Null text has no tokens."""
    return compute_token_digests(documents)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the stages in order on the documents in ``data_dir``.

    Each stage's output is written as Parquet to ``output_dir/NUMBER-NAME``, which must not already
    exist, and read back as the next stage's input.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{output_dir}/{number}-{name}"
        stage(spark, documents, data_dir).write.parquet(stage_dir)
        documents = spark.read.parquet(stage_dir)
    return documents


def _replicate_documents(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each document according to ``copy_counts``: an id and a count or boolean keep flag."""
    copies = copy_counts.toDF("doc_id", "copies").withColumn(
        "copies", col("copies").cast("int")
    )
    deduplicated_df = deduplicate_by_doc_id(documents).select(
        "doc_id", struct("*").alias("row")
    )
    selected_df = deduplicated_df.join(copies.filter("copies > 0"), "doc_id")
    return selected_df.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
