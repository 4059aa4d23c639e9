"""Tests that multi-step operators return the same result after executor loss between steps."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from costloom.llm import corpus
from costloom.llm.exact_dedup import find_copies
from costloom.llm.jaccard_join import similar_groups
from costloom.llm.stages import plan_mix
from costloom.session import checkpointed
from tests.llm import corpora


def lose_executor_state(spark):
    """Simulate the loss of an executor host by dropping all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("operator", [find_copies, similar_groups, plan_mix])
def test_result_is_unchanged_after_executor_loss(spark, monkeypatch, operator):
    rng = random.Random(6)
    originals = [corpora.random_text(rng, 12) for _ in range(10)]
    texts = {
        i: corpora.replace_random_words(rng, originals[i % 10], i % 3)
        for i in range(60)
    }
    documents_df = corpora.documents(spark, texts).withColumn(
        "source", F.hex(col("doc_id") % 4)
    )
    expected = sorted(operator(documents_df).collect())
    checkpoints = []

    def checkpoint_then_simulate_executor_loss(df):
        checkpointed_df = checkpointed(df)
        lose_executor_state(spark)
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(corpus, "checkpointed", checkpoint_then_simulate_executor_loss)
    result_df = operator(documents_df)
    for _ in range(2):
        lose_executor_state(spark)
        assert sorted(result_df.collect()) == expected
    assert checkpoints
