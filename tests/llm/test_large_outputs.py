"""Tests that steps with output as large as their input consume all input before yielding."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm import arrays, exact_dedup, jaccard_join

NO_HOT_NGRAMS = jaccard_join._HotNgrams(np.array([], np.uint64), np.array([], np.int64))


def make_batches():
    texts = [f"Text {i} has more than five words" for i in range(12)]
    batch = pa.record_batch({"doc_id": range(12), "text": pa.array(texts)})
    return [batch.slice(start, 4) for start in (0, 4, 8)]


@pytest.mark.parametrize(
    ("step", "text_type"),
    [
        (partial(exact_dedup._deduplicate_partition, bytes.lower, 300), pa.binary()),
        (partial(jaccard_join._shard_ngrams, 5, NO_HOT_NGRAMS, 3), pa.string()),
    ],
    ids=["copies", "ngrams"],
)
def test_consumes_all_input_before_yielding(step, text_type):
    schema = pa.schema({"doc_id": pa.int64(), "text": text_type})
    input_batches = (batch.cast(schema) for batch in make_batches())
    assert len(next(step(input_batches))) > 0
    assert list(input_batches) == []


@pytest.mark.parametrize("given", [[], make_batches()])
def test_buffered_output_is_unchanged(given):
    assert list(arrays.after_all_input(iter)(given)) == given
