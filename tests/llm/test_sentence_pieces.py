"""Tests for encoding and decoding, using the sentencepiece library as the reference."""

import hashlib
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from costloom.llm import piece_merging, queries
from costloom.llm.corpus import get_tokenizer_path
from costloom.llm.piece_model import load_piece_model
from costloom.llm.sentence_pieces import SentencePieces, decode_ids, encode_texts
from costloom.llm.stages import SENTENCEPIECE_MODEL_FILE
from tests.llm import corpora
from tests.support import read_stored_rows

EDGE_CASE_TEXTS = [
    *["", " ", "  a  b ", "▁x ▁", "<s></s><unk><0x41>", "\0\t\r\n", "a b�"],
    *[
        "🧪\U0010ffff͹",
        "漢字とカタカナ",
        "ﬁ 12345.678",
        "é",
        "a" * 1000,
        "ab" * 30_000,
    ],
    *[" " * count + "x" for count in (*range(40), 1000, 20_000)],
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.mark.parametrize("longest_in_rounds", [piece_merging.LONGEST_IN_ROUNDS, 3])
def test_encode_matches_library_on_edge_cases_and_random_texts(
    model, library, monkeypatch, longest_in_rounds
):
    monkeypatch.setattr(piece_merging, "LONGEST_IN_ROUNDS", longest_in_rounds)
    rng = random.Random(1)
    fragments = [library.id_to_piece(i) for i in range(library.get_piece_size())] + [
        " ",
        "🧪",
    ] * 2000
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    assert encode_texts(model, pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("texts", [[], [""], ["a"], ["🧪"]])
def test_empty_and_single_text_batches_round_trip(model, library, texts):
    ids = encode_texts(model, pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode_ids(model, ids).to_pylist() == texts


def test_decode_matches_library_on_random_ids(model, library):
    rng = random.Random(2)
    id_pool = [
        *range(300),
        *[0, 1, 2, library.piece_to_id("▁")] * 20,
        *range(300, 32_000, 200),
    ]
    id_sequences = [rng.choices(id_pool, k=rng.randrange(1, 9)) for _ in range(5000)]
    decoded = decode_ids(model, pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode(id_sequences)


def test_columns_round_trip_with_nulls_and_long_texts(spark, library):
    texts = dict(
        enumerate(
            [None, *EDGE_CASE_TEXTS, corpora.random_text(random.Random(3), 60_000)]
        )
    )
    tokenizer = SentencePieces(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    encoded_df = corpora.documents(spark, texts).withColumn(
        "ids", tokenizer.encode("text")
    )
    for doc_id, row in corpora.collect_by_id(
        encoded_df.withColumn("back", tokenizer.decode("ids"))
    ).items():
        assert row.ids == library.encode(texts[doc_id] or "")
        assert row.back == (texts[doc_id] or "").replace("▁", " ")


def test_round_trip_query_digests_match_library(spark, sample_dir, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    actual = corpora.collect_by_id(queries.sentence_piece_round_trip(spark, sample_dir))
    for row in read_stored_rows(sample_dir, "documents"):
        ids = library.encode(row["text"] or "")
        digests = sha256(",".join(map(str, ids))), sha256(library.decode(ids))
        assert actual.pop(row["doc_id"])[1:] == (len(ids), *digests)
    assert not actual
