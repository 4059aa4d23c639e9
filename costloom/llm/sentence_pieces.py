"""Vectorised SentencePiece encoding and decoding of text columns.

Output is identical to that of the sentencepiece library. The model's lookup tables (a few
megabytes) are serialised with the UDF, so executors need neither the library nor the model file.
No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from costloom.llm import arrays
from costloom.llm.corpus import text_or_empty
from costloom.llm.piece_merging import TOMBSTONE, merge_words
from costloom.llm.piece_model import SPACE_MARK, PieceModel, load_piece_model

# The ``surrogateescape`` error handler maps each malformed byte to one of these surrogates.
_MALFORMED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class SentencePieces:
    """Column functions for encoding and decoding with a SentencePiece model.

    Rows are processed independently, so other columns, duplicate rows and empty DataFrames need no
    special handling. Texts and words are never truncated.
    """

    def __init__(self, model_path: str) -> None:
        self._model = load_piece_model(model_path)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        return self._function(encode_texts, "array<int>")(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array is treated as empty; an unknown id is an error."""
        return self._function(decode_ids, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        return_type = "struct<ids: array<int>, decoded: string>"
        return self._function(_encode_and_decode_batch, return_type)(
            text_or_empty(text)
        )

    def _function(
        self, batch_fn: Callable[[PieceModel, pa.Array], pa.Array], return_type: str
    ) -> Callable[[Column | str], Column]:
        model = self._model

        def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"value": column}) for column in columns)
            for batch in arrays.slice_batches(batches, "value"):
                yield batch_fn(model, batch["value"])

        return arrow_udf(apply, return_type)


def _encode_and_decode_batch(
    model: PieceModel, texts: pa.StringArray
) -> pa.StructArray:
    ids = encode_texts(model, texts)
    return pa.StructArray.from_arrays([ids, decode_ids(model, ids)], ["ids", "decoded"])


def encode_texts(model: PieceModel, texts: pa.StringArray) -> pa.ListArray:
    """Encode a batch of texts. Each distinct word is encoded once and its ids are reused."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    data, bounds = arrays.flatten_bytes(texts)
    if model.adds_prefix:
        is_non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_non_empty], ord(" "))
        bounds = bounds + arrays.lengths_to_offsets(is_non_empty)

    # A word consists of its leading spaces and everything up to the next space.
    is_space = data == ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary)
    words = arrays.to_binary_array(data, starts).dictionary_encode()

    ids, offsets = _encode_words(model, words.dictionary.cast(pa.string()))
    word_idx = words.indices.to_numpy()
    token_counts = np.diff(offsets)[word_idx]
    text_offsets = arrays.lengths_to_offsets(token_counts)[
        np.searchsorted(starts, bounds)
    ]
    return arrays.to_list_array(
        ids[arrays.concat_ranges(offsets[word_idx], token_counts)], text_offsets
    )


def _encode_words(
    model: PieceModel, words: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-word offsets. Out-of-vocabulary characters use byte fallback."""
    joined = arrays.flatten_bytes(words)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
    offsets = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
    char_idx = arrays.lookup_sorted(model.characters, code_points)
    pieces = merge_words(
        model, np.where(char_idx >= 0, model.character_ids[char_idx], -1), offsets
    )

    oov_code_points = code_points[char_idx < 0]
    token_counts = (pieces != TOMBSTONE).astype(np.int64)
    token_counts[char_idx < 0] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], oov_code_points, side="right"
    )
    oov_bytes = oov_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
    ids = np.repeat(pieces, token_counts).astype(np.int32)
    ids[ids < 0] = model.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
    return ids, arrays.lengths_to_offsets(token_counts)[offsets]


def decode_ids(model: PieceModel, id_lists: pa.ListArray) -> pa.StringArray:
    """Decode a batch of id lists. Control ids are dropped and invalid UTF-8 bytes become U+FFFD."""
    ids, offsets = arrays.flatten_lists(id_lists)
    data, starts = arrays.flatten_bytes(pa.array(model.surfaces, pa.binary()).take(ids))
    # A character can't span a control id, so split texts there and decode each segment separately.
    bounds = starts[offsets]
    splits = np.union1d(bounds, starts[:-1][np.diff(starts) == 0])
    text_offsets = np.searchsorted(splits, bounds)
    if model.adds_prefix:
        # Strip the dummy prefix space added by encoding from each text's first non-empty piece.
        text_starts = bounds[:-1][np.diff(bounds) > 0]
        prefix_idx = text_starts[
            model.opens_word[
                ids[np.searchsorted(starts, text_starts, side="right") - 1]
            ]
        ]
        data = np.delete(data, prefix_idx)
        splits = splits - np.searchsorted(prefix_idx, splits)
    segments = _decode_utf8(arrays.to_binary_array(data, splits))
    return pc.binary_join(arrays.to_list_array(segments, text_offsets), "")


def _decode_utf8(segments: pa.BinaryArray) -> pa.StringArray:
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in segments.to_pylist()
        )
        return pa.array(
            [segment.translate(_MALFORMED_BYTES) for segment in escaped], pa.string()
        )
