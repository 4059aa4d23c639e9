"""Lookup tables for a SentencePiece BPE model, stored as flat arrays."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# The marker SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"

PAIR_SHIFT = 32


class PieceModel(NamedTuple):
    """BPE lookup tables with sorted keys. Id pairs are packed as ``left << PAIR_SHIFT | right``."""

    # Code points and ids of single-character pieces. The space marker is stored as a plain space.
    characters: np.ndarray
    character_ids: np.ndarray
    # Mergeable pairs and their ``rank << PAIR_SHIFT | merged id`` values. Lower ranks merge first.
    pairs: np.ndarray
    merges: np.ndarray
    # Pairs of single characters that are adjacent in at least one piece.
    neighbours: np.ndarray
    byte_ids: np.ndarray
    # Indexed by id: the decoded bytes, and whether the piece starts with the space marker.
    surfaces: list[bytes]
    opens_word: np.ndarray
    adds_prefix: bool


def load_piece_model(model_path: str) -> PieceModel:
    """Load a model file on the driver. The sentencepiece library only supplies the vocabulary.

    The model must use BPE with byte fallback, apply no normalisation and split on spaces, as the
    tokenizers of most open language models do. Other models raise ``ValueError`` to avoid producing
    incorrect encodings.
    """
    processor = SentencePieceProcessor(model_file=model_path)
    ids = range(processor.get_piece_size())
    is_byte = np.array([processor.is_byte(i) for i in ids])
    is_reserved = is_byte | [
        processor.is_control(i) or processor.is_unknown(i) for i in ids
    ]
    vocab = {
        processor.id_to_piece(i).replace(SPACE_MARK, " "): i
        for i in ids
        if not is_reserved[i]
    }
    scores = np.array([processor.get_score(i) for i in ids])

    probe = "a  \ufb01\u00a0\t "
    normalised = processor.normalize(probe).replace(SPACE_MARK, " ")
    requirements = {
        "ranked merges only": all(
            scores[i].is_integer() and not processor.is_unused(i)
            for i in vocab.values()
        ),
        "no user-defined symbols": np.count_nonzero(scores[~is_reserved] == 0) <= 1,
        "byte fallback": is_byte.sum() == 256,
        "no normalisation": normalised in (probe, " " + probe),
        "pieces within words": all(" " not in piece.lstrip(" ") for piece in vocab),
        "a piece per character": set("".join(vocab)) <= vocab.keys(),
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise ValueError(f"{model_path} is not supported; it needs {', '.join(unmet)}.")

    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    merges = {
        vocab[piece[:split]] << PAIR_SHIFT
        | vocab[piece[split:]]: ranks[i] << PAIR_SHIFT
        | i
        for piece, i in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    }
    characters = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
    adjacent_pairs = {
        vocab[a] << PAIR_SHIFT | vocab[b] for p in vocab for a, b in pairwise(p)
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    surfaces = {i: piece.encode() for piece, i in vocab.items()}
    is_word_start = np.array([surfaces.get(i, b"").startswith(b" ") for i in ids])
    surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
    return PieceModel(
        *_to_sorted_arrays(characters),
        *_to_sorted_arrays(merges),
        neighbours=np.array(sorted(adjacent_pairs), np.int64),
        byte_ids=np.array(byte_ids),
        surfaces=[surfaces.get(i) or processor.decode([i]).encode() for i in ids],
        opens_word=is_word_start,
        adds_prefix=normalised != probe,
    )


def _to_sorted_arrays(mapping: dict[int, int]) -> np.ndarray:
    return np.array(sorted(mapping.items()), np.int64).reshape(-1, 2).T.copy()
