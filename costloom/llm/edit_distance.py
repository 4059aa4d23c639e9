"""Bounded edit distance over Unicode code points, implemented as a column expression."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    call_function,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

# The band of 2 * max_edits + 1 diagonals plus a carry bit must fit in a signed 64-bit integer.
MAX_SUPPORTED_EDITS = 30

_SKETCH_BITS = 30
_SKETCH_FIELDS = ("x", "y", "z")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def _bitwise_or_all(*bits: Column) -> Column:
    return reduce(Column.bitwiseOR, bits)


def _split_characters(text: Column) -> Column:
    return when(text == "", array()).otherwise(split(text, ""))


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, or null if it exceeds ``max_edits`` or either input is null.

    Uses the banded variant of Myers' bit-vector algorithm (Hyyrö, 2003). The band fits in one
    integer, so the number of operations per character is independent of the string length. The
    common prefix and suffix are stripped first.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(
            f"The number of edits must be from 0 to {MAX_SUPPORTED_EDITS}."
        )
    pair = struct(left.alias("rows"), right.alias("columns"))
    # Reversing both strings preserves their distance, so the second pass strips the common suffix.
    trimmed = _let(_let(pair, _strip_prefix_and_reverse), _strip_prefix_and_reverse)
    char_arrays = _let(
        trimmed,
        lambda texts: struct(
            *[_split_characters(texts[n]).alias(n) for n in ("rows", "columns")]
        ),
    )
    distance = _let(
        char_arrays,
        lambda chars: _sweep_band(chars["rows"], chars["columns"], max_edits),
    )
    return when(F.abs(length(left) - length(right)) <= max_edits, distance)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, and reverse both strings."""
    rows, columns = pair["rows"], pair["columns"]

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        step = F.pow(2, exponent).cast("int")
        chunk = substring(rows, prefix_length + 1, step)
        is_match = (chunk == substring(columns, prefix_length + 1, step)) & (
            chunk != ""
        )
        return when(is_match, prefix_length + step).otherwise(prefix_length)

    exponents = sequence(floor(log2(octet_length(rows) + 1)), lit(0), lit(-1))
    return aggregate(
        exponents,
        lit(0),
        extend_prefix,
        lambda prefix_length: struct(
            reverse(substr(rows, prefix_length + 1)).alias("rows"),
            reverse(substr(columns, prefix_length + 1)).alias("columns"),
        ),
    )


def _sweep_band(rows: Column, columns: Column, max_edits: int) -> Column:
    """Compute the distance by sliding the band across the dynamic programming matrix.

    In column ``j``, bit ``k`` represents row ``j - max_edits + k``. The state fields ``rises`` and
    ``falls`` are the vertical delta vectors VP and VN: cells that are one more and one less than
    the cell above. HP and HN are their horizontal counterparts. The distance is tracked along the
    diagonal ending in the last cell. It never decreases along that diagonal, so updates are skipped
    once it exceeds ``max_edits``.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    padding_mask = 2**max_edits - 1
    length_diff = size(rows) - size(columns)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        fields = {"rises": vp, "falls": vn, "distance": distance}
        return struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    def bitwise_nor(*bits: Column) -> Column:
        return _bitwise_or_all(*bits).bitwiseXOR(band_mask)

    def advance_column(state: Column, column_index: Column) -> Column:
        vp, vn = state["rises"], state["falls"]
        match_bits = [
            when(
                get(rows, column_index + (k - max_edits)) == columns[column_index],
                1 << k,
            ).otherwise(0)
            for k in range(2 * max_edits + 1)
        ]

        def compute_d0(match_mask: Column) -> Column:
            """Compute the zero diagonal delta vector D0: cells equal to their upper-left neighbour."""
            carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return _bitwise_or_all(carry_bits, match_mask, vn).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            hn = d0.bitwiseAND(vp)
            d0_shifted = shiftright(d0, 1)
            return make_state(
                hn.bitwiseOR(bitwise_nor(d0_shifted, hp)),
                d0_shifted.bitwiseAND(hp),
                state["distance"] + 1 - bit_get(d0, length_diff + max_edits),
            )

        next_state = _let(
            _let(_bitwise_or_all(*match_bits).cast("long"), compute_d0),
            compute_next_state,
        )
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    return aggregate(
        transform(columns, lambda _, index: index),
        make_state(
            lit(band_mask - padding_mask), lit(padding_mask), F.abs(length_diff)
        ),
        advance_column,
        lambda state: when(
            state["distance"] <= max_edits, state["distance"].cast("int")
        ),
    )


def character_sketch(text: Column) -> Column:
    """Sketch a string as three sums. Each character adds a hash-derived power of two to each sum."""

    def add_character(acc: Column, char_hash: Column) -> Column:
        shifts = [
            pmod(shiftright(char_hash, 10 * n), _SKETCH_BITS)
            for n in range(len(_SKETCH_FIELDS))
        ]
        powers = [call_function("shiftleft", lit(1), shift) for shift in shifts]
        return struct(
            *[(acc[name] + x).alias(name) for name, x in zip(_SKETCH_FIELDS, powers)]
        )

    zeros = struct(*[lit(0).cast("long").alias(name) for name in _SKETCH_FIELDS])
    return aggregate(
        transform(_split_characters(text), lambda c: F.hash(c)), zeros, add_character
    )


def character_difference_lower_bound(
    left_sketch: Column, right_sketch: Column
) -> Column:
    """Return a lower bound on the insertions and deletions needed to turn one string into the other.

    Each insertion or deletion changes a sketch sum by a power of two, and expressing a difference
    ``d`` takes at least ``bit_count(d XOR 3d)`` signed powers of two.
    """
    differences = [
        F.abs(left_sketch[name] - right_sketch[name]) for name in _SKETCH_FIELDS
    ]
    return greatest(*[bit_count(d.bitwiseXOR(3 * d)) for d in differences])
