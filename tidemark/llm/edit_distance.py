"""Banded, bit-parallel edit distance using only built-in Spark functions.

Each bit represents one diagonal reachable within the edit budget, so a column of the dynamic programming
(DP) matrix takes a few operations on one integer, or on several for wider bands. See Hyyrö, "A bit-vector
algorithm for computing Levenshtein and Damerau edit distances".
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_repeat,
    bit_get,
    bitwise_not,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)

from tidemark.functions.columns import trunc_div

# The sum of two words and a carry must not overflow a signed long.
_WORD_BITS = 62
_WORD_MASK = 2**_WORD_BITS - 1

_PIECE, _LANDMARK, _SNIPPET = 64, 10, 7

# Arguments: a function from (column, first diagonal, count) to a match bitmask, the number of columns, the
# number of diagonals above the main one, the band width, the last cell's diagonal and the edit limit.
_BandScan = Callable[
    [
        Callable[[Column, Column, Column], Column],
        Column,
        Column,
        Column,
        Column,
        Column,
    ],
    Column,
]


def banded_distance(left: Column, right: Column, band: Column | int) -> Column:
    """Return the edit distance in code points if it is at most `band`, otherwise some value above `band`.

    Common prefixes and suffixes are trimmed cheaply. The rest is first scanned with a single-word band,
    which is exact for distances below 62, so only dissimilar strings need a wider band.
    """
    band = lit(band).cast("int")

    def compute_distance(longer: Column, shorter: Column) -> Column:
        length_diff = length(longer) - length(shorter)
        distance = _let(
            _split_chars(longer, shorter),
            lambda *chars: _adaptive_band_distance(*chars, band),
        )
        return when((length_diff > band) | (shorter == ""), length_diff).otherwise(
            distance
        )

    return _trim_common_affixes(left, right, compute_distance)


def is_within_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the edit distance is at most `max_edits`, trying cheaper bounds before the full scan."""
    # A single edit changes at most two words and at most one snippet.
    missing_words = F.size(array_except(split(left, " "), split(right, " ")))
    snippets = regexp_extract_all(left, lit(f"(?s).{{{_SNIPPET}}}"), 0)
    missing_snippets = F.size(
        F.filter(snippets, lambda snippet: ~right.contains(snippet))
    )
    return (
        when(missing_words > 2 * max_edits, False)
        .when(piecewise_distance(left, right) <= max_edits, True)
        .when(missing_snippets > max_edits, False)
        .otherwise(banded_distance(left, right, max_edits) <= max_edits)
    )


def piecewise_distance(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance that is close to exact when changes are few and small.

    Whenever the suffix of a chunk of `left` occurs nearby in `right`, both strings are split at that anchor.
    The distances of the resulting segments are summed, and equal segments cost a single comparison.
    """

    def make_state(pending: Column, remaining: Column, edits: Column) -> Column:
        return struct(
            pending.alias("pending"), remaining.alias("rest"), edits.alias("edits")
        )

    def narrow_band_distance(longer: Column, shorter: Column) -> Column:
        size = length(longer)
        band = least(length(longer), lit(_WORD_BITS - 1))
        distance = _let(
            _split_chars(longer, shorter),
            lambda *chars: _scan_band(_scan_single_word, *chars, band, size),
        )
        return when(
            (shorter == "") | (size - length(shorter) > band) | (size > 4 * _PIECE),
            size,
        ).otherwise(distance)

    def next_state(acc: Column, chunk: Column) -> Column:
        segment = concat(acc["pending"], chunk)
        remaining = acc["rest"]
        search_offset = greatest(length(segment) - _LANDMARK - _PIECE // 2, lit(0))
        anchor_pos = instr(
            substr(remaining, search_offset + 1, lit(_PIECE + _LANDMARK)),
            F.right(segment, lit(_LANDMARK)),
        )

        def split_at(size: Column) -> Column:
            edits = _trim_common_affixes(
                segment, F.left(remaining, size), narrow_band_distance
            )
            edits = acc["edits"] + when(
                segment == F.left(remaining, size), 0
            ).otherwise(edits)
            unsplit = make_state(segment, remaining, acc["edits"])
            return when(size.isNull(), unsplit).otherwise(
                make_state(lit(""), substr(remaining, size + 1), edits)
            )

        return _let(
            [
                when(chunk == "", length(remaining)).when(
                    anchor_pos > 0, search_offset + anchor_pos - 1 + _LANDMARK
                )
            ],
            split_at,
        )

    # The last regex match is empty and marks the end of both strings.
    chunks = regexp_extract_all(left, lit(f"(?s).{{0,{_PIECE}}}"), 0)
    return aggregate(chunks, make_state(lit(""), right, lit(0)), next_state)["edits"]


def _split_chars(*texts: Column) -> list[Column]:
    return [split(text, "") for text in texts]


def _let(values: list[Column], body: Callable[..., Column]) -> Column:
    """Return `body(*values)`, evaluating each value once. Spark does no subexpression elimination in lambdas."""
    if not values:
        return body()
    return transform(
        array(values[0]),
        lambda first: _let(values[1:], lambda *rest: body(first, *rest)),
    )[0]


def _trim_common_affixes(
    left: Column, right: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Strip the common prefix and suffix from both strings, then return `body(longer, shorter)`."""

    def affix_length(limit: Column, is_common: Callable[[Column], Column]) -> Column:
        def try_bit(acc: Column, bit: Column) -> Column:
            candidate = acc + call_function("shiftleft", lit(1), bit)
            return when(
                (candidate <= limit) & is_common(candidate), candidate
            ).otherwise(acc)

        return aggregate(sequence(length(F.bin(limit)) - 1, lit(0)), lit(0), try_bit)

    def trim(longer: Column, shorter: Column) -> Column:
        def trim_from(prefix_len: Column) -> Column:
            suffix_len = affix_length(
                length(shorter) - prefix_len,
                lambda n: longer.endswith(F.right(shorter, n)),
            )
            return _let(
                [suffix_len],
                lambda suffix_len: _let(strip_affixes(prefix_len, suffix_len), body),
            )

        def strip_affixes(prefix_len: Column, suffix_len: Column) -> list[Column]:
            return [
                substr(s, prefix_len + 1, length(s) - prefix_len - suffix_len)
                for s in (longer, shorter)
            ]

        return _let(
            [
                affix_length(
                    length(shorter), lambda n: longer.startswith(F.left(shorter, n))
                )
            ],
            trim_from,
        )

    swap = length(left) < length(right)
    return _let(
        [when(swap, right).otherwise(left), when(swap, left).otherwise(right)], trim
    )


def _adaptive_band_distance(rows: Column, columns: Column, band: Column) -> Column:
    """Scan a narrow band first. Its result is an upper bound that caps the wider band, if one is needed."""
    narrow_band = least(band, lit(_WORD_BITS - 1))
    length_diff = F.size(rows) - F.size(columns)
    bound = when(
        length_diff <= narrow_band,
        _scan_band(_scan_single_word, rows, columns, narrow_band, band),
    ).otherwise(band + 1)

    def widen_if_needed(distance: Column) -> Column:
        wide_distance = _scan_band(
            _scan_multi_word, rows, columns, least(distance, band), band
        )
        return when(
            (distance <= narrow_band) | (band == narrow_band), distance
        ).otherwise(wide_distance)

    return _let([bound], widen_if_needed)


def _scan_band(
    scan: _BandScan, rows: Column, columns: Column, band: Column, limit: Column
) -> Column:
    """Scan the diagonals reachable within `band` edits, stopping once the distance exceeds `limit`."""

    def scan_diagonals(length_diff: Column, above: Column) -> Column:
        width = 2 * above + length_diff + 1
        padding = lit("")
        # Reverse the array so that folding a slice puts its first diagonal in the lowest bit.
        padded = reverse(
            concat(array_repeat(padding, above), rows, array_repeat(padding, above))
        )

        def run_scan(reversed_rows: Column, width: Column) -> Column:
            def get_match_mask(
                column: Column, first_diagonal: Column, count: Column
            ) -> Column:
                window = F.slice(
                    reversed_rows,
                    F.size(reversed_rows) - column - first_diagonal - count + 1,
                    count,
                )
                return _let(
                    [get(columns, column)], lambda char: _match_bitmask(window, char)
                )

            return scan(
                get_match_mask,
                F.size(columns),
                above,
                width,
                above + length_diff,
                limit,
            )

        return _let([padded, width], run_scan)

    length_diff = F.size(rows) - F.size(columns)
    return _let([length_diff, shiftright(band - length_diff, 1)], scan_diagonals)


def _match_bitmask(window: Column, char: Column) -> Column:
    return aggregate(
        window, _long_lit(0), lambda acc, x: acc + acc + (x == char).cast("long")
    )


def _scan_single_word(
    matches, columns: Column, above: Column, width: Column, last: Column, limit: Column
) -> Column:
    def step(
        word: Column, column: Column, callback: Callable[[Column, Column], Column]
    ) -> Column:
        def advance(zero_deltas: Column) -> Column:
            return callback(
                _next_word(word, zero_deltas, _long_lit(0)), bit_get(zero_deltas, last)
            )

        return _let(
            [
                _let(
                    [matches(column, lit(0), width)],
                    lambda mask: _zero_diagonal_deltas(word, mask, _long_lit(0)),
                )
            ],
            advance,
        )

    return _fold_columns(_initial_word(above), step, columns, last - above, limit)


def _scan_multi_word(
    matches, columns: Column, above: Column, width: Column, last: Column, limit: Column
) -> Column:
    word_indices = sequence(lit(0), trunc_div(width - 1, _WORD_BITS).cast("int"))

    def step(
        words: Column, column: Column, callback: Callable[[Column, Column], Column]
    ) -> Column:
        def add_word(acc: Column, index: Column) -> Column:
            def append_deltas(word: Column, match_mask: Column) -> Column:
                carry = shiftright(
                    _add_with_carry(word, match_mask, acc["carry"]), _WORD_BITS
                )
                delta_words = array_append(
                    acc["sames"], _zero_diagonal_deltas(word, match_mask, acc["carry"])
                )
                return struct(delta_words.alias("sames"), carry.alias("carry"))

            first_diagonal = index * _WORD_BITS
            match_mask = matches(
                column, first_diagonal, least(width - first_diagonal, lit(_WORD_BITS))
            )
            return _let([words[index], match_mask], append_deltas)

        def advance(delta_words: Column) -> Column:
            def next_word(zero_deltas: Column, index: Column) -> Column:
                return _next_word(
                    words[index],
                    zero_deltas,
                    coalesce(get(delta_words, index + 1), _long_lit(0)),
                )

            unchanged = bit_get(
                delta_words[trunc_div(last, _WORD_BITS)], last % _WORD_BITS
            )
            return callback(transform(delta_words, next_word), unchanged)

        initial = struct(
            array().cast("array<long>").alias("sames"), _long_lit(0).alias("carry")
        )
        return _let([aggregate(word_indices, initial, add_word)["sames"]], advance)

    initial_words = transform(
        word_indices, lambda index: _initial_word(above - index * _WORD_BITS)
    )
    return _fold_columns(initial_words, step, columns, last - above, limit)


def _fold_columns(
    initial_bits: Column,
    step: Callable,
    columns: Column,
    length_diff: Column,
    limit: Column,
) -> Column:
    """Accumulate the distance along the last cell's diagonal, which grows by 0 or 1 in each DP column."""

    def make_state(bits: Column, edits: Column) -> Column:
        return struct(bits.alias("bits"), edits.alias("edits"))

    def next_state(acc: Column, column: Column) -> Column:
        updated = step(
            acc["bits"],
            column,
            lambda bits, unchanged: make_state(bits, acc["edits"] + 1 - unchanged),
        )
        return when(acc["edits"] > limit, acc).otherwise(updated)

    return aggregate(
        sequence(lit(0), columns - 1), make_state(initial_bits, length_diff), next_state
    )["edits"]


def _initial_word(num_padding: Column) -> Column:
    """Return the first column's vertical deltas (`up`, `down`): +1, but 0 for the top `num_padding` cells."""
    shift = greatest(least(num_padding, lit(_WORD_BITS)), lit(0))
    up = call_function("shiftleft", _long_lit(_WORD_MASK), shift).bitwiseAND(_WORD_MASK)
    return struct(up.alias("up"), _long_lit(0).alias("down"))


def _add_with_carry(word: Column, match_mask: Column, carry: Column) -> Column:
    return match_mask.bitwiseAND(word["up"]) + word["up"] + carry


def _zero_diagonal_deltas(word: Column, match_mask: Column, carry: Column) -> Column:
    """Return a bitmask of the diagonals whose value is unchanged in the next column."""
    propagated = _add_with_carry(word, match_mask, carry).bitwiseXOR(word["up"])
    return (
        propagated.bitwiseOR(match_mask).bitwiseOR(word["down"]).bitwiseAND(_WORD_MASK)
    )


def _next_word(word: Column, zero_deltas: Column, higher_zero_deltas: Column) -> Column:
    """Return one word of vertical deltas for the next column, where the band shifts down by one row."""
    horizontal_up = word["down"].bitwiseOR(
        bitwise_not(zero_deltas.bitwiseOR(word["up"]))
    )
    shifted = shiftright(zero_deltas, 1).bitwiseOR(
        shiftleft(higher_zero_deltas.bitwiseAND(1), _WORD_BITS - 1)
    )
    up = zero_deltas.bitwiseAND(word["up"]).bitwiseOR(
        bitwise_not(shifted.bitwiseOR(horizontal_up))
    )
    return struct(
        up.bitwiseAND(_WORD_MASK).alias("up"),
        shifted.bitwiseAND(horizontal_up).alias("down"),
    )


def _long_lit(value: int) -> Column:
    return lit(value).cast("long")
