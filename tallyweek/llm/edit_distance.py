"""Exact edit distance threshold check, optimized for long, similar strings.

Spark's ``levenshtein`` takes quadratic time even with a threshold. Common prefixes and suffixes do not affect the
distance, so they are stripped. Splitting both strings into the same number of chunks and summing the per-chunk
distances gives an upper bound. Two such cheap bounds are tried before computing the exact distance.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweek.llm.text import bind

_CHUNK_LENGTH = 64
_ANCHOR_LENGTH = 12

# Up to this length in bytes, computing the exact distance is cheaper than trying the chunked bound first.
_SHORT_TEXT_LENGTH = 512

# Upper bounds treat longer differing chunks as fully replaced, so that no long substring is aligned twice.
_MAX_CHUNK_LENGTH = 1024


def within_edit_distance(left: Column, right: Column, limit: Column) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``limit``."""

    def is_within_limit(state: Column) -> Column:
        distance_fns = (
            _word_aligned_upper_bound,
            _anchor_aligned_upper_bound,
            _capped_distance,
        )
        max_edits = state.edits
        passes_word_bound, passes_anchor_bound, passes_exact_check = (
            fn(state.left, state.right, max_edits) <= max_edits for fn in distance_fns
        )
        passes_anchor_bound = (
            F.octet_length(state.left) > _SHORT_TEXT_LENGTH
        ) & passes_anchor_bound
        return (F.abs(F.length(state.left) - F.length(state.right)) <= max_edits) & (
            passes_word_bound | passes_anchor_bound | passes_exact_check
        )

    initial_state = _alignment_state(left, right, F.lit(0), limit)
    return bind(
        _strip_common_affix(
            _strip_common_affix(initial_state, F.left, F.right), F.right, F.left
        ),
        is_within_limit,
    )


def _strip_common_affix(
    state: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip the common prefix or suffix selected by ``take_affix``, finding its length by binary search."""

    def strip_affix(state: Column) -> Column:
        def extend_match(length: Column, bit: Column) -> Column:
            candidate_length = length + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                take_affix(state.left, candidate_length)
                == take_affix(state.right, candidate_length),
                candidate_length,
            ).otherwise(length)

        def build_stripped_state(length: Column) -> Column:
            left, right = (
                take_remainder(text, F.length(text) - length)
                for text in (state.left, state.right)
            )
            return _alignment_state(left, right, state.taken, state.edits)

        bit_positions = F.sequence(
            F.log2(F.octet_length(state.left) + 1).cast("int"), F.lit(0)
        )
        return F.aggregate(bit_positions, F.lit(0), extend_match, build_stripped_state)

    return bind(state, strip_affix)


def _capped_distance(left: Column, right: Column, limit: Column) -> Column:
    """Return the edit distance capped at ``limit`` + 1. Spark itself returns -1 when the limit is exceeded."""
    distance = F.call_function("levenshtein", left, right, limit)
    return F.when(left == right, 0).otherwise(F.pmod(distance, limit + 2))


def _distance_upper_bound(left: Column, right: Column, limit: Column) -> Column:
    max_length = F.greatest(F.octet_length(left), F.octet_length(right))
    return F.when(
        (max_length > _MAX_CHUNK_LENGTH) & (left != right), max_length
    ).otherwise(_capped_distance(left, right, limit))


def _word_aligned_upper_bound(left: Column, right: Column, limit: Column) -> Column:
    """Compute an upper bound by pairing words by position.

    The bound is tight when edits stay within words. An unmatched word costs its length plus one for the space.
    """

    def compute_word_distance(left_word: Column, right_word: Column) -> Column:
        return F.coalesce(
            _distance_upper_bound(left_word, right_word, limit),
            F.length(F.coalesce(left_word, right_word)) + 1,
        )

    distances = F.zip_with(
        F.split(left, " "), F.split(right, " "), compute_word_distance
    )
    return F.aggregate(distances, F.lit(0), lambda acc, distance: acc + distance)


def _anchor_aligned_upper_bound(left: Column, right: Column, limit: Column) -> Column:
    """Compute an upper bound by aligning chunks on anchors, which stays tight under insertions and deletions.

    The anchor is the prefix of the next chunk of ``left``, and ``right`` is split where it occurs. If the anchor
    was edited and cannot be found, the current chunk is extended instead.
    """

    def advance(state: Column, _: Column) -> Column:
        anchor = F.substring(state.left, state.taken + 1, _ANCHOR_LENGTH)
        is_aligned = F.substring(state.right, state.taken + 1, _ANCHOR_LENGTH) == anchor
        anchor_offset = F.when(is_aligned, state.taken).otherwise(
            F.instr(state.right, anchor) - 1
        )

        def split_at(offset: Column) -> Column:
            left_chunk = F.substring(state.left, 1, state.taken)
            right_chunk = F.substring(state.right, 1, offset)
            edits = state.edits + _distance_upper_bound(left_chunk, right_chunk, limit)
            next_state = _alignment_state(
                F.substr(state.left, state.taken + 1),
                F.substr(state.right, offset + 1),
                F.lit(_CHUNK_LENGTH),
                edits,
            )
            return F.when(offset >= 0, next_state).otherwise(
                _alignment_state(
                    state.left, state.right, state.taken + _CHUNK_LENGTH, state.edits
                )
            )

        return bind(anchor_offset, split_at)

    steps = F.array_repeat(
        F.lit(0), F.floor((F.length(left) - _ANCHOR_LENGTH) / _CHUNK_LENGTH).cast("int")
    )
    initial_state = _alignment_state(left, right, F.lit(_CHUNK_LENGTH), F.lit(0))
    return F.aggregate(
        steps,
        initial_state,
        advance,
        lambda state: state.edits
        + _distance_upper_bound(state.left, state.right, limit),
    )


def _alignment_state(
    left: Column, right: Column, chunk_length: Column, edits: Column
) -> Column:
    return F.struct(
        left.alias("left"),
        right.alias("right"),
        chunk_length.alias("taken"),
        edits.alias("edits"),
    )
