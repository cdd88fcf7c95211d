"""Token-combination prefix filtering (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016) for a single token set.

Tokens are sorted by ascending document frequency. Sets with enough overlap must share tokens early in that order. A
rare token is a signature by itself. Frequent tokens would match too many documents, so they are partitioned into
groups, and only combinations of two or three tokens from the same group are used as signatures.

A candidate that shares no k-combination from a group contains at most k - 1 of that group's tokens. The prefix is
extended until these guaranteed mismatches exceed what the threshold allows, so similar sets always share a signature.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

# Bounds on a set's average number of tokens per group.
_MIN_PER_GROUP = 8
_MAX_PER_GROUP = 40

_SIGNATURE_MASK = (1 << 63) - 1


def generate_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    class_bounds: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield (signature, max_overlap) pairs. max_overlap bounds the overlap with sets first matched on that signature.

    A token whose document frequency exceeds i of the ``class_bounds`` is used in combinations of size i + 1.

    The number of groups must grow with set size, or long documents would produce quadratically many combinations.
    Two sets are therefore matched at the smaller set's level (the bit length of its size), and each set generates
    signatures for every level at which a smaller matching set could exist.
    """
    size = len(tokens)
    min_overlap = math.ceil(threshold * size)
    order = np.lexsort((tokens, frequencies))
    order = order[frequencies[order] > 1]
    shared_tokens = list(
        zip(
            tokens[order].tolist(),
            (np.searchsorted(class_bounds, frequencies[order]) + 1).tolist(),
        )
    )
    for level in range(min_overlap.bit_length(), size.bit_length() + 1):
        group_count = _group_count(1 << (level - 1), threshold, len(class_bounds))
        groups = defaultdict(list)
        max_overlap = len(shared_tokens)
        for token, arity in shared_tokens:
            if max_overlap < min_overlap:
                break
            arity, group = (
                (arity, groups[arity, token % group_count])
                if group_count and arity > 1
                else (1, [])
            )
            for other_tokens in itertools.combinations(group, arity - 1):
                yield (token + sum(other_tokens)) & _SIGNATURE_MASK, max_overlap
            max_overlap -= len(group) >= arity - 1
            group.append(token)


def _group_count(min_size: int, threshold: Fraction, frequent_class_count: int) -> int:
    """Return the number of groups per frequency class, capped so that the prefix always fits within the set.

    A result of 0 means single-token signatures only. This applies to very small sets, and to thresholds so low that
    groups would be too large.
    """
    extra_tokens_per_group = max(sum(range(frequent_class_count + 1)), 1)
    count = min(
        min_size // _MIN_PER_GROUP,
        (math.ceil(threshold * min_size) - 1) // extra_tokens_per_group,
    )
    return count if 2 * min_size / threshold <= count * _MAX_PER_GROUP else 0
