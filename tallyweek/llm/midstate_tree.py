"""A Merkle tree tile whose parent nodes cache the intermediate SHA-256 state (midstate) before each child.

Digests are lowercase hex, and a parent's digest is the hash of its concatenated child digests. To recompute a parent
with one child replaced, hashing resumes from that child's midstate, so its left siblings are not rehashed.
"""

from collections.abc import Sequence
from hashlib import sha256
from itertools import batched
from typing import NamedTuple


class Slot(NamedTuple):
    """A child's position in its parent: its left and right siblings, and the hash state after the left siblings."""

    before: bytes
    after: bytes
    midstate: object

    @classmethod
    def between(cls, before: bytes, after: bytes) -> "Slot":
        """Rebuild a slot from its sibling digests, since hash states cannot be serialized between tasks."""
        return cls(before, after, sha256(before))

    def parent_with(self, replacement: bytes) -> bytes:
        state = self.midstate.copy()
        state.update(replacement + self.after)
        return state.hexdigest().encode()


class ParentNode:
    """Internal node that hashes its children once and caches the hash state before each one."""

    def __init__(self, children: Sequence[bytes]):
        state, self.slots = sha256(), []
        for index, child in enumerate(children):
            self.slots.append(
                Slot(
                    b"".join(children[:index]),
                    b"".join(children[index + 1 :]),
                    state.copy(),
                )
            )
            state.update(child)
        self.digest = state.hexdigest().encode()


class Tile:
    """Subtree with ``height`` levels above ``nodes``. The last parent in a level may have as few as one child."""

    def __init__(self, nodes: Sequence[bytes], fanout: int, height: int):
        self._fanout, self._levels = fanout, []
        for _ in range(height):
            parents = list(map(ParentNode, batched(nodes, fanout)))
            self._levels.append([slot for parent in parents for slot in parent.slots])
            nodes = [parent.digest for parent in parents]
        (self.digest,) = nodes

    def path(self, index: int) -> list[Slot]:
        """Return the slots from the node at ``index`` up to the tile's root."""
        return [
            slots[index // self._fanout**level]
            for level, slots in enumerate(self._levels)
        ]


def fold_path(digest: bytes, path: Sequence[Slot]) -> bytes:
    """Compute the root by hashing ``digest`` up through the proof ``path``."""
    for slot in path:
        digest = slot.parent_with(digest)
    return digest
