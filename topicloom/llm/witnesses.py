"""An append-only Merkle tree that incrementally builds each leaf's witness (inclusion proof)."""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple


class WitnessStep(NamedTuple):
    """One level of a witness: the concatenated digests of a node's left and right siblings."""

    left: str
    right: str


class _Subtree(NamedTuple):
    """A complete subtree that has no parent yet, and the partial witnesses of its leaves."""

    digest: str
    witnesses: list[list[int]]


class Frontier:
    """The unmerged subtrees along a Merkle tree's right edge, fewer than ``arity`` per level.

    A witness is stored as a list of indices into ``steps``, since the leaves under a node share all
    steps above it. Digests are hex strings, and a parent's digest is the SHA-256 of its children's
    concatenated hex digests.
    """

    def __init__(self, arity: int):
        self.steps: list[WitnessStep] = []
        self._arity = arity
        self._levels: list[list[_Subtree]] = []

    def append(self, digest: str, witness: list[int] | None = None) -> None:
        """Append a leaf. Its ``witness``, if given, is extended in place as ancestors are built."""
        self._attach(0, _Subtree(digest, [] if witness is None else [witness]))

    def close(self, min_height: int = 0) -> str:
        """Merge the remaining partial sibling groups and return the root digest.

        If this tree is the last block of a larger tree, it must match the height of the other
        blocks, so its root is rehashed as a single child until it reaches ``min_height``.
        """
        level = 0
        while (
            level < max(min_height, len(self._levels) - 1)
            or len(self._levels[level]) > 1
        ):
            if self._levels[level]:
                self._complete(level)
            level += 1
        return self._levels[level][0].digest

    def _attach(self, level: int, subtree: _Subtree) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(subtree)
        if len(self._levels[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self._levels[level] = self._levels[level], []
        child_digests = "".join(subtree.digest for subtree in siblings)
        start = 0
        witnesses = []
        for subtree in siblings:
            stop = start + len(subtree.digest)
            if subtree.witnesses:
                for witness in subtree.witnesses:
                    witness.append(len(self.steps))
                self.steps.append(
                    WitnessStep(child_digests[:start], child_digests[stop:])
                )
                witnesses += subtree.witnesses
            start = stop
        self._attach(
            level + 1, _Subtree(sha256(child_digests.encode()).hexdigest(), witnesses)
        )
