"""Byte-pair encoding (BPE) merges using a bucket queue indexed by a hierarchical bitmap."""

from __future__ import annotations

from array import array
from collections.abc import Mapping

import numpy as np

_NO_RANK = (1 << 30) - 1
_POSITIONS_AT_A_TIME = 1 << 20


class RankQueue:
    """Priority queue with one bucket of positions per rank, indexed by a tree of 64-bit words.

    Each leaf bit marks an active bucket, and each higher bit marks a nonzero word one level down.
    Finding the lowest rank takes one find-first-set per level: three for 262,144 ranks.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, array] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = (n_ranks + 63) >> 6
            self._levels.append([0] * n_ranks)

    def open(self, rank: int, positions: array) -> None:
        """Create the bucket for ``rank``, which must not already have one."""
        self.buckets[rank] = positions
        for words in self._levels:
            words[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def close(self, rank: int) -> None:
        del self.buckets[rank]
        for words in self._levels:
            words[rank >> 6] &= ~(1 << (rank & 63))
            rank >>= 6
            if words[rank]:
                break

    def lowest(self) -> int:
        """Return the lowest rank that has a bucket. The queue must not be empty."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        return rank


class BpeMerger:
    """Merges adjacent tokens in ascending rank order, breaking ties from left to right."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._n_ranks = max(ranks.values()) + 1
        self._of_byte = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._of_two_bytes = np.full((256, 256), _NO_RANK, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._of_two_bytes[token[0], token[1]] = rank

    def merge(self, data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and start offsets for ``data``, split into pre-tokens at ``bounds``.

        Tokens form a linked list indexed by start offset. The queue uses lazy deletion: pairs
        invalidated by a merge are skipped when popped. Apart from sorting each bucket, this keeps
        the running time linear even for very long pre-tokens.
        All integers are stored in 32 bits, using about 30 bytes of memory per byte of ``data``.
        """
        values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[bounds] = True
        pair_ranks = self._of_two_bytes[values, np.roll(values, -1)]
        pair_ranks[is_boundary[1:]] = _NO_RANK
        queue = self._queue_of(pair_ranks)
        ids = self._of_byte[values]
        buckets = queue.buckets
        get_rank = self._ranks.get
        interrupted_ranks = set()
        boundary_at = is_boundary.data
        pair_rank_at = pair_ranks.data
        token_at = ids.data
        prev_pos = np.arange(-1, len(data), dtype=np.int32).data
        next_pos = np.arange(1, len(data) + 1, dtype=np.int32).data

        while buckets:
            rank = queue.lowest()
            positions = buckets[rank]
            if len(positions) > 1 and rank not in interrupted_ranks:
                np.frombuffer(positions, np.int32)[::-1].sort()
            while positions:
                pos = positions.pop()
                if pair_rank_at[pos] != rank:
                    continue
                removed_pos = next_pos[pos]
                end = next_pos[pos] = next_pos[removed_pos]
                prev_pos[end], token_at[pos] = pos, rank
                left_rank = right_rank = pair_rank_at[removed_pos] = token_at[
                    removed_pos
                ] = _NO_RANK
                if not boundary_at[end]:
                    right_rank = get_rank(data[pos : next_pos[end]], _NO_RANK)
                    if right_rank in buckets:
                        buckets[right_rank].append(pos)
                    elif right_rank != _NO_RANK:
                        queue.open(right_rank, array("i", [pos]))
                pair_rank_at[pos] = right_rank
                if not boundary_at[pos]:
                    left_pos = prev_pos[pos]
                    left_rank = pair_rank_at[left_pos] = get_rank(
                        data[left_pos:end], _NO_RANK
                    )
                    if left_rank in buckets:
                        buckets[left_rank].append(left_pos)
                    elif left_rank != _NO_RANK:
                        queue.open(left_rank, array("i", [left_pos]))
                if left_rank < rank or right_rank < rank:
                    # Only longer tokens are formed before this bucket resumes, so it stays sorted.
                    interrupted_ranks.add(rank)
                    break
            if not positions:
                interrupted_ranks.discard(rank)
                queue.close(rank)

        del prev_pos, next_pos
        starts = np.flatnonzero(ids != _NO_RANK)
        return ids[starts], starts

    def _queue_of(self, pair_ranks: np.ndarray) -> RankQueue:
        queue = RankQueue(self._n_ranks)
        for start in range(0, len(pair_ranks), _POSITIONS_AT_A_TIME):
            chunk = pair_ranks[start : start + _POSITIONS_AT_A_TIME].astype(np.int64)
            keys = np.sort(
                (chunk << 32 | np.arange(start, start + len(chunk)))[chunk != _NO_RANK]
            )
            offsets = np.flatnonzero(np.diff(keys >> 32, prepend=-1)).tolist()
            ranks = (keys[offsets] >> 32).tolist()
            positions = array("i", keys.astype("i").tobytes())
            for rank, first, stop in zip(
                ranks, offsets, [*offsets[1:], len(positions)]
            ):
                if rank in queue.buckets:
                    queue.buckets[rank].extend(positions[first:stop])
                else:
                    queue.open(rank, positions[first:stop])
        return queue
