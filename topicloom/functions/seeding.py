"""Pseudorandom values seeded by row ID rather than partition, so retries are deterministic."""

from __future__ import annotations

_RESOLUTION = 1 << 40


def uniform_sql(*keys: str | int) -> str:
    """Return SQL that hashes columns and integers to a uniform value strictly between 0 and 1."""
    hash_expr = f"xxhash64({', '.join(map(str, keys))})"
    return f"((pmod({hash_expr}, {_RESOLUTION}) + 0.5D) / {_RESOLUTION})"
