"""Deterministic pseudorandom numbers derived from a row's key.

``rand(seed)`` depends on partitioning, so a task retry or a larger table could change a row's value.
Hashing the key keeps it stable.
"""

from collections.abc import Sequence

from gaugewatch.functions.sql import ident, text


def uniform(key_columns: Sequence[str], seed: int, salt: str) -> str:
    """Return a uniform sample from [0, 1). Different salts give independent samples."""
    digest = (
        f"xxhash64({int(seed)}L, {text(salt)}, {', '.join(map(ident, key_columns))})"
    )
    return f"(shiftrightunsigned({digest}, 11) / {2**53}D)"
