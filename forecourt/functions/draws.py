"""Deterministic pseudo-random values derived by hashing a row's key.

The values are stable across repartitioning and task retries, which `rand()` and `randomSplit` do
not guarantee.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

HASH_RANGE = 2**32


def digest(salt: str, keys: Sequence[str]) -> Column:
    """Return the hex MD5 digest of `salt:key1:key2...`."""
    return md5(concat_ws(":", lit(salt), *(col(key).cast("string") for key in keys)))


def content_digest(*values: Column) -> Column:
    """Return a null-safe hex MD5 digest of `values`, with null distinct from any other value."""
    strings = (value.cast("string") for value in values)
    parts = (
        coalesce(concat(length(text), lit(" "), text), lit("-")) for text in strings
    )
    return md5(concat(*parts))


def draw(salt: str, keys: Sequence[str]) -> Column:
    """Hash the keys to an integer in [0, `HASH_RANGE`) that sorts like `digest`, except for ties."""
    return conv(substring(digest(salt, keys), 1, 8), 16, 10).cast("bigint")


def assign_fold(keys: Sequence[str], num_folds: int) -> Column:
    """Return the row's zero-based cross-validation fold."""
    return (draw("fold", keys) % num_folds).cast("int")


def hash_to_uniform(*values: Column) -> Column:
    """Hash `values` to a uniformly distributed number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)
