"""Null-safe change detection across multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, count, isnull, lit, struct, xxhash64


def differs_from(struct_column: str, columns: Sequence[str]) -> Column:
    """Return whether `struct_column` is null or differs from the row in any of `columns`."""
    other_values = struct(*(f"{struct_column}.{column}" for column in columns))
    return isnull(struct_column) | (struct(*columns) != other_values)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a deterministic 64-bit hash of the values in `columns`.

    `xxhash64` skips nulls, so (null, 5) would collide with (5, null) unless the null mask is hashed
    too. The hash depends on column types, so apply it to rows that match their declared schema.
    """
    return xxhash64(*(isnull(column) for column in columns), *columns)


def rows_signature(columns: Sequence[str]) -> Column:
    """Aggregate a group into a row count and an order-independent 128-bit checksum.

    Duplicate rows each contribute, and null is treated as a value, as in `fingerprint`.
    """
    values = [*(isnull(column) for column in columns), *columns]
    hashes = (xxhash64(lit(salt), *values).cast("decimal(20, 0)") for salt in range(2))
    return array(count("*"), *map(F.sum, hashes))


def set_signature(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit checksum.

    Unlike `collect_set`, its state stays small in every task. The columns must not be null.
    """
    return array(*(bit_xor(xxhash64(lit(salt), *columns)) for salt in range(2)))
