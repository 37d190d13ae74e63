"""Deterministic pseudorandom values derived from a seed, a salt and the row key.

Unlike `rand()`, the values are stable across task retries and changes in row order.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, log, pmod, size, when, xxhash64

_FRACTION_RESOLUTION = 1 << 53


class Draws:
    """Random value generator for rows identified by `key`. Each salt gives independent draws."""

    def __init__(self, seed: int, *key: Column | str):
        self._row_seed = xxhash64(lit(seed), *key)

    def priority(self, salt: str) -> Column:
        """Draw a uniform 64-bit integer. Sorting by it puts the keys in random order."""
        return xxhash64(self._row_seed, lit(salt))

    def between(self, bounds: tuple[int, Column | int], salt: str) -> Column:
        """Draw a uniform integer within `bounds`, inclusive."""
        low, high = bounds
        return pmod(self.priority(salt), high - low + 1) + low

    def waiting_time(self, salt: str) -> Column:
        """Draw from an exponential distribution with mean 1."""
        return -log(
            self.between((1, _FRACTION_RESOLUTION), salt) / _FRACTION_RESOLUTION
        )

    def element(self, values: Column, salt: str) -> Column:
        """Draw one element uniformly from a non-empty array."""
        return get(values, pmod(self.priority(salt), size(values)).cast("int"))

    def weighted(self, weights: Mapping[int, int], salt: str) -> Column:
        """Draw a key from `weights` with probability proportional to its weight."""
        draw = self.between((1, sum(weights.values())), salt)
        upper_bounds = zip(weights, accumulate(weights.values()), strict=True)
        return coalesce(*(when(draw <= bound, value) for value, bound in upper_bounds))
