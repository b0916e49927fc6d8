"""Keyed permutation of an integer range of any size, as a column expression (Black and Rogaway, 2002)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 8

# Cycle-walking only visits values between the size and the next perfect square. For sizes up to 1,024 there
# are fewer such values than this limit; for larger sizes, the probability of reaching it is below 1e-70.
_MAX_CYCLE_WALK_STEPS = 64


def permute(index: Column, size: int, key: int) -> Column:
    """Map ``index`` in ``[0, size)`` to its position in the permutation determined by ``key``.

    A Feistel network mixes the two digits of the index in base ``ceil(sqrt(size))``. This permutes the
    integers below the next perfect square, and cycle-walking reapplies it until the result is below
    ``size``. Each row is computed independently, so no sort or lookup table is needed.
    """
    base = F.lit(math.isqrt(max(size, 1) - 1) + 1).cast("bigint")

    def feistel_round(value: Column, round_index: Column) -> Column:
        high = F.call_function("div", value, base)
        low = value % base
        return (
            low * base
            + (
                high
                + F.pmod(F.xxhash64(F.lit(key).cast("bigint"), round_index, low), base)
            )
            % base
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(F.lit(list(range(FEISTEL_ROUNDS))), value, feistel_round)

    def cycle_walk_step(value: Column, _: Column) -> Column:
        return F.when(value < size, value).otherwise(encrypt(value))

    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_CYCLE_WALK_STEPS),
        encrypt(index.cast("bigint")),
        cycle_walk_step,
    )
