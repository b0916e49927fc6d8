"""Per-group aggregation and salted joins back to the input rows, for heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group's salts are stored as a 64-bit bitmask. Adaptive skew joins split partitions further if needed.
NUM_SALTS = 64


class SkewSafeGroups:
    """Groups ``rows`` by a non-null ``key`` without shuffling an entire group to one task.

    Aggregates are partially computed map-side, so a hot key shuffles one row per task. For the join back, each
    row is salted with the hash of ``spread_by``, and its group's aggregates are replicated only to the salts in
    use. Small groups therefore cost the same as a plain join, and no list of hot keys is needed.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], spread_by: Column | str
    ) -> None:
        self._key = list(key)
        self._salts = f"_salts_of_{'_'.join(key)}"
        self._salted = rows.withColumn(
            "_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS))
        )

    def totals(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result may be filtered, joined or staged before :meth:`attach`."""
        salt_mask = F.expr("bit_or(shiftleft(1L, _salt))").alias(self._salts)
        return self._salted.groupBy(*self._key).agg(
            salt_mask, *(value.alias(name) for name, value in aggregates.items())
        )

    def attach(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join each group's ``totals`` back to its rows."""
        used_salts = F.filter(
            F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
            lambda salt: F.getbit(self._salts, salt) == 1,
        )
        salted_totals = totals.withColumn("_salt", F.explode(used_salts)).drop(
            self._salts
        )
        return self._salted.join(salted_totals, [*self._key, "_salt"], how).drop(
            "_salt"
        )

    def with_totals(self, **aggregates: Column) -> DataFrame:
        """Return the rows with their group's aggregates added as columns."""
        return self.attach(self.totals(**aggregates))

    def lookup(self, table: DataFrame, how: str = "left") -> DataFrame:
        """The rows joined with a table that has at most one row per key."""
        return self.attach(self.totals().join(table, self._key), how)
