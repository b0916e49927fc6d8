"""Storage for the driver-race table and the state tables used to refresh it incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import driver_race_table
from pitwall.features.championship import Championship
from pitwall.features.facts import ENTRY_KEY
from pitwall.session import run_concurrently
from pitwall.sources.keyed_table import KeyedTable

# Partition column for per-race rows: the later of the race's season and the year of its date.
LAST_YEAR = "last_year"

_TABLE_SCHEMA = (
    f"{driver_race_table.SCHEMA}, {LAST_YEAR} int, change_kind string, changed_in int"
)
_DAILY_LAPS_SCHEMA = """
    race_id bigint, driver_id bigint, loaded_on timestamp, lap_count bigint, laps_led bigint, best_lap_ms bigint"""


class Upsert(NamedTuple):
    """An upsert of ``rows`` into ``target``. Keys in ``replacing`` that have no new rows are deleted."""

    target: KeyedTable
    rows: DataFrame
    replacing: DataFrame | None = None


class TableStore:
    """The tables in ``folder`` and their next ``batch`` ID. State tables take their schema from ``template_df``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.table = KeyedTable(
            spark,
            f"{folder}/driver_race_table_current",
            ENTRY_KEY,
            _TABLE_SCHEMA,
            period=LAST_YEAR,
        )
        self.daily_laps = KeyedTable(
            spark, f"{folder}/lap_totals", (*ENTRY_KEY, "loaded_on"), _DAILY_LAPS_SCHEMA
        )
        latest_batch = self.table.latest_batch()
        self.batch = 0 if latest_batch is None else latest_batch + 1

    def calendar(self, template_df: DataFrame) -> KeyedTable:
        """Return the state table holding the race calendar as of the last refresh."""
        return self._state("calendar", ["race_id"], template_df)

    def inputs(self, championship: Championship, template_df: DataFrame) -> KeyedTable:
        """Return the state table of feature inputs for each race and competitor."""
        return self._state(
            f"{championship.name}_inputs",
            ["race_id", championship.competitor],
            template_df,
            LAST_YEAR,
        )

    def careers(self, championship: Championship, template_df: DataFrame) -> KeyedTable:
        """Return the state table of yearly totals and trailing values for each competitor."""
        return self._state(
            f"{championship.name}_careers", [championship.competitor], template_df
        )

    def commit(
        self,
        state_upserts: Sequence[Upsert],
        df: DataFrame,
        deleted_keys_df: DataFrame | None = None,
    ) -> None:
        """Write the state, then upsert ``df`` into the main table. A rerun reuses the batch ID until both succeed."""
        run_concurrently(
            self._spark,
            lambda upsert: upsert.target.upsert(
                self.batch, upsert.rows, upsert.replacing
            ),
            state_upserts,
        )
        self.table.upsert(
            self.batch, df.withColumn("changed_in", F.lit(self.batch)), deleted_keys_df
        )

    def current(self) -> DataFrame:
        """Return the current table with each row's ``change_kind`` for this batch."""
        change_kind = F.when(
            F.col("changed_in") == self.batch, F.col("change_kind")
        ).otherwise("unchanged")
        return self.table.read().select(
            *driver_race_table.COLUMNS, change_kind.alias("change_kind")
        )

    def _state(
        self,
        name: str,
        key_cols: Sequence[str],
        template_df: DataFrame,
        partition_col: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self._spark,
            f"{self._folder}/{name}",
            key_cols,
            template_df.schema.toNullable().toDDL(),
            period=partition_col,
        )
