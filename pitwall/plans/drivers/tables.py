"""Jobs that build, refresh and audit the persisted driver tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import career_totals, driver_race_table, table_refresh
from pitwall.features import driver_season_table as season_table
from pitwall.features.driver_form import FORM_RACES
from pitwall.features.facts import ORDER_BY_ROUND, ENTRY_KEY, RaceFacts, lap_totals
from pitwall.features.table_store import TableStore
from pitwall.functions.clock import truncate_to_utc_day
from pitwall.operators.keyed import require_unique
from pitwall.session import run_concurrently
from pitwall.sources.archive import Archive
from pitwall.sources.csv_files import save_csv, save_csv_by_year
from pitwall.sources.reports import save_and_describe, create_small_dataframe
from pitwall.sources.storage import resolve_output_folder, stage

__all__ = [
    "driver_full_history_table",
    "driver_race_feature_table",
    "driver_season_table",
    "feature_revisions",
    "history_fill_audit",
    "race_weather_lookup",
    "refresh_feature_table",
]


def driver_race_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fill: int | None = 0,
) -> DataFrame:
    """Save the driver-race training table as CSV: names, 21 history features and the final position.

    Rows are written in calendar order. Output is only overwritten if there is exactly one row per
    race and driver. Counts and sums with no history default to ``fill``, or stay null if it is ``None``.
    """
    table = stage(
        driver_race_table.build(RaceFacts.read(spark, data_dir), fill),
        "driver-race-table",
    )
    require_unique(table, ENTRY_KEY)
    sorted_df = table.orderBy(*map(F.asc_nulls_last, (*ORDER_BY_ROUND, "driver_id")))
    return save_and_describe(
        sorted_df,
        f"{resolve_output_folder(spark, output_dir)}/driver_race_table",
        save_csv,
    )


def history_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed and true zeros per year and zero-filled feature, with means before and after imputation."""
    table = driver_race_table.build(RaceFacts.read(spark, data_dir), fill=None).dropna(
        subset="race_year"
    )
    values = table.unpivot(
        "race_year", list(driver_race_table.FILLED_FEATURES), "feature", "value"
    )
    return values.groupBy("race_year", "feature").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("filled_rows"),
        F.count_if(F.col("value") == 0).alias("true_zero_rows"),
        F.avg(F.coalesce("value", F.lit(0))).alias("mean_with_fills"),
        F.avg("value").alias("mean_without_fills"),
    )


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    since: str,
    corrected_races: Sequence[int] = (),
) -> DataFrame:
    """Incrementally refresh the stored driver-race table with results and laps loaded at or after ``since``.

    The first run is a full load. An earlier ``since`` than needed only increases runtime. Added, removed and
    rescheduled races are detected automatically. Use ``corrected_races`` for races whose results were amended
    in place or withdrawn, or whose qualifying, pit stops or standings have changed.
    """
    corrected_races_df = create_small_dataframe(
        spark, zip(corrected_races), "race_id bigint"
    )
    return upsert_new_rows(
        Archive(spark, data_dir), since, output_dir, corrected_races_df
    )


def upsert_new_rows(
    archive: Archive,
    since: str,
    output_dir: str,
    corrected_races_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert rows loaded at or after ``since`` and any corrected races, and return the stored table.

    ``change_kind`` marks each row as ``inserted``, ``updated`` or ``unchanged`` in this run; an entry
    whose results were all withdrawn is deleted. Lap totals are stored per entry and load date, so laps loaded
    before the UTC day of ``since`` are not reread. From the other tables, only rows for changed races are needed.
    The table is written last, so a retry before that write starts from the same stored state.
    """
    store = TableStore(archive.spark, output_dir)
    watermark = F.lit(since).cast("timestamp")
    loaded_at = F.col("loaded_at")
    laps = archive["lap_times"]
    new_laps = (
        laps.filter(loaded_at >= truncate_to_utc_day(watermark))
        if store.batch
        else laps
    )
    store.daily_laps.upsert(
        store.batch,
        lap_totals(new_laps, truncate_to_utc_day(loaded_at).alias("loaded_on")),
    )
    if store.batch:
        change_sources = (
            archive["results"].filter(loaded_at >= watermark),
            store.daily_laps.written_in(store.batch),
            corrected_races_df,
        )
        changed_race_ids = (
            df.select("race_id") for df in change_sources if df is not None
        )
        table_refresh.refresh(store, archive, reduce(DataFrame.union, changed_race_ids))
    else:
        table_refresh.run_initial_load(store, archive)
    return store.current()


def feature_revisions(
    spark: SparkSession, output_dir: str, batch: int | None = None
) -> DataFrame:
    """Return the old and new value of every feature and label changed by a refresh of the driver-race table.

    A model trained before the refresh would have used the old values. Refreshes are numbered from 1,
    and ``batch`` defaults to the latest. Inserted and withdrawn entries do not count as revisions.
    """
    store = TableStore(spark, output_dir)
    batch = store.batch - 1 if batch is None else batch
    if batch not in range(store.batch):
        raise FileNotFoundError(
            f"{output_dir} holds no such refresh of the driver-race table"
        )
    return table_refresh.get_batch_revisions(store, batch)


def driver_season_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
    races: int = FORM_RACES,
) -> DataFrame:
    """Save the driver table as CSV: weather, circuit history, form and standings before each race.

    Every year in the range is overwritten, even if it now has no rows. Other years are preserved
    and included in the result.
    """
    table = season_table.build(Archive(spark, data_dir), first_year, last_year, races)
    save = partial(
        save_csv_by_year, year="race_year", first_year=first_year, last_year=last_year
    )
    return save_and_describe(
        table, f"{resolve_output_folder(spark, output_dir)}/driver_season_table", save
    )


def driver_full_history_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the exploratory driver table, whose aggregates cover all history, including later races."""
    table = career_totals.build_full_history_table(RaceFacts.read(spark, data_dir))
    return save_and_describe(
        table, f"{resolve_output_folder(spark, output_dir)}/driver_full_history_table"
    )


def race_weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race-day temperature, precipitation and wind for every race, joined on series, year and round."""
    return season_table.race_weather(Archive(spark, data_dir))
