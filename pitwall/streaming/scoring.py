"""Streaming inference on incoming driver rows using a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.features import driver_season_table
from pitwall.features.facts import ENTRY_KEY
from pitwall.models.model import Model
from pitwall.plans.training.finish_models import PREDICTION
from pitwall.sources.storage import make_folder, save_table
from pitwall.streaming.landing import read_landing_stream, run, run_micro_batches

__all__ = ["stream_finish_scoring"]


def stream_finish_scoring(
    spark: SparkSession,
    model_path: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a predicted finishing position for each incoming row of the driver table, exactly once.

    Supports any of the saved regressors. Missing features are imputed with the fill values saved with the model, so
    batches are independent. For a forest made of several sub-forests, each batch is written to its own partition.
    """
    job_dir = f"{output_dir}/finish_scores"
    model = Model.load(spark, model_path)
    stream_df = read_landing_stream(
        spark, landing_dir, driver_season_table.SCHEMA, files_per_batch
    )
    passthrough_columns = ("result_id", *ENTRY_KEY, "grid")

    def score_rows(df: DataFrame) -> DataFrame:
        return model.score(df, PREDICTION).select(*passthrough_columns, PREDICTION)

    table_dir = make_folder(spark, f"{job_dir}/table")
    if model.predictor.takes_streams:
        run(
            score_rows(stream_df)
            .writeStream.format("parquet")
            .option("path", table_dir),
            job_dir,
            interval,
        )
    else:
        run_micro_batches(
            stream_df,
            lambda batch_id, batch_df: save_table(
                score_rows(batch_df), f"{table_dir}/batch={batch_id}"
            ),
            job_dir,
            interval,
        )
    schema = stream_df.select(*passthrough_columns).schema.add(PREDICTION, "double")
    return spark.read.schema(schema).parquet(table_dir).select(schema.names)
