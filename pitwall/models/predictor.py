"""Persisted models: cached fitting, scoring, and export of tree nodes as a table."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, PredictionModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.models import saved_trees
from pitwall.models.examples import Examples
from pitwall.session import run_concurrently
from pitwall.sources.reports import log
from pitwall.sources.storage import (
    copy_directory,
    exists,
    read_first_line,
    list_folder,
    make_folder,
    get_scratch_folder,
    stage,
    write_file,
)

FITS_DIR_SETTING = "spark.pitwall.fitsDir"
CONCURRENT_SUBFORESTS_SETTING = "spark.pitwall.grovesAtOnce"
DEFAULT_CONCURRENT_SUBFORESTS = 4

# Part kinds stored as tree tables (GROVE is a subforest). All other kinds are named after their MLlib model class.
GROVE, BOOSTED_VALUES, BOOSTED_ODDS = _TREE_TABLES = (
    "Grove",
    "BoostedValues",
    "BoostedOdds",
)

# Above this total node count, subforest tables are scored with a shuffle instead of a broadcast.
MAX_BROADCAST_NODES = 2_000_000


class Part(NamedTuple):
    """A saved ``PipelineModel`` or tree table, holding either a whole model or one subforest."""

    folder: str
    kind: str
    trees: int
    nodes: int


def get_concurrent_subforests(spark: SparkSession) -> int:
    """Return how many subforests of one forest the driver holds at a time during fitting and scoring."""
    return int(
        spark.conf.get(
            CONCURRENT_SUBFORESTS_SETTING, str(DEFAULT_CONCURRENT_SUBFORESTS)
        )
    )


def fit_or_reuse_mllib_part(
    estimator: Estimator, training_set: Examples, num_tasks: int, path: str
) -> Part:
    """Fit a model part with MLlib, or reuse a cached one as described in :func:`fit_or_reuse_part`."""

    def fit(folder: str) -> tuple[str, int, int]:
        model = estimator.fit(training_set.laid_out(num_tasks))
        size = (
            (0, 0)
            if isinstance(model, LinearRegressionModel)
            else (model.getNumTrees, model.totalNumNodes)
        )
        PipelineModel([model]).save(folder)
        return type(model).__name__, *size

    params = sorted(
        (param.name, value) for param, value in estimator.extractParamMap().items()
    )
    return fit_or_reuse_part(
        training_set.spark,
        [type(estimator).__name__, params, training_set.digest, num_tasks],
        fit,
        path,
    )


def fit_or_reuse_part(
    spark: SparkSession,
    request: list,
    fit: Callable[[str], tuple[str, int, int]],
    path: str,
) -> Part:
    """Fit a model part and save it under ``path``, or reuse the part already fitted for the same ``request``.

    ``fit`` saves the part in the given folder and returns its kind, tree count and node count.
    Each attempt writes to a new folder and writes its manifest last, so a partially saved part is never used. A second,
    shared manifest lets jobs with other paths copy the part. It is written to the ``spark.pitwall.fitsDir`` folder,
    which defaults to a scratch folder that lasts for the lifetime of the application.
    """
    manifest_path = (
        f"receipts/{hashlib.sha256(json.dumps(request).encode()).hexdigest()}.json"
    )
    if (part := _read_part_manifest(spark, f"{path}/{manifest_path}")) is not None:
        log.info("Reusing a finished fit in %s", path)
        return part

    shared_manifest_path = f"{spark.conf.get(FITS_DIR_SETTING, None) or get_scratch_folder(spark)}/{manifest_path}"
    shared_part = _read_part_manifest(spark, shared_manifest_path)
    if shared_part is not None and exists(spark, shared_part.folder):
        log.info("Copying the finished fit in %s", shared_part.folder)
        part = shared_part._replace(folder=_new_part_folder())
        copy_directory(spark, shared_part.folder, f"{path}/{part.folder}")
    else:
        folder = _new_part_folder()
        part = Part(folder, *fit(f"{path}/{folder}"))
    _write_part_manifest(spark, f"{path}/{manifest_path}", part)
    _write_part_manifest(
        spark,
        shared_manifest_path,
        part._replace(folder=f"{make_folder(spark, path)}/{part.folder}"),
    )
    return part


@dataclass(frozen=True)
class Predictor:
    """A model stored as parts under ``path``. A classifier predicts the probability of label 1.

    Parts are loaded only while they are used for scoring, so a forest may be far larger than driver memory.
    """

    path: str
    parts: tuple[Part, ...]

    @property
    def takes_streams(self) -> bool:
        """Whether streams can be scored directly. Multi-part or shuffled forests stage rows, so must score per batch."""
        return len(self.parts) == 1 and not self._shuffles_rows

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction for each row's feature vector."""
        if (kind := self.parts[0].kind) in _TREE_TABLES:
            total = F.aggregate("_sums", F.lit(0.0), add)
            prediction_by_kind = {
                GROVE: total / self.tree_counts()[-1],
                BOOSTED_ODDS: 1 / (1 + F.exp(-total)),
            }
            return (
                self._with_sums(rows)
                .withColumn(output_col, prediction_by_kind.get(kind, total))
                .drop("_sums")
            )
        if self.takes_streams:
            return _apply_model(self._load(self.parts[0]), rows, output_col)
        scored_df = self._vote(rows.withColumn(output_col, F.lit(0.0)), output_col, add)
        return scored_df.withColumn(
            output_col, F.col(output_col) / self.tree_counts()[-1]
        )

    def predict_grove_by_grove(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add an array of cumulative predictions: from the first subforest, from the first two, and so on."""

        def append_total(totals: Column, subforest_sum: Column) -> Column:
            return F.array_append(
                totals,
                F.zeroifnull(F.try_element_at(totals, F.lit(-1))) + subforest_sum,
            )

        scored_df = self._vote(
            rows.withColumn(output_col, F.array().cast("array<double>")),
            output_col,
            append_total,
        )
        means = F.zip_with(
            output_col,
            F.lit(self.tree_counts()),
            lambda total, num_trees: total / num_trees,
        )
        return scored_df.withColumn(output_col, means)

    def tree_counts(self) -> list[int]:
        """Return the cumulative tree count after each part."""
        return list(accumulate(part.trees for part in self.parts))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this predictor to ``path`` for :meth:`load`, first copying its parts if they are stored elsewhere."""
        parts = self.parts
        if path != self.path:
            parts = [part._replace(folder=_new_part_folder()) for part in parts]
            for source, target in zip(self.parts, parts):
                copy_directory(
                    spark, f"{self.path}/{source.folder}", f"{path}/{target.folder}"
                )
        write_file(
            spark,
            f"{path}/parts.json",
            json.dumps([part._asdict() for part in parts]).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Predictor:
        parts_json = read_first_line(spark, f"{path}/parts.json")
        if parts_json is None:
            raise FileNotFoundError(f"There is no finished model at {path}")
        return cls(path, tuple(Part(**part) for part in json.loads(parts_json)))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node of a tree model. Leaves have a negative ``left``.

        A row's prediction is the sum of ``value`` over the leaves it reaches, in log-odds for a boosted classifier.
        ``error_reduction`` is a split's decrease in training error, up to a factor common to all splits.
        """
        *tree_offsets, num_trees = [0, *self.tree_counts()]
        if not num_trees:
            raise ValueError(f"The model at {self.path} has no trees")
        # A forest averages its trees, and the trees of MLlib's GBT classifier sum to half the log-odds.
        scales = {
            GROVE: 1 / num_trees,
            RandomForestRegressionModel.__name__: 1 / num_trees,
            GBTClassificationModel.__name__: 2,
        }
        node_dfs = []
        for part, first_tree in zip(self.parts, tree_offsets):
            if part.kind in _TREE_TABLES:
                node_dfs.append(
                    saved_trees.read_node_table(
                        spark, f"{self.path}/{part.folder}", scales.get(part.kind, 1)
                    )
                )
                continue
            stages_path = f"{self.path}/{part.folder}/stages"
            (stage_name,) = list_folder(spark, stages_path)
            node_dfs.append(
                _read_mllib_nodes(
                    spark,
                    f"{stages_path}/{stage_name}",
                    first_tree,
                    scales.get(part.kind, 1),
                )
            )
        return reduce(DataFrame.union, node_dfs)

    @property
    def _shuffles_rows(self) -> bool:
        return (
            self.parts[0].kind == GROVE
            and sum(part.nodes for part in self.parts) > MAX_BROADCAST_NODES
        )

    def _with_sums(self, rows: DataFrame) -> DataFrame:
        """Add the array column ``_sums``, with the sum of the predictions from each tree table."""
        spark = rows.sparkSession
        folders = [f"{self.path}/{part.folder}" for part in self.parts]
        if not self._shuffles_rows:
            return rows.withColumn(
                "_sums", saved_trees.broadcast_prediction_sums(spark, folders)
            )
        if rows.isStreaming:
            raise ValueError(
                "So large a forest cannot score a stream; score each batch in foreachBatch"
            )
        return saved_trees.with_shuffled_prediction_sums(
            rows, folders, "_sums", get_concurrent_subforests(spark)
        )

    def _vote(
        self, rows: DataFrame, acc_col: str, merge: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Accumulate each subforest's prediction sum into ``acc_col`` using ``merge``, in a fixed order.

        MLlib subforests are broadcast in small batches. Staging the rows between batches releases the earlier models.
        """
        if self.parts[0].kind == GROVE:
            return (
                self._with_sums(rows)
                .withColumn(acc_col, F.aggregate("_sums", acc_col, merge))
                .drop("_sums")
            )
        if rows.isStreaming:
            raise ValueError(
                "A forest of several groves cannot score a stream; score each batch in foreachBatch"
            )
        spark = rows.sparkSession
        batch_size = get_concurrent_subforests(rows.sparkSession)
        for start in range(0, len(self.parts), batch_size):
            rows = stage(rows, "votes") if start else rows
            batch = self.parts[start : start + batch_size]
            for part, subforest in zip(
                batch, run_concurrently(spark, self._load, batch)
            ):
                accumulated = merge(F.col(acc_col), F.col("_mean") * part.trees)
                rows = (
                    _apply_model(subforest, rows, "_mean")
                    .withColumn(acc_col, accumulated)
                    .drop("_mean")
                )
        return rows

    def _load(self, part: Part) -> PredictionModel:
        (model,) = PipelineModel.load(f"{self.path}/{part.folder}").stages
        return model


def _apply_model(model: PredictionModel, rows: DataFrame, output_col: str) -> DataFrame:
    if not isinstance(model, GBTClassificationModel):
        return model.setPredictionCol(output_col).transform(rows)
    scored_df = (
        model.setProbabilityCol(output_col)
        .setPredictionCol("")
        .setRawPredictionCol("")
        .transform(rows)
    )
    return scored_df.withColumn(output_col, vector_to_array(F.col(output_col))[1])


def _new_part_folder() -> str:
    return f"parts/{uuid.uuid4().hex}"


def _read_part_manifest(spark: SparkSession, location: str) -> Part | None:
    manifest_json = read_first_line(spark, location)
    return None if manifest_json is None else Part(**json.loads(manifest_json))


def _write_part_manifest(spark: SparkSession, location: str, part: Part) -> None:
    write_file(spark, location, json.dumps(part._asdict()).encode())


def _read_mllib_nodes(
    spark: SparkSession, folder: str, first_tree: int, scale: float
) -> DataFrame:
    metadata_df = spark.read.parquet(f"{folder}/treesMetadata").toDF(
        "treeID", "settings", "tree_weight"
    )
    node = F.col("nodeData")
    tree_weight = F.col("tree_weight") * scale
    return (
        spark.read.parquet(f"{folder}/data")
        .join(metadata_df, "treeID")
        .select(
            (F.col("treeID") + first_tree).alias("tree"),
            node["id"].alias("node"),
            node["leftChild"].alias("left"),
            node["rightChild"].alias("right"),
            node["split"]["featureIndex"].alias("input"),
            F.get(node["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"),
            (node["gain"] * node["impurityStats"][0] * tree_weight).alias(
                "error_reduction"
            ),
            node["impurityStats"][0].alias("weight"),
            (node["prediction"] * tree_weight).alias("value"),
        )
    )
