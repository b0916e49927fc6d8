"""Save and score trees as a Parquet table, written and read by executors, with one row per subtree (trunk or branch)."""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.models import groves
from pitwall.models.bins import BLOCK_ROWS, FeatureBins, concat_binned
from pitwall.models.examples import FEATURES_COL
from pitwall.models.trees import BRANCH, Tree
from pitwall.session import memory_bounded_task_count, run_concurrently
from pitwall.sources.storage import read_first_line, ship_library, stage, write_file

# Each Tree field is stored as the raw bytes of its array.
_SCHEMA = ", ".join(
    ["tree int", "start int", "nodes int", *(f"{name} binary" for name in Tree._fields)]
)
_SCORING_COLUMNS = ("tree", "start", "input", "cut", "left", "value")

_NODE_SCHEMA = """
    tree int, node bigint, left bigint, right bigint, input int, threshold double, error_reduction double,
    weight double, value double"""


def save(
    spark: SparkSession,
    pieces: RDD[tuple[groves.BranchKey, Tree]],
    bins: FeatureBins,
    folder: str,
) -> int:
    """Write the subtrees and their feature bins, and return the total node count."""

    def serialize_subtree(keyed_subtree: tuple[groves.BranchKey, Tree]) -> tuple:
        key, tree = keyed_subtree
        buffers = (
            array.astype(default.dtype).tobytes()
            for array, default in zip(tree, Tree())
        )
        return *key, int((tree.left != BRANCH).sum()), *buffers

    spark.createDataFrame(pieces.map(serialize_subtree), _SCHEMA).write.parquet(
        f"{folder}/trees", compression="zstd"
    )
    pieces.cleanShuffleDependencies()
    write_file(spark, f"{folder}/bins.json", json.dumps(bins._asdict()).encode())
    return _read_trees(spark, folder).agg(F.sum("nodes")).first()[0]


def read_node_table(spark: SparkSession, folder: str, scale: float) -> DataFrame:
    """Return one row per node. A branch's root keeps its trunk node ID; its other IDs are offset by ``start << 32``."""
    ship_library(spark)
    bins = _read_bins(spark, folder)

    def unpack_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tree = _deserialize_tree(row)
            id_offset = row["start"] << 32
            is_leaf = tree.left < 0
            left = id_offset + tree.left.astype(np.int64)
            columns = {
                "tree": np.full(tree.size, row["tree"], np.int32),
                "node": np.append(row["start"], id_offset + np.arange(1, tree.size)),
                "left": np.where(is_leaf, -1, left),
                "right": np.where(is_leaf, -1, left + 1),
                "input": tree.input,
                "threshold": pa.array(
                    bins.thresholds(tree.input, tree.cut), mask=is_leaf
                ),
                "error_reduction": tree.gain.astype(float) * scale,
                "weight": tree.weight.astype(float),
                "value": tree.value * scale,
            }
            yield pa.record_batch(columns).filter(tree.left != BRANCH)

    return _read_trees(spark, folder).mapInArrow(unpack_nodes, _NODE_SCHEMA)


def broadcast_prediction_sums(spark: SparkSession, folders: Sequence[str]) -> Column:
    """Return an array column of summed tree predictions per folder. The model is broadcast and must fit in memory."""
    ship_library(spark)
    bins = _read_bins(spark, folders[0])
    broadcast_trees = spark.sparkContext.broadcast(
        run_concurrently(spark, lambda folder: _whole_trees(spark, folder), folders)
    )

    @F.arrow_udf("array<double>")
    def sum_predictions(vectors: pa.Array) -> pa.Array:
        features = bins.of(vectors)
        totals = np.column_stack(
            [
                sum(tree.predict(features) for tree in trees)
                for trees in broadcast_trees.value
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(features.size + 1) * totals.shape[1], totals.ravel()
        )

    return sum_predictions(F.unwrap_udt(FEATURES_COL))


def with_shuffled_prediction_sums(
    rows: DataFrame, folders: Sequence[str], output_col: str, concurrency: int
) -> DataFrame:
    """Add the :func:`broadcast_prediction_sums` array for a forest of any size, keeping branches on the executors."""
    spark = rows.sparkSession
    ship_library(spark)
    indexed_df = stage(
        rows.withColumn("_row", F.monotonically_increasing_id()), "numbered"
    )
    num_rows = indexed_df.count()
    blocks = _build_scoring_blocks(indexed_df, _read_bins(spark, folders[0]))

    def unpack_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.record_batch(
                {
                    "_row": np.frombuffer(row["ids"], np.int64),
                    "_sum": np.frombuffer(row["sums"]),
                }
            )

    def score_subforest(folder: str) -> DataFrame:
        trees_df = _read_trees(spark, folder)
        subtrees_df = trees_df.select(*_SCORING_COLUMNS)
        trunks = {
            row.tree: _deserialize_tree(row.asDict())
            for row in sorted(subtrees_df.filter(F.col("start") == 0).collect())
        }
        branches = subtrees_df.filter(F.col("start") > 0).rdd.map(
            lambda row: ((row.tree, row.start), _deserialize_tree(row.asDict()))
        )
        sums_rdd = groves.sum_tree_predictions(
            blocks,
            trunks,
            branches,
            num_rows * len(trunks) + trees_df.agg(F.sum("nodes")).first()[0],
        )
        packed_rdd = sums_rdd.map(lambda arrays: [array.tobytes() for array in arrays])
        unpacked_df = spark.createDataFrame(
            packed_rdd, "ids binary, sums binary"
        ).mapInArrow(unpack_sums, "_row long, _sum double")
        staged_df = stage(unpacked_df, "votes")
        sums_rdd.cleanShuffleDependencies()
        return staged_df

    num_partitions = memory_bounded_task_count(spark, num_rows)
    sum_cols = [f"_sum_{i}" for i in range(len(folders))]
    rows = (
        indexed_df.repartition(num_partitions, "_row") if num_partitions else indexed_df
    )
    for sum_col, sums_df in zip(
        sum_cols, run_concurrently(spark, score_subforest, folders, concurrency)
    ):
        rows = rows.join(
            sums_df.withColumnRenamed("_sum", sum_col).hint("merge"), "_row"
        )
    return rows.withColumn(output_col, F.array(*sum_cols)).drop("_row", *sum_cols)


def _read_trees(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/trees")


def _read_bins(spark: SparkSession, folder: str) -> FeatureBins:
    return FeatureBins(**json.loads(read_first_line(spark, f"{folder}/bins.json")))


def _deserialize_tree(row: Mapping[str, bytes]) -> Tree:
    defaults = Tree()._asdict()
    return Tree(
        **{
            name: np.frombuffer(row[name], defaults[name].dtype)
            for name in defaults
            if name in row
        }
    )


def _whole_trees(spark: SparkSession, folder: str) -> list[Tree]:
    """Reassemble a folder's trees from their trunks and branches, loading only the fields needed for scoring."""
    trees = {}
    for row in sorted(_read_trees(spark, folder).select(*_SCORING_COLUMNS).collect()):
        tree = _deserialize_tree(row.asDict())
        if row.start:
            trunk = trees[row.tree]
            branch = tree._replace(
                left=np.where(tree.left < 0, tree.left, tree.left + trunk.size - 1)
            )
            tree = Tree(
                *(
                    np.concatenate([trunk_field, branch_field[1:]])
                    for trunk_field, branch_field in zip(trunk[:4], branch)
                )
            )
            for merged_field, branch_field in zip(tree[:4], branch):
                merged_field[row.start] = branch_field[0]
        trees[row.tree] = tree
    return list(trees.values())


def _build_scoring_blocks(indexed_df: DataFrame, bins: FeatureBins) -> RDD:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch["_row"].to_numpy(), bins.of(batch["vector"]))
            for batch in batches
            if len(batch)
        )
        for chunk in chunks:
            block = [chunk]
            while sum(len(ids) for ids, _ in block) < BLOCK_ROWS // 2 and (
                next_chunk := next(chunks, None)
            ):
                block.append(next_chunk)
            ids, features = zip(*block)
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps((np.concatenate(ids), concat_binned(features)))
                    ]
                }
            )

    packed_df = indexed_df.select(
        "_row", F.unwrap_udt(FEATURES_COL).alias("vector")
    ).mapInArrow(pack_blocks, "block binary")
    return stage(packed_df, "blocks").rdd.map(lambda row: pickle.loads(row.block))
