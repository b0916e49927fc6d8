"""Compress embeddings to a few bytes each using product quantisation, trained with Lloyd's algorithm (k-means).

All arithmetic uses integers, so codebooks and codes don't depend on how the rows are partitioned.
Each task builds cover trees over its vectors once. The trees are staged, and each iteration traverses them and
emits only a count and a sum per centroid. The vectors themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import build_binary_array
from pitwall.llm.cover_tree import CoverTree, squared_norms
from pitwall.llm.results import with_struct_fields
from pitwall.sources.storage import load_json, save_json, ship_library, stage

# Each centroid index is stored as one byte of a code.
MAX_ENTRIES = 256

# Maximum total number of vector components per tree, unless a single vector exceeds it.
_BLOCK_COMPONENTS = 1 << 20

# Storage dtypes for a tree's arrays. Rows are megabytes wide, so Parquet must check its buffer size after every row.
_COVER_TREE_DTYPES = CoverTree(np.int32, np.int32, np.int32, np.float64, np.int32)
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

_CODE_TYPE = pa.struct({"code": pa.binary(), "error": pa.int64()})


@dataclass(frozen=True)
class FixedPointGrid:
    """Splits vectors into ``parts`` subvectors of ``width`` integers, each computed as ``floor(scale * x)``.

    Shorter vectors are zero-padded. Values are clipped so that a vector's squared error fits in a bigint:
    for 64 components at the default scale, the limit on ``x`` is about 185,000.
    """

    parts: int
    width: int
    scale: int

    def blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Convert finite vectors to fixed-point blocks of bounded size, with shape (parts, rows, width)."""
        dim = self.parts * self.width
        limit = math.isqrt((2**63 - 1) // (4 * dim))
        block_rows = max(_BLOCK_COMPONENTS // dim, 1)
        for start in range(0, len(vectors), block_rows):
            block = vectors[start : start + block_rows]
            padded = np.zeros((len(block), dim))
            padded[np.arange(dim) < block.value_lengths().to_numpy()[:, None]] = (
                block.flatten()
            )
            quantised = np.floor(
                padded.clip(-limit / self.scale, limit / self.scale) * self.scale
            ).astype(np.int64)
            yield np.ascontiguousarray(
                quantised.reshape(len(block), self.parts, self.width).swapaxes(0, 1)
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroids for each subvector. ``entries`` has shape (parts, centroids, width), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def grid(self) -> FixedPointGrid:
        return FixedPointGrid(self.entries.shape[0], self.entries.shape[2], self.scale)

    def encode(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add each row's ``code`` (one byte per subvector) and squared quantisation ``error`` in fixed-point units.

        Each subvector is assigned its nearest centroid, with ties going to the lowest index. Both columns are null if
        the vector is null, has a null or non-finite component or exceeds the codebooks' dimension, or if the codebooks
        are empty. Existing columns with these names are overwritten, and all other columns are preserved.
        """
        spark, grid = df.sparkSession, self.grid
        ship_library(spark)
        centroids_bc = spark.sparkContext.broadcast(self.entries)

        @F.arrow_udf("code binary, error bigint")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                encoded_blocks = [
                    _encode_block(block, centroids_bc.value)
                    for block in grid.blocks(vectors.drop_null())
                ]
                is_null = vectors.is_null().to_numpy(zero_copy_only=False)
                indices = pa.array(np.cumsum(~is_null) - 1, mask=is_null)
                yield pa.chunked_array(
                    encoded_blocks, _CODE_TYPE
                ).combine_chunks().take(indices)

        is_encodable = (
            is_finite(vector_col)
            & (F.size(vector_col) <= grid.parts * grid.width)
            & F.lit(self.entries.size > 0)
        )
        return with_struct_fields(
            df, encode_udf.asNondeterministic()(F.when(is_encodable, F.col(vector_col)))
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from its code. A null code yields null."""
        centroids_bc = SparkSession.active().sparkContext.broadcast(
            self.entries / self.scale
        )

        @F.arrow_udf("array<double>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            part_indices = np.arange(len(centroids_bc.value))
            vectors = [
                code and centroids_bc.value[part_indices, list(code)].ravel()
                for code in codes.to_pylist()
            ]
            return pa.array(vectors, pa.list_(pa.float64()))

        return decode_udf(code)

    def sha256(self) -> str:
        """Return a digest of all centroids, used to check whether two tables of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        save_json(spark, payload, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        payload = load_json(spark, path)
        return cls(
            np.array(payload["entries"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )


@dataclass(frozen=True)
class ProductQuantiser:
    """Trains a codebook of up to ``entries`` centroids for each of ``parts`` contiguous subvectors."""

    parts: int = 4
    entries: int = MAX_ENTRIES
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.entries <= MAX_ENTRIES:
            raise ValueError(f"A codebook has 1 to {MAX_ENTRIES} entries")

    def fit(
        self, df: DataFrame, key_col: str = "vec_id", vector_col: str = "embedding"
    ) -> Codebooks:
        """Train codebooks on all finite vectors, including duplicates.

        Centroids are initialised from the vectors with the smallest keys (nulls last, ties broken by vector). Each
        iteration sets a centroid to the floored mean of its subvectors, leaving empty clusters unchanged. There is
        at most one centroid per input vector, so empty input yields empty codebooks. The longest vector determines the
        :class:`FixedPointGrid`, so the driver and each task hold ``entries`` vectors of that length.
        """
        ship_library(df.sparkSession)
        valid_df = (
            df.filter(is_finite(vector_col))
            .select(key_col, vector_col)
            .toDF("key", "vector")
        )
        max_dim = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
        grid = FixedPointGrid(self.parts, math.ceil(max_dim / self.parts), self.scale)
        seed_rows = (
            valid_df.orderBy(F.asc_nulls_last("key"), "vector")
            .limit(self.entries)
            .collect()
        )
        if not seed_rows:
            return Codebooks(
                np.zeros((grid.parts, 0, grid.width), np.int64), self.scale
            )
        seed_vectors = pa.array(
            [row.vector for row in seed_rows], pa.list_(pa.float64())
        )
        centroids = np.concatenate(list(grid.blocks(seed_vectors)), axis=1)
        trees_df = _build_cover_trees(valid_df, grid)
        for _ in range(self.rounds):
            centroids = _update_centroids(trees_df, centroids)
        return Codebooks(centroids, self.scale)


def is_finite(vector_col: str) -> Column:
    """Return true if the vector is non-null and all its components are finite."""
    return F.forall(vector_col, lambda component: F.abs(component) < math.inf)


def _encode_block(block: np.ndarray, codebooks: np.ndarray) -> pa.Array:
    num_parts, num_rows, _ = block.shape
    codes = np.empty((num_rows, num_parts), np.uint8)
    errors = np.zeros(num_rows, np.int64)
    for part, (points, centroids) in enumerate(zip(block, codebooks)):
        tree, order = CoverTree.build(points)
        assignments = tree.assign(centroids)
        codes[order, part] = assignments.centres.repeat(assignments.sizes)
        errors += squared_norms(points - centroids[codes[:, part]])
    return pa.StructArray.from_arrays(
        [build_binary_array(codes, np.arange(num_rows + 1) * num_parts), errors],
        fields=_CODE_TYPE,
    )


def _build_cover_trees(vectors_df: DataFrame, grid: FixedPointGrid) -> DataFrame:
    """Build and stage the cover trees, with one row of serialised arrays per ``part`` of each block of vectors."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in grid.blocks(batch["vector"]):
                tree_fields = zip(*(CoverTree.build(points)[0] for points in block))
                columns = (
                    [array.astype(dtype).tobytes() for array in arrays]
                    for arrays, dtype in zip(tree_fields, _COVER_TREE_DTYPES)
                )
                yield pa.record_batch(
                    {
                        "part": np.arange(grid.parts),
                        **dict(zip(CoverTree._fields, columns)),
                    }
                )

    schema = ", ".join(
        ["part bigint", *(f"{name} binary" for name in CoverTree._fields)]
    )
    return stage(
        vectors_df.select("vector").mapInArrow(build_trees, schema),
        "cover-trees",
        **_WIDE_ROW_PARQUET_OPTIONS,
    )


def _update_centroids(trees_df: DataFrame, current_centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids."""
    centroids_bc = trees_df.sparkSession.sparkContext.broadcast(current_centroids)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centroids = centroids_bc.value
        counts = np.zeros(centroids.shape[:2], np.int64)
        sums = np.zeros_like(centroids)
        for tree_row in (row for batch in batches for row in batch.to_pylist()):
            points, *nodes = (
                np.frombuffer(tree_row[name], dtype)
                for name, dtype in _COVER_TREE_DTYPES._asdict().items()
            )
            tree = CoverTree(
                points.astype(np.int64).reshape(-1, centroids.shape[2]), *nodes
            )
            tree_counts, tree_sums = tree.totals(centroids[tree_row["part"]])
            counts[tree_row["part"]] += tree_counts
            sums[tree_row["part"]] += tree_sums
        component_counts = counts.repeat(centroids.shape[2])
        nonempty = np.flatnonzero(component_counts)
        yield pa.record_batch(
            {
                "component": nonempty,
                "count": component_counts[nonempty],
                "sum": sums.ravel()[nonempty],
            }
        )

    count = F.sum("count")
    total = F.sum(F.col("sum").cast("decimal(28)"))
    mean = F.call_function("div", total - F.pmod(total, count), count).alias("mean")
    partial_sums_df = trees_df.mapInArrow(
        aggregate_partition, "component bigint, count bigint, sum bigint"
    )
    means = partial_sums_df.groupBy("component").agg(mean).toArrow()
    updated_centroids = current_centroids.copy()
    updated_centroids.flat[means["component"].to_numpy()] = means["mean"].to_numpy()
    return updated_centroids
