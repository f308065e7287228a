"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with calibrated leaf visits.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. An exact search on a sample of the queries
determines how many leaves each query must visit to reach the target recall. Queries are then cogrouped with the rows
of their leaves, in blocks of bounded size on both sides.

Input DataFrames must have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null,
or if its vector is null, is all zeros, contains a null or non-finite component, or does not match the most common
dimensionality in the index. Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvane.llm.frames import bounded_sample
from tickvane.llm.kmeans_tree import KMeansTree, fit_tree
from tickvane.session import materialize
from tickvane.sources.files import Location

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"
_BLOCK_KEYS = ["cell", "part", "lane"]
_QUERY_BATCH_SIZE = 256
# Well above the rounding error of the matrix product, which is only used to shortlist candidates for rescoring.
_SHORTLIST_MARGIN = 1e-9
_LEAF_VISIT_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building and searching an index.

    The tree is fitted on at most ``sample_rows`` vectors, with up to ``leaf_points`` of them per leaf.
    ``calibration_queries`` caps the number of queries searched exactly. A task compares about ``block_rows`` rows with
    the same number of queries at a time. Neither the sample size nor the block size limits which rows can be found.
    """

    sample_rows: int = 32_768
    branching: int = 16
    leaf_points: int = 32
    calibration_queries: int = 256
    block_rows: int = 4096
    seed: int = 42


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall measured against brute-force search."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the indexed ``rows`` with their assigned ``leaf``, and the row count of each leaf node."""

    tree: KMeansTree
    rows: DataFrame
    leaf_rows: np.ndarray
    dimensions: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Index every valid row of ``vectors``. Searching an empty index returns no results."""
        [(most_common_length,)] = (
            _filter_valid_vectors(vectors)
            .agg(F.mode(F.size("vector"), deterministic=True))
            .collect()
        )
        dimensions = most_common_length or 1
        deduplicated = materialize(_deduplicate_vectors(vectors, dimensions))
        sample = bounded_sample(
            deduplicated, ["vec_id"], settings.sample_rows
        ).toArrow()["vector"]
        tree = fit_tree(
            _l2_normalise(_to_scaled_matrix(sample, dimensions)),
            settings.branching,
            settings.leaf_points,
            settings.seed,
        )

        @F.arrow_udf("int")
        def assign_leaf(values: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(_l2_normalise(_to_scaled_matrix(values, dimensions)))
            )

        rows = materialize(deduplicated.withColumn("leaf", assign_leaf("vector")))
        leaves, counts = (
            column.to_numpy() for column in rows.groupBy("leaf").count().toArrow()
        )
        return cls(
            tree,
            rows,
            np.bincount(leaves, counts, len(tree.children)).astype(np.int64),
            dimensions,
            settings,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by ``save``. The rows are read lazily, at search time."""
        metadata = json.loads(Location(spark, f"{path}/tree.json").read_text())
        tree = KMeansTree(
            metadata["children"],
            [np.array(centroids) for centroids in metadata["centres"]],
        )
        rows = spark.read.parquet(f"{path}/rows")
        leaf_rows = np.array(metadata["leaf_rows"], np.int64)
        return cls(
            tree,
            rows,
            leaf_rows,
            metadata["dimensions"],
            IndexSettings(**metadata["settings"]),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. The tree is written last, so an interrupted write cannot be loaded."""
        self.rows.write.parquet(f"{path}/rows")
        metadata = {
            "children": self.tree.children,
            "centres": [centroids.tolist() for centroids in self.tree.centres],
            "leaf_rows": self.leaf_rows.tolist(),
            "dimensions": self.dimensions,
            "settings": asdict(self.settings),
        }
        Location(self.rows.sparkSession, f"{path}/tree.json").write_text(
            json.dumps(metadata)
        )

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float
    ) -> Calibration:
        """Increase leaf visits until recall on sampled ``queries``, minus two standard errors, reaches the target."""
        valid_queries = _deduplicate_vectors(queries, self.dimensions)
        dimensions = self.dimensions
        sample = bounded_sample(
            valid_queries, ["vec_id"], self.settings.calibration_queries
        ).toArrow()

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_best_matches(
                    dimensions, k, pa.table(batch), sample
                ).to_batches()

        ground_truth = _select_top_k(
            self.rows.mapInArrow(brute_force_search, _MATCHES_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        required_visits = np.zeros(len(ground_truth))
        for query_id, point in zip(
            sample["vec_id"].to_numpy(),
            _l2_normalise(_to_scaled_matrix(sample["vector"], dimensions)),
        ):
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(point), 1)
            }
            required_visits[query_ids == query_id] = [
                rank_by_leaf[leaf] for leaf in leaves[query_ids == query_id]
            ]
        leaf_visits = 1
        while len(required_visits):
            recall = float((required_visits <= leaf_visits).mean())
            if recall - 2 * math.sqrt(
                recall * (1 - recall) / len(required_visits)
            ) >= min(target_recall, 1):
                return Calibration(leaf_visits, recall)
            leaf_visits = math.ceil(leaf_visits * _LEAF_VISIT_GROWTH_FACTOR)
        return Calibration(leaf_visits, 1.0)

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's top ``k`` matches.

        Self-matches are excluded, and ties are broken by the smaller id. A query visits additional leaves until it has
        enough candidates, so it returns fewer than ``k`` results only if the index has too few rows.
        """
        block_rows = self.settings.block_rows
        # Group adjacent leaves into cells so that a query is shuffled once per cell instead of once per leaf.
        cell_by_leaf = (
            (np.cumsum(self.leaf_rows) - self.leaf_rows) // block_rows
        ).astype(np.int32)
        # Tree traversal is expensive relative to the data size, so repartition explicitly to prevent AQE coalescing.
        repartitioned = _deduplicate_vectors(queries, self.dimensions).repartition(
            queries.sparkSession.sparkContext.defaultParallelism
        )
        routed = materialize(
            repartitioned.withColumn(
                "routes", self._routes(cell_by_leaf.tolist(), k, leaf_visits)
            )
        )
        query_cells = routed.select("vec_id", "vector", F.inline("routes"))

        # Salt skewed cells: split their rows by ``part`` and their queries by ``lane``, then compare every combination.
        row_salt_counts = (
            np.maximum(np.bincount(cell_by_leaf, self.leaf_rows) / block_rows, 1)
            .round()
            .astype(np.int64)
        )
        nodes = pa.table(
            {
                "leaf": np.arange(len(cell_by_leaf), dtype=np.int32),
                "cell": cell_by_leaf,
                "parts": row_salt_counts[cell_by_leaf],
            }
        )
        query_salt_counts = query_cells.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias("lanes")
        )
        layout = materialize(
            query_salt_counts.join(
                F.broadcast(queries.sparkSession.createDataFrame(nodes)), "cell"
            )
        )
        salted_rows = _salt_and_replicate(
            self.rows.join(F.broadcast(layout), "leaf"), own="part", every="lane"
        )
        salted_queries = _salt_and_replicate(
            query_cells.join(F.broadcast(layout.drop("leaf").distinct()), "cell"),
            own="lane",
            every="part",
        )
        find_matches = partial(_find_best_matches, self.dimensions, k)
        blocks = salted_rows.groupBy(*_BLOCK_KEYS).cogroup(
            salted_queries.groupBy(*_BLOCK_KEYS)
        )
        matches = blocks.applyInArrow(
            lambda row_block, query_block: find_matches(row_block, query_block),
            _MATCHES_SCHEMA,
        )
        return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")

    def _routes(self, cell_by_leaf: list[int], k: int, leaf_visits: int) -> Column:
        """Return a column listing the leaves to visit for each query ``vector``, grouped by cell."""
        tree = self.tree
        leaf_rows = self.leaf_rows.tolist()
        dimensions = self.dimensions
        route_type = pa.list_(
            pa.struct({"cell": pa.int32(), "leaves": pa.list_(pa.int32())})
        )

        def route_query(point: np.ndarray) -> list[tuple[int, list[int]]]:
            ranked_leaves = tree.best_bins(point)
            leaves = list(islice(ranked_leaves, leaf_visits))
            num_candidates = sum(leaf_rows[leaf] for leaf in leaves)
            while (
                num_candidates <= k and (leaf := next(ranked_leaves, None)) is not None
            ):
                leaves.append(leaf)
                num_candidates += leaf_rows[leaf]
            return [
                (cell, list(cell_leaves))
                for cell, cell_leaves in groupby(
                    sorted(leaves), cell_by_leaf.__getitem__
                )
            ]

        @F.arrow_udf("array<struct<cell: int, leaves: array<int>>>")
        def route_queries(values: pa.Array) -> pa.Array:
            return pa.array(
                map(route_query, _l2_normalise(_to_scaled_matrix(values, dimensions))),
                route_type,
                size=len(values),
            )

        return route_queries("vector")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index ``vectors``, calibrate and search. Each result row includes ``leaf_visits`` and ``calibrated_recall``."""
    index = VectorIndex.build(vectors, settings)
    leaf_visits, recall = index.calibrate(queries, k, target_recall)
    neighbours = index.search(queries, k, leaf_visits)
    return neighbours.withColumns(
        {"leaf_visits": F.lit(leaf_visits), "calibrated_recall": F.lit(recall)}
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    ).dropna()
    return rows.where(
        F.forall("vector", lambda x: F.abs(x) < math.inf)
        & F.exists("vector", lambda x: x != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .where(F.size("vector") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _salt_and_replicate(rows: DataFrame, own: str, every: str) -> DataFrame:
    """Salt rows by id into the ``own`` column, and replicate them for each salt of the other side in ``every``."""
    salted = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}s"))
    replicated = salted.withColumn(
        every, F.explode(F.sequence(F.lit(0), F.col(f"{every}s") - 1))
    )
    return replicated.select(
        *(
            F.col(name).alias(name)
            for name in replicated.columns
            if name not in ("parts", "lanes")
        )
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares cannot overflow. Preserves cosines."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimensions)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_best_matches(
    dimensions: int, k: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` matches as a table with ``_MATCHES_SCHEMA``.

    Only rows in the query's ``leaves`` are searched, or all rows if that column is absent.
    """
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_scaled_matrix(rows["vector"], dimensions)
    norms = np.linalg.norm(vectors, axis=1)
    query_ids, match_indices, scores = [], [], []
    for offset in range(0, len(queries) if len(rows) else 0, _QUERY_BATCH_SIZE):
        batch = queries.slice(offset, _QUERY_BATCH_SIZE)
        points = _to_scaled_matrix(batch["vector"], dimensions)
        batch_scores = (
            _masked_dot_products(_l2_normalise(points), batch, vectors, leaves) / norms
        )
        for query_id, point, approx_scores in zip(
            batch["vec_id"].to_pylist(), points, batch_scores, strict=True
        ):
            approx_scores[ids == query_id] = -np.inf
            kth_score = np.partition(approx_scores, -min(k, len(ids)))[
                -min(k, len(ids))
            ]
            shortlist = np.flatnonzero(approx_scores > kth_score - _SHORTLIST_MARGIN)
            # Rescore row by row so identical vectors score identically at any position, making ties deterministic.
            exact_scores = (vectors[shortlist] * point).sum(axis=1) / (
                norms[shortlist] * math.sqrt((point * point).sum())
            )
            top_k = np.lexsort((ids[shortlist], -exact_scores))[:k]
            query_ids += [query_id] * len(top_k)
            match_indices += shortlist[top_k].tolist()
            scores += exact_scores[top_k].tolist()
    query_id_array = pa.array(query_ids, pa.int64())
    score_array = pa.array(scores, pa.float64())
    return pa.table(
        {
            "query_id": query_id_array,
            "vec_id": ids[match_indices],
            "leaf": leaves[match_indices],
            "score": score_array,
        }
    )


def _masked_dot_products(
    points: np.ndarray, queries: pa.Table, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute query-row dot products, with -inf for leaves a query does not visit. Rows must be sorted by leaf."""
    if "leaves" not in queries.column_names:
        return points @ vectors.T
    leaves_per_query = queries["leaves"].combine_chunks()
    query_indices = pc.list_parent_indices(leaves_per_query).to_numpy()
    visited_leaves = leaves_per_query.flatten().to_numpy()
    products = np.full((len(points), len(vectors)), -np.inf)
    for leaf, start, size in zip(
        *np.unique(leaves, return_index=True, return_counts=True), strict=True
    ):
        leaf_queries = query_indices[visited_leaves == leaf]
        products[leaf_queries, start : start + size] = (
            points[leaf_queries] @ vectors[start : start + size].T
        )
    return products
