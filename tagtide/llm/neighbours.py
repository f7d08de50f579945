"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with early abandoning.

The first pass scans each query's nearest inverted lists to establish a score threshold. The second pass uses that
threshold to prune most vectors in the remaining probed lists after a few dimensions. The number of lists to probe
depends on the data, so it is calibrated by running a brute-force search on a sample of the queries.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.arrays import to_list_array, lengths_to_offsets
from tagtide.llm.dimension_scan import (
    Cell,
    Rotation,
    top_k_per_query,
    normalize_vectors,
)
from tagtide.llm.workers import Batches, map_batches
from tagtide.operators.ranking import rank_top_n_per_group
from tagtide.sources.filesystem import Location
from tagtide.sources.scratch import materialize, materialize_with_count

_KMEANS_ITERATIONS = 10
_SAMPLE_PER_LIST = 16
# Number of vectors scanned in the first pass per requested neighbour.
_FIRST_SCAN_FACTOR = 32
_ROUTING_BATCH_SIZE = 512
_HIT_SCHEMA = "row long, query_id long, vec_id long, score double"
_CELL_SCHEMA = f"cell long, list long, {Cell.SCHEMA}"
_CELLS_FOLDER = "cells"
_DESCRIPTION_FILE = "index.json"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a ``VectorIndex``.

    Centroids are fitted on at most ``sample_components`` vector components, which also bounds the broadcast size.
    A list is split into cells if it exceeds ``cell_vectors`` vectors or twice the average list size. Each task
    processes one cell and about ``tile_queries`` queries at a time.
    """

    sample_components: int = 2**22
    cell_vectors: int = 2048
    tile_queries: int = 8192
    block_dimensions: int = 16
    significance: float = 0.002
    seed: int = 0


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``id`` and ``vector`` of valid rows, plus a ``row`` id that is stable only once materialized."""
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return vectors.filter(is_valid).withColumn("row", F.monotonically_increasing_id())


def _to_matrix(table: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _sample_vectors(vectors: DataFrame, num_vectors: int, sample_size: int) -> pa.Table:
    """Sample at most ``sample_size`` rows deterministically by content hash."""
    unit_hash = F.xxhash64("id", "vector") / 2.0**64 + 0.5
    fraction = F.greatest(
        F.lit(2 * sample_size / max(num_vectors, 1)),
        vectors.agg(F.min(unit_hash)).scalar(),
    )
    return (
        vectors.filter(unit_hash <= fraction)
        .orderBy(unit_hash)
        .limit(sample_size)
        .toArrow()
    )


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROUTING_BATCH_SIZE)
        for start in range(0, count, _ROUTING_BATCH_SIZE)
    )


def _assign_nearest_lists(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            (unit_vectors[rows] @ centroids.T).argmax(axis=1)
            for rows in _batch_slices(len(unit_vectors))
        ]
    )


def _rank_lists(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -normalize_vectors(vectors)[0] @ centroids.T, axis=1, kind="stable"
    )


def _fit_centroids(sample: np.ndarray, num_vectors: int) -> np.ndarray:
    """Fit about ``sqrt(num_vectors)`` centroids with spherical k-means."""
    if not len(sample):
        return np.ones((1, sample.shape[1]), np.float32)
    points = normalize_vectors(sample)[0]
    centroids = points[
        : max(1, min(math.isqrt(num_vectors), len(points) // _SAMPLE_PER_LIST))
    ].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_nearest_lists(points, centroids), points)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])[0]
    return centroids


def _top_k_hits(hits: DataFrame, count: int) -> DataFrame:
    return rank_top_n_per_group(hits, ["row"], [F.desc("score"), "vec_id"], count)


@dataclass(frozen=True)
class _Layout:
    """Index metadata: the centroid, size and cell id range of each inverted list, and the rotation."""

    centres: np.ndarray
    sizes: np.ndarray
    first_cells: np.ndarray
    rotation: Rotation

    @classmethod
    def from_json(cls, fields: dict) -> "_Layout":
        rotation = Rotation(
            **{
                **fields["rotation"],
                "matrix": np.array(fields["rotation"]["matrix"], np.float32),
            }
        )
        counts = (np.array(fields[name], np.int64) for name in ("sizes", "first_cells"))
        return cls(np.array(fields["centres"], np.float32), *counts, rotation)

    def probed_lists(
        self, vectors: np.ndarray, min_vectors: int, probes: np.ndarray | None
    ) -> pa.ListArray:
        """Return the nearest lists covering ``min_vectors``, or the remaining lists up to rank ``probes`` if given."""
        order = _rank_lists(vectors, self.centres)
        sizes = self.sizes[order]
        in_first_pass = np.cumsum(sizes, axis=1) - sizes < min_vectors
        is_probed = (
            in_first_pass
            if probes is None
            else ~in_first_pass & (np.arange(len(self.sizes)) < probes[:, None])
        )
        is_probed &= sizes > 0
        return to_list_array(
            order[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
        )


def _lookup_by_list(values: np.ndarray) -> Column:
    return F.lit(values.astype(np.int64))[F.col("list").cast("int")]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index over the valid vectors of a table, stored as materialized cells.

    A row is excluded from both indexing and querying if its id or vector is null, or if its vector is all zeros,
    has a null or non-finite component, or differs from the most common length (ties go to the shortest).
    """

    cells: DataFrame
    layout: Broadcast
    dimensions: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns."""
        sc = df.sparkSession.sparkContext
        vectors = materialize(_select_valid_vectors(df))
        length_counts = vectors.groupBy(F.array_size("vector").alias("length")).count()
        dimensions, num_vectors = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(F.array_size("vector") == dimensions)
        sample = _sample_vectors(
            vectors, num_vectors, max(1, settings.sample_components // dimensions)
        )
        centroids = sc.broadcast(
            _fit_centroids(_to_matrix(sample, dimensions), num_vectors)
        )

        def assign_lists(batches: Batches) -> Batches:
            for batch in batches:
                list_ids = _assign_nearest_lists(
                    normalize_vectors(_to_matrix(batch, dimensions))[0], centroids.value
                )
                yield batch.append_column("list", pa.array(list_ids))

        assigned_df = materialize(
            map_batches(vectors, assign_lists, f"{vectors.schema.toDDL()}, list long")
        )
        list_sizes = np.zeros(len(centroids.value), np.int64)
        for list_id, size in assigned_df.groupBy("list").count().collect():
            list_sizes[list_id] = size
        cell_vectors = min(
            settings.cell_vectors, 2 * num_vectors // len(list_sizes) + 1
        )
        first_cells = lengths_to_offsets(-(-list_sizes // cell_vectors))
        rng = np.random.default_rng(settings.seed)
        rotation = Rotation.draw(
            dimensions, settings.block_dimensions, settings.significance, rng
        )
        layout = sc.broadcast(
            _Layout(centroids.value, list_sizes, first_cells, rotation)
        )

        def build_cell(group: pa.Table) -> pa.Table:
            cell = Cell.of(
                group["id"].to_numpy(),
                _to_matrix(group, dimensions),
                layout.value.rotation,
            )
            return pa.table(
                {
                    "cell": group["cell"][:1],
                    "list": group["list"][:1],
                    **cell.to_columns(),
                }
            )

        cell_id = _lookup_by_list(first_cells) + F.pmod(
            F.xxhash64("row"), _lookup_by_list(np.diff(first_cells))
        )
        cell_groups = assigned_df.withColumn("cell", cell_id).groupBy("cell")
        return cls(
            materialize(cell_groups.applyInArrow(build_cell, _CELL_SCHEMA)),
            layout,
            dimensions,
            settings,
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. The metadata is written last, so a partial index cannot be loaded."""
        root = Location(self.cells.sparkSession, folder)
        self.cells.write.parquet(str(root / _CELLS_FOLDER))
        metadata = {
            "settings": asdict(self.settings),
            "layout": asdict(self.layout.value),
        }
        (root / _DESCRIPTION_FILE).write_text(
            json.dumps(metadata, default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load an index written by ``save``. It returns the same search results as the original."""
        root = Location(spark, folder)
        metadata = json.loads((root / _DESCRIPTION_FILE).read_text())
        layout = _Layout.from_json(metadata["layout"])
        settings = IndexSettings(**metadata["settings"])
        cells = spark.read.schema(_CELL_SCHEMA).parquet(str(root / _CELLS_FOLDER))
        return cls(
            cells,
            spark.sparkContext.broadcast(layout),
            layout.centres.shape[1],
            settings,
        )

    def _brute_force(self, queries: pa.Table, count: int) -> pa.Table:
        """Return the exact neighbours and their ``list`` for a small query table, keyed by ``row`` index in it."""
        sc = self.cells.sparkSession.sparkContext
        broadcast_queries = sc.broadcast(
            (queries["id"].to_numpy(), _to_matrix(queries, self.dimensions))
        )

        def scan_partition(batches: Batches) -> Batches:
            query_ids, query_vectors = broadcast_queries.value
            top_k = [
                np.empty(0, dtype)
                for dtype in (np.int64, np.int64, np.float64, np.int64)
            ]
            thresholds = np.full(len(query_ids), -np.inf)
            for row in (row for batch in batches for row in batch.to_pylist()):
                cell = Cell.from_row(row)
                scores = query_vectors @ cell.vectors.T
                rows, columns = np.nonzero(
                    (scores >= thresholds[:, None]) & (query_ids[:, None] != cell.ids)
                )
                candidates = (
                    rows,
                    cell.ids[columns],
                    scores[rows, columns],
                    np.full(len(rows), row["list"]),
                )
                top_k = [np.concatenate(pair) for pair in zip(top_k, candidates)]
                selected = top_k_per_query(*top_k[:3], count)
                top_k = [values[selected] for values in top_k]
                hit_counts = np.bincount(top_k[0], minlength=len(query_ids))
                thresholds[hit_counts == count] = top_k[2][
                    np.cumsum(hit_counts)[hit_counts == count] - 1
                ]
            yield pa.record_batch(top_k, ["row", "vec_id", "score", "list"])

        partition_hits = map_batches(
            self.cells, scan_partition, "row long, vec_id long, score double, list long"
        )
        return _top_k_hits(partition_hits, count).toArrow()

    def _probes_for(self, sample: pa.Table, count: int, recall: float) -> int:
        """Return the minimum number of lists to probe to reach ``recall`` on the sampled queries."""
        ground_truth = self._brute_force(sample, count)
        centroids = self.layout.value.centres
        if recall >= 1 or not len(ground_truth):
            return len(centroids)
        list_ranks = np.argsort(
            _rank_lists(_to_matrix(sample, self.dimensions), centroids), axis=1
        )
        return (
            int(
                np.quantile(
                    list_ranks[
                        ground_truth["row"].to_numpy(), ground_truth["list"].to_numpy()
                    ],
                    recall,
                    method="higher",
                )
            )
            + 1
        )

    def _scan(
        self, queries: DataFrame, num_tiles: int, count: int, probes: int | None
    ) -> DataFrame:
        """Return each cell's top hits per probing query. Run the first pass if ``probes`` is None, else the second."""
        layout, dimensions = self.layout, self.dimensions

        def route_queries(batches: Batches) -> Batches:
            for chunk in (
                batch[rows] for batch in batches for rows in _batch_slices(len(batch))
            ):
                # A query that still has fewer than ``count`` neighbours probes all remaining lists.
                needs_full_scan = np.isinf(chunk["to_beat"].to_numpy())
                probe_limits = (
                    None
                    if probes is None
                    else np.where(needs_full_scan, len(layout.value.sizes), probes)
                )
                list_ids = layout.value.probed_lists(
                    _to_matrix(chunk, dimensions),
                    _FIRST_SCAN_FACTOR * count,
                    probe_limits,
                )
                yield chunk.append_column("lists", list_ids)

        def scan_cell(query_table: pa.Table, cell_table: pa.Table) -> pa.Table:
            rows = np.empty(0, np.int64)
            ids = np.empty(0, np.int64)
            scores = np.empty(0)
            if len(query_table):
                query_args = (
                    query_table["id"].to_numpy(),
                    _to_matrix(query_table, dimensions),
                    query_table["to_beat"].to_numpy(),
                )
                rows, ids, scores = Cell.from_row(cell_table.to_pylist()[0]).nearest(
                    *query_args, layout.value.rotation, count
                )
            query_keys = query_table.select(["row", "id"]).take(rows)
            return pa.table(
                {
                    "row": query_keys["row"],
                    "query_id": query_keys["id"],
                    "vec_id": ids,
                    "score": scores,
                }
            )

        first_cells = layout.value.first_cells
        routed_df = (
            map_batches(
                queries, route_queries, f"{queries.schema.toDDL()}, lists array<long>"
            )
            .select(*queries.columns, F.explode("lists").alias("list"))
            .withColumn(
                "cell",
                F.explode(
                    F.sequence(
                        _lookup_by_list(first_cells),
                        _lookup_by_list(first_cells[1:] - 1),
                    )
                ),
            )
            .withColumn("tile", F.pmod(F.hash("row"), F.lit(num_tiles)))
        )
        cells = self.cells.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
        )
        return (
            routed_df.groupBy("cell", "tile")
            .cogroup(cells.groupBy("cell", "tile"))
            .applyInArrow(scan_cell, _HIT_SCHEMA)
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        recall: float = 0.97,
        sample_queries: int = 256,
    ) -> DataFrame:
        """Find the approximate top ``count`` neighbours by inner product for each ``vec_id`` and ``embedding`` row.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties go to
        the lower id. Vectors with the query's own id are excluded, and if fewer than ``count`` candidates remain,
        all are returned. Duplicate rows are treated as separate vectors or queries. The number of probed lists
        is calibrated to reach ``recall`` on a sample of ``sample_queries`` queries.
        """
        queries, num_queries = materialize_with_count(
            _select_valid_vectors(queries).filter(
                F.array_size("vector") == self.dimensions
            )
        )
        num_tiles = max(1, math.ceil(num_queries / self.settings.tile_queries))
        probes = self._probes_for(
            _sample_vectors(queries, num_queries, sample_queries), count, recall
        )

        first_pass_queries = queries.withColumn("to_beat", F.lit(-math.inf))
        first_pass_hits = materialize(
            _top_k_hits(
                self._scan(first_pass_queries, num_tiles, count, probes=None), count
            )
        )
        thresholds = first_pass_hits.filter(F.col("rank") == count).select(
            "row", F.col("score").alias("to_beat")
        )
        second_pass_queries = queries.join(thresholds, "row", "left").fillna(
            {"to_beat": -math.inf}
        )
        hits = first_pass_hits.drop("rank").unionByName(
            self._scan(second_pass_queries, num_tiles, count, probes)
        )
        return _top_k_hits(hits, count).select("query_id", "rank", "vec_id", "score")
