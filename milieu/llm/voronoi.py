"""Connect sets that are close in Jaccard distance, using recursive pivot partitioning.

One minus the Jaccard similarity is a metric, so the approach of Das Sarma et al., "ClusterJoin"
(2014), applies. Pivots partition a region into Voronoi cells. By the triangle inequality, only
points near a boundary can have a match across it, so only those are replicated to the neighboring
cell. Cells are split recursively: across the cluster while they are too large for one task, then
locally. Every edge is verified with exact integer arithmetic.

Only connectivity is needed, so points already known to be connected are never compared. This
avoids quadratic cost on large groups of near-duplicates, which no pivot can split.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milieu.llm.arrays import from_binary_array, lengths_to_offsets, concat_ranges
from milieu.llm.stages import (
    BatchIterator,
    join_blocks,
    map_groups,
    settle,
    replicate_for_salts,
)
from milieu.operators.joins import null_safe_join

_NUM_PIVOTS = 8
_NUM_PIVOT_CANDIDATES = 32
# Maximum radius of a cell around its pivot. Unrelated texts are at distance 1 from everything, so
# they would fall on every boundary; they are assigned to an outer cell instead.
_MAX_PIVOT_DISTANCE = 0.5
_EPSILON = 1e-9
# Fixed per-point overhead added to the element count; it bounds the number of small sets per task.
_POINT_WEIGHT = 256
_POINT_COLUMNS = ("node", "size", "elements", "centrality")


class _SetCollection(NamedTuple):
    """Sets with dense element ids. ``sizes`` also counts elements that are unique to one set."""

    sizes: np.ndarray
    elements: np.ndarray
    offsets: np.ndarray
    universe: int

    @classmethod
    def of(cls, points: pa.RecordBatch) -> _SetCollection:
        hashes, offsets = from_binary_array(points["elements"], np.uint64)
        unique_hashes, elements = np.unique(hashes, return_inverse=True)
        return cls(points["size"].to_numpy(), elements, offsets, len(unique_hashes))

    def take(self, indices: np.ndarray) -> _SetCollection:
        lengths = np.diff(self.offsets)[indices]
        elements = self.elements[concat_ranges(self.offsets[indices], lengths)]
        return _SetCollection(
            self.sizes[indices], elements, lengths_to_offsets(lengths), self.universe
        )

    def compare(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sizes of each set's intersection and union with the set at index ``pivot``."""
        in_pivot = np.zeros(self.universe, bool)
        in_pivot[self.elements[self.offsets[pivot] : self.offsets[pivot + 1]]] = True
        intersection = np.add.reduceat(
            in_pivot[self.elements], self.offsets[:-1], dtype=np.int64
        )
        return intersection, self.sizes + self.sizes[pivot] - intersection


def assign_overlapping_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Convert pivot-by-point distances to a cell-by-point membership mask, with the outer cell last.

    Two points within ``radius`` always share a cell. Suppose ``x`` has home pivot ``p`` and ``y``
    belongs to a later cell. Then ``d(y, p) <= d(x, p) + radius``, and ``d(x, p)`` exceeds neither
    ``_MAX_PIVOT_DISTANCE`` nor ``d(y, pivot of y) + radius``. So ``y`` is replicated to the earlier
    cells whose pivots are within that bound.
    """
    distances = np.vstack([distances, np.full(distances.shape[1], _MAX_PIVOT_DISTANCE)])
    home_cells = distances.argmin(axis=0)
    max_distance = (
        np.minimum(distances.min(axis=0) + radius, _MAX_PIVOT_DISTANCE)
        + radius
        + _EPSILON
    )
    cells = np.arange(len(distances))[:, None]
    return (cells == home_cells) | (cells < home_cells) & (distances <= max_distance)


def _split_by_pivots(
    sets: _SetCollection, members: np.ndarray, labels: np.ndarray, percent: int
) -> list[np.ndarray]:
    """Merge a few pivots' labels with those of their matches, and return the cells left to join."""
    min_distances = np.full(len(members), np.inf)
    remaining = np.ones(len(members), bool)
    pivot_distances = []
    for _ in range(_NUM_PIVOTS):
        member_labels = labels[members]
        if (
            len(remaining_labels := member_labels[remaining]) < 2
            or (remaining_labels == remaining_labels[0]).all()
        ):
            return []
        candidates = np.flatnonzero(
            remaining & (member_labels != np.bincount(remaining_labels).argmax())
        )
        pivot = candidates[min_distances[candidates].argmax()]
        intersection, union = sets.compare(pivot)
        matched_labels = np.append(
            member_labels[100 * intersection >= percent * union], member_labels[pivot]
        )
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
        if min_distances[pivot] > _MAX_PIVOT_DISTANCE:
            pivot_distances.append(1 - intersection / union)
        min_distances = np.minimum(min_distances, 1 - intersection / union)
        remaining[pivot] = False
    cells = (
        assign_overlapping_cells(np.array(pivot_distances), 1 - percent / 100)
        & remaining
    )
    reduces_pairs = (cells.sum(axis=1) ** 2).sum() < remaining.sum() ** 2
    return [
        members[cell]
        for cell in (cells if reduces_pairs else [remaining])
        if cell.sum() > 1
    ]


def _local_similarity_join(batches: BatchIterator, percent: int) -> BatchIterator:
    """Link each point to its component's root (``other``). ``core`` points start out connected."""
    points = pa.concat_batches(list(batches)).sort_by([("core", "descending")])
    sets = _SetCollection.of(points)
    core_size = points["core"].true_count
    labels = np.arange(len(points))
    labels[:core_size] = 0
    regions = [np.arange(len(points))]
    while regions:
        members = regions.pop()
        regions += _split_by_pivots(sets.take(members), members, labels, percent)
    yield (
        points.select(["region", "node"])
        .append_column("other", points["node"].take(labels))
        .append_column("core", pa.array(labels < min(core_size, 1)))
        .slice(core_size)
    )


def _similarity_join_by(
    points: DataFrame, group_key: Column, percent: int
) -> DataFrame:
    keyed_points = points.select(
        group_key.alias("place"), "region", "node", "size", "elements", "core"
    )
    schema = "region long, node long, other long, core boolean"
    return map_groups(
        keyed_points, "place", partial(_local_similarity_join, percent=percent), schema
    )


def _assign_cells(
    sample: pa.RecordBatch, batches: BatchIterator, percent: int
) -> BatchIterator:
    candidates = pa.RecordBatch.from_struct_array(sample["candidates"].flatten())
    sets = _SetCollection.of(candidates)
    min_distances = np.full(len(candidates), np.inf)
    pivot_indices = []
    while (
        len(pivot_indices) < _NUM_PIVOTS and min_distances.max() > _MAX_PIVOT_DISTANCE
    ):
        pivot_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, 1 - np.divide(*sets.compare(pivot_indices[-1]))
        )
        min_distances[pivot_indices] = 0
    pivots = candidates.take(pivot_indices).select(["size", "elements"])
    for batch in batches:
        sets = _SetCollection.of(
            pa.concat_batches([pivots, batch.select(["size", "elements"])])
        )
        distances = np.array(
            [1 - np.divide(*sets.compare(p)) for p in range(len(pivots))]
        )
        cell_masks = assign_overlapping_cells(
            distances[:, len(pivots) :], 1 - percent / 100
        )
        for cell, mask in enumerate(cell_masks):
            cell_points = batch.select(["region", "weight", *_POINT_COLUMNS]).filter(
                mask
            )
            yield cell_points.append_column("cell", pa.repeat(cell, len(cell_points)))


def _salt(salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(salt_count_col))


def _top_n_per_region(points: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("region").orderBy(*order_by))
    return points.withColumn("rank", rank).filter(F.col("rank") <= n).drop("rank")


def _split_regions(points: DataFrame, percent: int) -> DataFrame:
    """Split each region into cells around pivots chosen from a sample of its points."""
    candidates = F.sort_array(F.collect_list(F.struct("node", "size", "elements")))
    samples = (
        _top_n_per_region(points, _NUM_PIVOT_CANDIDATES, F.xxhash64("region", "node"))
        .groupBy("region", "lanes")
        .agg(candidates.alias("candidates"))
    )
    join_key = F.xxhash64("region", "lane").alias("place")
    assigned = join_blocks(
        replicate_for_salts(samples, "lanes").select(join_key, "candidates"),
        points.withColumn("lane", _salt("lanes")).select(
            join_key, "region", "weight", *_POINT_COLUMNS
        ),
        "place",
        partial(_assign_cells, percent=percent),
        points.select(
            "region", "weight", *_POINT_COLUMNS, F.col("region").alias("cell")
        ).schema,
    )
    return assigned.selectExpr(
        "xxhash64(region, cell) AS region", "weight AS before", *_POINT_COLUMNS
    )


def _with_salt_counts(points: DataFrame, task_weight: int) -> DataFrame:
    weight = F.expr(f"sum(octet_length(elements) div 8 + {_POINT_WEIGHT})")
    region_weights = points.groupBy("region").agg(weight.alias("weight"))
    return region_weights.withColumn("lanes", F.ceil(F.col("weight") / task_weight))


def _join_skewed_regions(
    points: DataFrame, percent: int, task_weight: int
) -> DataFrame:
    """Self-join skewed regions that pivots fail to split, in salted blocks that each fit one task.

    The region's most central point is first replicated to every block; the points that connect to
    it there form the core. The remaining outliers are then compared against every block. Core
    points are never compared with each other.
    """
    hubs = _top_n_per_region(points, 1, F.desc("centrality"), "node").withColumn(
        "core", F.lit(True)
    )
    salted = points.withColumns({"lane": _salt("lanes"), "core": F.lit(False)})
    with_hubs = salted.unionByName(replicate_for_salts(hubs, "lanes"))
    intra_block_edges = settle(
        _similarity_join_by(with_hubs, F.xxhash64("region", "lane"), percent)
    )

    classified = salted.drop("core").join(
        intra_block_edges.drop("other"), ["region", "node"]
    )
    outlier_salt_counts = _with_salt_counts(classified.filter("NOT core"), task_weight)
    classified = null_safe_join(
        classified,
        outlier_salt_counts.selectExpr("region", "lanes AS stray_lanes"),
        ["region"],
    )
    outliers = classified.filter("NOT core").withColumn(
        "stray_lane", _salt("stray_lanes")
    )
    outlier_replicas = replicate_for_salts(outliers, "lanes").filter(
        F.col("lane") != _salt("lanes")
    )
    cross_block_points = replicate_for_salts(
        classified, "stray_lanes", "stray_lane"
    ).unionByName(outlier_replicas)
    cross_block_edges = _similarity_join_by(
        cross_block_points, F.xxhash64("region", "lane", "stray_lane"), percent
    )
    return intra_block_edges.unionByName(cross_block_edges)


def find_spanning_edges(points: DataFrame, percent: int, task_weight: int) -> DataFrame:
    """Return ``node``-``other`` edges spanning the connected components of each ``region``.

    Two points are adjacent when their Jaccard similarity is at least ``percent``. Each point has a
    set ``size``, its ``elements`` as packed 64-bit hashes (those unique to the point may be
    omitted), and a ``centrality`` that is high if many points are similar to it. A task holds about
    ``task_weight`` elements at a time.
    """
    points = points.withColumn("before", F.lit(None).cast("long"))
    edge_dfs = []
    while True:
        points = settle(
            null_safe_join(points, _with_salt_counts(points, task_weight), ["region"])
        )
        small_regions = points.filter("lanes = 1").withColumn("core", F.lit(False))
        edge_dfs.append(_similarity_join_by(small_regions, F.col("region"), percent))
        is_skewed = F.expr("coalesce(weight > 0.75 * before, false)")
        large_regions = points.filter("lanes > 1")
        if not large_regions.filter(is_skewed).isEmpty():
            edge_dfs.append(
                _join_skewed_regions(
                    large_regions.filter(is_skewed), percent, task_weight
                )
            )
        if large_regions.filter(~is_skewed).isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs).select("node", "other")
        points = settle(_split_regions(large_regions.filter(~is_skewed), percent))
