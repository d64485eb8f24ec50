"""Exact distance joins that remain efficient on densely clustered points.

Positions are indexed in a cubic grid in Earth-centred coordinates, and each probe (query point) is
joined to the cells within its search radius. Sparse cells are compared point by point. Dense cells
are tested by bounding box: pruned if out of range, counted in bulk if fully in range, and
subdivided only if they cross the search boundary or may contain the nearest target. This avoids
pairing a probe with every point of a dense cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milieu.functions.geo import to_cartesian_km, arc_to_chord_km, haversine_km
from milieu.operators.components import with_components
from milieu.operators.joins import null_safe_join
from milieu.operators.unions import union_by_name
from milieu.runtime import checkpoint

# A cell with more distinct positions than this is split instead of being compared point by point.
CELL_CAPACITY = 64
# Each split divides the cell size by this power of two, so that cells nest exactly.
_SPLIT_FACTOR = 4
# Rounding tolerance for bounding box tests; borderline cases fall back to the exact distance.
_TOLERANCE_KM = 1e-6
_AXES = "xyz"


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    is_finite = (F.abs("lat") < math.inf) & (F.abs("lon") < math.inf)
    return points.filter(is_finite).withColumns(to_cartesian_km("lat", "lon"))


def _grid_cell(cell_size_km: float) -> Column:
    return F.expr(
        f"struct({', '.join(f'floor({a} / {cell_size_km}D) AS {a}' for a in _AXES)})"
    )


def _explode_candidate_cells(
    probes: DataFrame, radius_km: float, cell_size_km: float
) -> DataFrame:
    for a in _AXES:
        first, last = (
            f"floor(({a} {sign} {radius_km}D) / {cell_size_km}D)" for sign in "-+"
        )
        probes = probes.withColumn(
            f"cell_{a}", F.expr(f"explode(sequence({first}, {last}))")
        )
    cell = F.struct(*(F.col(f"cell_{a}").alias(a) for a in _AXES))
    return probes.withColumn("cell", cell).drop(*(f"cell_{a}" for a in _AXES))


def _bounding_boxes(indexed_targets: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return indexed_targets.groupBy(*group_keys).agg(
        F.count("*").alias("positions"),
        F.sum("targets").alias("box_targets"),
        *(
            F.expr(f"{bound}({a}) AS {bound}_{a}")
            for a in _AXES
            for bound in ("min", "max")
        ),
    )


def _box_distance(axis_template: str) -> Column:
    squares = (f"pow({axis_template.format(a=a)}, 2)" for a in _AXES)
    return F.expr(f"sqrt({' + '.join(squares)})")


def _classify_boxes(
    candidates: DataFrame, search_keys: Sequence[str], chord_km: float
) -> DataFrame:
    """Flag each in-range probe/box pair for bulk counting (``whole``) and traversal (``enter``)."""
    min_distance = (
        _box_distance("greatest(min_{a} - {a}, {a} - max_{a}, 0D)") - _TOLERANCE_KM
    )
    max_distance = (
        _box_distance("greatest({a} - min_{a}, max_{a} - {a})") + _TOLERANCE_KM
    )
    may_contain_nearest = F.col("nearest") <= F.min("farthest").over(
        Window.partitionBy(*search_keys)
    )
    return (
        candidates.withColumns({"nearest": min_distance, "farthest": max_distance})
        .filter(F.col("nearest") <= chord_km)
        .withColumn("whole", ~F.col("counted") & (F.col("farthest") <= chord_km))
        .withColumn("counted", F.expr("counted OR whole"))
        .withColumn("enter", ~F.col("counted") | may_contain_nearest)
        .select(
            *search_keys,
            *_AXES,
            "cell",
            "positions",
            "box_targets",
            "whole",
            "counted",
            "enter",
        )
    )


def _compute_pair_distances(
    candidates: DataFrame,
    indexed_targets: DataFrame,
    join_keys: Sequence[str],
    search_keys: Sequence[str],
    radius_km: float,
) -> DataFrame:
    """Compute exact distances from probes to the targets in sparse cells, keeping in-range pairs."""
    target_points = indexed_targets.withColumnsRenamed(
        {"lat": "target_lat", "lon": "target_lon"}
    ).drop(*_AXES)
    return (
        null_safe_join(candidates, target_points, join_keys)
        .withColumn(
            "distance_km", haversine_km("lat", "lon", "target_lat", "target_lon")
        )
        .filter(F.col("distance_km") <= radius_km)
        .selectExpr(
            *search_keys,
            "struct(distance_km, target_id) AS best",
            "IF(counted, 0, targets) AS targets",
        )
    )


def nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    *,
    keys: Sequence[str] = (),
    per: Sequence[str] = (),
    count: bool = False,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find the nearest target within ``radius_km`` of each distinct probe position.

    Both inputs need ``lat`` and ``lon`` and are joined on ``keys``. Ties are broken by the lowest
    ``target_id``. ``per`` groups the targets, giving one result per group. Returns
    ``keys, lat, lon, per, target_id, distance_km`` for positions with a target in range. If
    ``count`` is set, also returns the number of such targets as ``in_range``.
    """
    chord_km = arc_to_chord_km(radius_km)
    cell_size_km = 2 * (chord_km + _TOLERANCE_KM)
    group_keys = [*keys, *per]
    search_keys = [*keys, "lat", "lon", *per]
    target_positions = targets.groupBy(*group_keys, "lat", "lon").agg(
        F.min("target_id").alias("target_id"), F.count("*").alias("targets")
    )
    indexed_targets = checkpoint(
        _with_cartesian_coordinates(target_positions).withColumn(
            "cell", _grid_cell(cell_size_km)
        )
    )
    probe_positions = _with_cartesian_coordinates(
        probes.select(*keys, "lat", "lon").distinct()
    )
    candidates = _explode_candidate_cells(
        probe_positions, cell_size_km / 2, cell_size_km
    ).withColumn("counted", F.lit(not count))
    boxes = _bounding_boxes(indexed_targets, [*group_keys, "cell"])

    if boxes.filter(F.col("positions") > capacity).isEmpty():
        partial_results = [
            _compute_pair_distances(
                candidates, indexed_targets, [*keys, "cell"], search_keys, radius_km
            )
        ]
    else:
        partial_results = []
        candidates = null_safe_join(candidates, boxes, [*keys, "cell"])
        while True:
            candidates = checkpoint(_classify_boxes(candidates, search_keys, chord_km))
            should_split = (F.col("positions") > capacity) & F.lit(
                cell_size_km > _TOLERANCE_KM
            )
            to_search = candidates.filter("enter").select(
                *search_keys, *_AXES, "cell", "positions", "counted"
            )
            partial_results += [
                candidates.filter("whole").selectExpr(
                    *search_keys, "box_targets AS targets"
                ),
                _compute_pair_distances(
                    to_search.filter(~should_split),
                    indexed_targets,
                    [*group_keys, "cell"],
                    search_keys,
                    radius_km,
                ),
            ]
            to_split = (
                to_search.filter(should_split)
                .drop("positions")
                .withColumnRenamed("cell", "parent")
            )
            if to_split.isEmpty():
                break
            cell_size_km /= _SPLIT_FACTOR
            indexed_targets = checkpoint(
                indexed_targets.drop("parent")
                .withColumnRenamed("cell", "parent")
                .join(
                    to_split.select(*group_keys, "parent").distinct(),
                    [*group_keys, "parent"],
                    "left_semi",
                )
                .withColumn("cell", _grid_cell(cell_size_km))
            )
            child_boxes = _bounding_boxes(
                indexed_targets, [*group_keys, "parent", "cell"]
            )
            candidates = null_safe_join(to_split, child_boxes, [*group_keys, "parent"])

    return (
        union_by_name(partial_results)
        .groupBy(*search_keys)
        .agg(F.min("best").alias("best"), F.sum("targets").alias("in_range"))
        .select(
            *search_keys,
            "best.target_id",
            "best.distance_km",
            *(["in_range"] if count else []),
        )
    )


def with_zones(
    points: DataFrame,
    id_column: str,
    radius_km: float,
    *,
    keys: Sequence[str] = (),
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Add ``zone_id, zone_size`` using single-linkage clustering with threshold ``radius_km``.

    The cell diagonal equals the radius, so all points in a cell are connected. The graph therefore
    has one node per cell and an edge wherever a point is in range of another cell, rather than one
    edge per pair of points.
    """
    cell_size_km = (arc_to_chord_km(radius_km) - _TOLERANCE_KM) / math.sqrt(3)
    indexed_points = checkpoint(
        _with_cartesian_coordinates(points)
        .withColumn("cell", _grid_cell(cell_size_km))
        .drop(*_AXES)
    )
    nodes = indexed_points.groupBy(*keys, "cell").agg(F.min(id_column).alias("node"))
    node_points = checkpoint(
        null_safe_join(indexed_points, nodes, [*keys, "cell"]).drop("cell")
    )
    positions = node_points.select(*keys, "lat", "lon", "node").distinct()
    targets = node_points.selectExpr(
        *keys, "lat", "lon", "node AS other", "node AS target_id"
    )
    neighbors = nearest_within(
        positions, targets, radius_km, keys=keys, per=["other"], capacity=capacity
    )
    edges = positions.join(neighbors, [*keys, "lat", "lon"])
    return (
        with_components(node_points, edges, keys)
        .withColumnsRenamed({"component": "zone_id", "component_size": "zone_size"})
        .drop("node")
    )
