"""Single-linkage clustering on a plane: points within a radius are linked, and clusters follow links transitively.

The plane is divided into grid cells small enough that all points in a cell are linked. This reduces the problem
to finding which neighbouring cells share at least one link, then computing the connected components of the cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from mixlake.functions.geo import PlanarProjection
from mixlake.operators.frames import aggregate, with_columns, project, union_all
from mixlake.operators.joins import lookup_join
from mixlake.operators.ranking import top_n_per_group
from mixlake.session import materialize

# A link spans at most this many cells. Only forward offsets are used, so each pair of cells is compared once.
_MAX_CELL_OFFSET = 2
_FORWARD_OFFSETS = [
    (dx, dy)
    for dx in range(_MAX_CELL_OFFSET + 1)
    for dy in range(-_MAX_CELL_OFFSET, _MAX_CELL_OFFSET + 1)
    if (dx, dy) > (0, 0)
]

_SPLIT_FACTOR = 4
_TILE_GROWTH_FACTOR = 16


def with_cluster(
    points: DataFrame,
    projection: PlanarProjection,
    radius_km: float,
    sample_size: int = 16,
    tile_size: int = 256,
) -> DataFrame:
    """Add a ``cluster`` id shared by all linked rows. ``points`` needs ``x`` and ``y`` and is read more than once.

    ``sample_size`` (points per box) and ``tile_size`` (cells per tile side) bound the work per row and per task;
    they do not affect the result.
    """
    grid = _Grid(projection, radius_km)
    edges = _find_linked_cells(points.select("x", "y").distinct(), grid, sample_size)
    with_roots = lookup_join(
        with_columns(points, cell=grid.box(1)),
        _find_cell_components(with_columns(edges, tile="a"), tile_size),
        ["cell"],
    )
    return with_columns(with_roots, cluster="coalesce(root, cell)").drop("cell", "root")


class _Grid:
    """Builds SQL expressions for a grid whose cell diagonal is just under the radius. Cells subdivide into boxes."""

    def __init__(self, projection: PlanarProjection, radius_km: float) -> None:
        self.on = projection
        self.radius_km = radius_km
        self.side_km = radius_km / math.sqrt(2) * 0.999999

    def box(self, subdivisions: int) -> str:
        column = f"floor(x * {self.on.x_km / self.side_km!r}D * {subdivisions})"
        row = f"floor(y * {self.on.y_km / self.side_km!r}D * {subdivisions})"
        return f"struct({column} AS x, {row} AS y)"

    def within_reach(self, left_box: str, right_box: str, subdivisions: int) -> str:
        dx, dy = (
            f"greatest(abs({left_box}.{axis} - {right_box}.{axis}) - 1, 0)"
            for axis in "xy"
        )
        return f"hypot({dx}, {dy}) <= {self.radius_km / self.side_km * subdivisions * 1.000001!r}D"

    def any_link(self, left_points: str, right_points: str) -> str:
        within_radius = f"{self.on.km('p.x - q.x', 'p.y - q.y')} <= {self.radius_km}D"
        return (
            f"exists({left_points}, p -> exists({right_points}, q -> {within_radius}))"
        )


def _collect_box_points(
    points: DataFrame, keys: list[str], sample_size: int
) -> DataFrame:
    """Collect up to ``sample_size + 1`` points per box, flagging boxes that exceed ``sample_size`` as ``crowded``."""
    sampled = top_n_per_group(points, keys, "xxhash64(x, y), x, y", sample_size + 1)
    return aggregate(
        sampled,
        keys,
        points="collect_list(struct(x, y))",
        crowded=f"count(*) > {sample_size}",
    )


def _find_linked_cells(points: DataFrame, grid: _Grid, sample_size: int) -> DataFrame:
    """Return the pairs of cells (``a``, ``b``) that have at least one link between them.

    Two boxes are compared using a sample of their points. The pair is resolved if a link is found or the samples
    cover all points. Otherwise both boxes are subdivided, and sub-boxes within the radius are compared the same way.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(*(f"{prefix}_{column}" for column in df.columns))

    cells = _collect_box_points(
        with_columns(points, box=grid.box(1)), ["box"], sample_size
    )
    neighbours_sql = ", ".join(
        f"struct(a_box.x + {dx} AS x, a_box.y + {dy} AS y)"
        for dx, dy in _FORWARD_OFFSETS
    )
    neighbours = with_columns(
        prefix_columns(cells, "a"), b_box=f"explode(array({neighbours_sql}))"
    ).join(prefix_columns(cells, "b"), "b_box")
    pairs = with_columns(neighbours, a="a_box", b="b_box")
    subdivisions = 1
    edges = []
    while True:
        candidates = pairs.where(grid.within_reach("a_box", "b_box", subdivisions))
        evaluated = with_columns(
            candidates, linked=grid.any_link("a_points", "b_points")
        ).where("a_crowded OR b_crowded OR linked")
        evaluated = materialize(evaluated.select("a", "b", "a_box", "b_box", "linked"))
        edges.append(evaluated.where("linked").select("a", "b"))
        if evaluated.where("NOT linked").isEmpty():
            return union_all(edges).distinct()
        unresolved = evaluated.join(edges[-1], ["a", "b"], "left_anti").toDF(
            "a", "b", "a_parent", "b_parent", "linked"
        )
        parents = project(
            unresolved, parent="explode(array(a_parent, b_parent))"
        ).distinct()
        subdivided = with_columns(
            points,
            parent=grid.box(subdivisions),
            box=grid.box(subdivisions * _SPLIT_FACTOR),
        )
        boxes = _collect_box_points(
            lookup_join(subdivided, parents, ["parent"], "left_semi"),
            ["parent", "box"],
            sample_size,
        )
        pairs = unresolved.join(prefix_columns(boxes, "a"), "a_parent").join(
            prefix_columns(boxes, "b"), "b_parent"
        )
        subdivisions *= _SPLIT_FACTOR


def _find_cell_components(edges: DataFrame, tile_size: int) -> DataFrame:
    """Map each linked ``cell`` to the ``root`` cell of its connected component.

    Each edge's ``tile`` column holds a nearby cell that assigns it to a square tile. Components are computed per tile,
    over a bounded number of edges. Only border cells can also appear in a neighbouring tile, so only those are merged
    recursively in larger tiles, as edges to their roots.
    """
    coordinates = {
        f"{endpoint}{axis}": f"{endpoint}.{axis}" for endpoint in "ab" for axis in "xy"
    }
    tiled_edges = project(
        edges, **coordinates, tx=f"tile.x DIV {tile_size}", ty=f"tile.y DIV {tile_size}"
    )
    border_conditions = (
        f"({axis} - {_MAX_CELL_OFFSET}) DIV {tile_size} != ({axis} + {_MAX_CELL_OFFSET}) DIV {tile_size}"
        for axis in "xy"
    )
    components = project(
        _components_per_tile(tiled_edges),
        cell="struct(x, y)",
        root="struct(rx AS x, ry AS y)",
        tile=f"struct(tx * {tile_size} AS x, ty * {tile_size} AS y)",
        on_border=" OR ".join(border_conditions),
    )
    components = materialize(components)
    border_edges = project(components.where("on_border"), "tile", a="cell", b="root")
    if not border_edges.isEmpty():
        merged = _find_cell_components(
            border_edges, tile_size * _TILE_GROWTH_FACTOR
        ).toDF("root", "wider_root")
        components = with_columns(
            lookup_join(components, merged, ["root"]), root="coalesce(wider_root, root)"
        )
    return components.select("cell", "root").distinct()


def _components_per_tile(tiled_edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_components(edges: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([edges[["ax", "ay"]], edges[["bx", "by"]]])
        cells, cell_ids = np.unique(endpoints, axis=0, return_inverse=True)
        a, b = cell_ids.reshape(2, -1)
        root = np.arange(len(cells))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        components = pd.DataFrame(
            np.hstack([cells, cells[root]]), columns=["x", "y", "rx", "ry"]
        )
        return components.assign(tx=edges.tx.iloc[0], ty=edges.ty.iloc[0])

    return tiled_edges.groupBy("tx", "ty").applyInPandas(
        find_components, "x long, y long, rx long, ry long, tx long, ty long"
    )
