"""Nearest-neighbour search from points to a set of centres in planar coordinates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from mixlake.functions.geo import PlanarProjection
from mixlake.functions.literals import literal
from mixlake.operators.frames import aggregate, with_columns, project
from mixlake.operators.joins import lookup_join
from mixlake.session import IterativeMaterializer, materialize

MAX_INLINE_CENTRES = 100

_CELL_KEYS = ["cell_x", "cell_y"]
_SPLIT_FACTOR = 4


def with_nearest(
    points_df: DataFrame,
    centres_df: DataFrame,
    projection: PlanarProjection,
    max_inline_centres: int = MAX_INLINE_CENTRES,
) -> DataFrame:
    """Add each point's ``nearest`` centre and its distance ``nearest_km``, breaking ties by lowest centre name.

    Both DataFrames have double columns ``x`` and ``y``, and ``centres_df`` has a ``centre`` name column. Up to
    ``max_inline_centres`` centres are inlined in the query plan to avoid shuffling the points. Larger sets are
    first pruned with a grid. The result is empty if there are no centres.
    """
    centre_rows = sorted(
        centres_df.select("centre", "x", "y").take(max_inline_centres + 1)
    )
    if len(centre_rows) > max_inline_centres:
        return _with_nearest_by_grid(points_df, centres_df, projection)
    if not centre_rows:
        return with_columns(
            points_df.filter("false"), nearest_km="double(NULL)", nearest="string(NULL)"
        )
    name_literals = ", ".join(literal(name) for name, _, _ in centre_rows)
    distance_exprs = ", ".join(
        projection.km(f"x - {literal(x)}", f"y - {literal(y)}")
        for _, x, y in centre_rows
    )
    return with_columns(
        with_columns(points_df, _distances=f"array({distance_exprs})"),
        nearest_km="array_min(_distances)",
        nearest=f"elt(int(array_position(_distances, array_min(_distances))), {name_literals})",
    ).drop("_distances")


def _with_nearest_by_grid(
    points_df: DataFrame, centres_df: DataFrame, projection: PlanarProjection
) -> DataFrame:
    """Find the nearest centres by repeatedly subdividing a grid and pruning each cell's candidate centres.

    A centre is pruned when its minimum distance to the cell exceeds another centre's maximum distance.
    """
    locations_df = materialize(points_df.select("x", "y").distinct())
    extent_df = aggregate(
        locations_df,
        [],
        x="min(x)",
        y="min(y)",
        side="greatest(max(x) - min(x), max(y) - min(y))",
    )
    extent = extent_df.fillna(0).first()
    cell_size = extent.side + 1

    materializer = IterativeMaterializer()
    candidates_df = materializer.store(
        project(
            centres_df, "centre", centre_x="x", centre_y="y", cell_x="0L", cell_y="0L"
        )
    )
    for _ in range(math.ceil(math.log(candidates_df.count(), _SPLIT_FACTOR**2)) + 2):
        cell_size /= _SPLIT_FACTOR
        cell_exprs, offsets = {}, []
        for axis in "xy":
            cell_col = f"cell_{axis}"
            origin = literal(extent[axis])
            subcells_expr = f"explode(sequence({cell_col} * {_SPLIT_FACTOR}, {cell_col} * {_SPLIT_FACTOR} + {_SPLIT_FACTOR - 1}))"
            candidates_df = with_columns(candidates_df, **{cell_col: subcells_expr})
            cell_exprs[cell_col] = f"floor(({axis} - {origin}) / {literal(cell_size)})"
            offsets.append(
                f"abs(centre_{axis} - {origin} - ({cell_col} + 0.5D) * {literal(cell_size)})"
            )
        locations_df = with_columns(locations_df, **cell_exprs)
        half_cell_size = literal(cell_size * 0.500001)
        bounds_df = with_columns(
            candidates_df.join(
                locations_df.select(*_CELL_KEYS).distinct(), _CELL_KEYS, "left_semi"
            ),
            closest=projection.km(
                *(f"greatest({offset} - {half_cell_size}, 0)" for offset in offsets)
            ),
            farthest=projection.km(
                *(f"{offset} + {half_cell_size}" for offset in offsets)
            ),
        )
        pruned_df = lookup_join(
            bounds_df,
            aggregate(bounds_df, _CELL_KEYS, bound="min(farthest)"),
            _CELL_KEYS,
        ).filter("closest <= bound")
        candidates_df = materializer.store(
            pruned_df.select("centre", "centre_x", "centre_y", *_CELL_KEYS)
        )
    nearest_expr = f"min(struct({projection.km('x - centre_x', 'y - centre_y')} AS nearest_km, centre AS nearest))"
    nearest_df = aggregate(
        locations_df.join(candidates_df, _CELL_KEYS), ["x", "y"], best=nearest_expr
    )
    return lookup_join(
        points_df, nearest_df.select("x", "y", "best.*"), ["x", "y"], "inner"
    )
