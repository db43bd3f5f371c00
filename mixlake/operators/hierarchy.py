"""Root resolution for parent-child hierarchies that may be deep or contain dangling references or cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.operators.frames import project, filter_not_null
from mixlake.operators.joins import lookup_join
from mixlake.session import IterativeMaterializer


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` with a ``parent``; both are null if its path has a cycle.

    ``edges_df`` has one row per node. Each pointer jump doubles the distance covered, so at two jumps per
    iteration a chain of a million edges takes ten iterations. Every iteration resolves at least one node while
    any unresolved node can reach a root, so no progress means that all remaining paths lead into cycles.
    """
    materializer = IterativeMaterializer()
    paths_df = materializer.store(
        project(
            filter_not_null(edges_df, "parent"),
            "node",
            top="parent",
            depth="1L",
            is_home="false",
        )
    )
    previous_count = None
    unresolved_count = paths_df.count()
    while unresolved_count not in (0, previous_count):
        paths_df = materializer.store(_jump_pointers(_jump_pointers(paths_df)))
        previous_count = unresolved_count
        unresolved_count = paths_df.filter("NOT is_home").count()
    return project(
        paths_df,
        "node",
        root="if(is_home, top, NULL)",
        depth="if(is_home, depth, NULL)",
    )


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    next_hop_df = project(
        paths_df, top="node", next_top="top", next_depth="depth", next_is_home="is_home"
    )
    advanced_df = project(
        lookup_join(paths_df.filter("NOT is_home"), next_hop_df, ["top"]),
        "node",
        top="coalesce(next_top, top)",
        depth="depth + coalesce(next_depth, 0)",
        is_home="coalesce(next_is_home, true)",
    )
    return advanced_df.union(paths_df.filter("is_home"))
