"""Grid-based single-linkage clustering of points, without an all-pairs comparison.

The plane is divided into cells small enough that all points in a cell are neighbours, which reduces the
problem to finding which nearby cells are connected. Each cell is summarized by its bounding box and a few
sample points. These resolve nearly every cell pair; the rest are subdivided until they are resolved too.
The result is exact, and dense areas cost no more per task than sparse ones.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sqrt,
    struct,
    xxhash64,
)

from aforo.operators.components import connected_components
from aforo.operators.joins import lookup_join
from aforo.storage import materialize, materialize_and_count

SAMPLE_POINTS_PER_CELL = 16
# The cell size is the radius divided by this, so a cell's diagonal is within the radius and neighbours
# are at most two cells away.
_CELLS_PER_RADIUS = 1.5
_FORWARD_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]
_SUBDIVISION_FACTOR = 4


def proximity_clusters(
    points: DataFrame, group_col: str, id_col: str, radius: float
) -> DataFrame:
    """Cluster points by ``x`` and ``y``, adding ``cluster_id`` (the minimum ``id_col``) and ``cluster_size``.

    Only points with the same non-null ``group_col`` can be neighbours.
    """
    gridded = materialize(
        points.withColumn("node", _grid_cell(radius, 0).cast("string")), "points"
    )
    components = materialize(
        connected_components(
            _find_connected_cells(gridded, group_col, radius), group_col
        ),
        "components",
    )
    labelled = lookup_join(
        gridded, components, [group_col, "node"], salt_by=[id_col]
    ).withColumn("component", coalesce("component", "node"))
    clusters = labelled.groupBy(group_col, "component").agg(
        F.min(id_col).alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = lookup_join(
        labelled, clusters, [group_col, "component"], "inner", salt_by=[id_col]
    )
    return clustered.select(*points.columns, "cluster_id", "cluster_size")


def _grid_cell(radius: float, level: int) -> Column:
    cell_size = radius / _CELLS_PER_RADIUS
    return struct(
        *(
            floor(col(axis) / cell_size * float(_SUBDIVISION_FACTOR**level)).alias(axis)
            for axis in "xy"
        )
    )


def _find_connected_cells(
    points: DataFrame, group_col: str, radius: float
) -> DataFrame:
    """Return the pairs ``a``, ``b`` of top-level cells that have points within ``radius`` of each other."""
    edges = unresolved_pairs = None
    for level in count():
        cells = materialize(
            _summarize_cells(points, group_col, radius, level), "cell-summaries"
        )
        pairs = (
            _refine_pairs(unresolved_pairs, cells, group_col)
            if level
            else _find_candidate_pairs(cells, group_col)
        )
        pairs, n_unresolved = materialize_and_count(
            _prune_pairs(pairs, group_col, radius), "cell-pairs", only=~col("touch")
        )
        new_edges = pairs.filter("touch").select(group_col, "a", "b")
        edges = edges.union(new_edges) if level else new_edges
        unresolved_pairs = pairs.filter(~col("touch")).join(
            new_edges, [group_col, "a", "b"], "left_anti"
        )
        if not n_unresolved or (level and unresolved_pairs.isEmpty()):
            return edges
        unresolved_cells = unresolved_pairs.select(
            group_col, explode(array("cell_a", "cell_b")).alias("cell")
        ).distinct()
        gridded = points.withColumn("cell", _grid_cell(radius, level))
        points = materialize(
            lookup_join(gridded, unresolved_cells, [group_col, "cell"], "left_semi"),
            "points",
        )


def _summarize_cells(
    points: DataFrame, group_col: str, radius: float, level: int
) -> DataFrame:
    gridded = points.withColumns(
        {
            "cell": _grid_cell(radius, level),
            "parent": _grid_cell(radius, max(level - 1, 0)),
        }
    )
    bounding_boxes = gridded.groupBy(group_col, "node", "parent", "cell").agg(
        *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
        *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
        (F.count("*") <= SAMPLE_POINTS_PER_CELL).alias("all_witnessed"),
    )
    sample_window = Window.partitionBy(group_col, "cell").orderBy(xxhash64("x", "y"))
    samples = (
        gridded.withColumn("_rank", row_number().over(sample_window))
        .filter(col("_rank") <= SAMPLE_POINTS_PER_CELL)
        .groupBy(group_col, "cell")
        .agg(collect_list(struct("x", "y")).alias("witnesses"))
    )
    return bounding_boxes.join(samples, [group_col, "cell"])


def _alias_join_side(
    cells: DataFrame, group_col: str, side: str, join_key: str
) -> DataFrame:
    return cells.select(
        group_col,
        col(join_key).alias(f"cell_{side}"),
        struct(*cells.columns).alias(side),
    )


def _find_candidate_pairs(cells: DataFrame, group_col: str) -> DataFrame:
    neighbours = [
        struct((col("a.cell.x") + dx).alias("x"), (col("a.cell.y") + dy).alias("y"))
        for dx, dy in _FORWARD_OFFSETS
    ]
    probes = _alias_join_side(cells, group_col, "a", "cell").withColumn(
        "cell_b", explode(array(*neighbours))
    )
    return probes.join(
        _alias_join_side(cells, group_col, "b", "cell").hint("merge"),
        [group_col, "cell_b"],
    )


def _refine_pairs(
    unresolved_pairs: DataFrame, cells: DataFrame, group_col: str
) -> DataFrame:
    return (
        unresolved_pairs.select(group_col, "cell_a", "cell_b")
        .join(_alias_join_side(cells, group_col, "a", "parent"), [group_col, "cell_a"])
        .join(_alias_join_side(cells, group_col, "b", "parent"), [group_col, "cell_b"])
    )


def _prune_pairs(pairs: DataFrame, group_col: str, radius: float) -> DataFrame:
    """Keep the cell pairs that are known to be connected or are still unresolved."""
    a, b = col("a"), col("b")

    def within_radius(dx: Column, dy: Column) -> Column:
        return sqrt(dx * dx + dy * dy) <= radius

    def bbox_distance(axis: str) -> Column:
        min_field = f"min_{axis}"
        max_field = f"max_{axis}"
        return greatest(
            a[min_field] - b[max_field], b[min_field] - a[max_field], lit(0.0)
        )

    def has_neighbour(p: Column) -> Column:
        return exists(
            b["witnesses"], lambda q: within_radius(p["x"] - q["x"], p["y"] - q["y"])
        )

    return (
        pairs.filter(within_radius(bbox_distance("x"), bbox_distance("y")))
        .withColumn("touch", exists(a["witnesses"], has_neighbour))
        .filter(~(a["all_witnessed"] & b["all_witnessed"]) | col("touch"))
        .select(
            group_col,
            *(col(side)["node"].alias(side) for side in "ab"),
            *(col(side)["cell"].alias(f"cell_{side}") for side in "ab"),
            "touch",
        )
    )
