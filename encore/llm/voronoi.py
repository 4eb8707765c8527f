"""Exact set similarity self-join in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells. If two sets within distance r lie in different cells, the triangle
inequality puts each at most 2r farther from the other's pivot than from its own. Each set is therefore replicated to
every earlier cell whose 2r window contains it, and the cells are partitioned recursively (Jacox and Samet, "Metric
Space Similarity Joins", 2008). Two sets that are both replicas at the same level are not compared, so each matching
pair is found exactly once.

Pivots cannot split a dense cluster of near duplicates. However, the sets within r/2 of its centre (the core) all match
each other and only need to be counted. Pairs involving the other sets (the rim) are compared in tiles of bounded size,
and each tile emits one row per set rather than one per pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.batches import changes
from encore.operators.joins import Lookup, join_lookup, union_by_name
from encore.operators.ranking import top_n_per_group
from encore.sources.scratch import Store

_NUM_PIVOTS = 8

# A cell that retains more than this fraction of its parent region is not partitioned again.
_PROGRESS_THRESHOLD = 0.9

# Each level uses one bit of the ``guest`` bitmask column to mark replicas.
_MAX_LEVELS = 62

_CHUNK_ELEMENTS = 500_000
_MATRIX_CELLS = 2**22
_TOLERANCE = 1e-9
_MEMBER_COLUMNS = ("region", "node", "copies", "shingles", "guest")


def voronoi_join(
    sets: DataFrame,
    threshold_pct: int,
    max_region_size: int,
    chunk_size: int,
    store: Store,
) -> DataFrame:
    """Match sets within each ``region`` whose Jaccard similarity is at least ``threshold_pct`` percent.

    Each row of ``sets`` also has a unique ``node``, its number of ``copies`` and its distinct ``shingles``. Returns
    rows of ``node``, ``links`` and ``root``. A node's ``links`` sum to the total copies of all its matches, and the
    (node, root) edges form the same connected components as the matching pairs.
    """
    members = sets.withColumns(
        {"guest": F.lit(0).cast("long"), "parent": F.lit(None).cast("string")}
    )
    small_regions, large_regions = [], []
    for level in range(_MAX_LEVELS + 1):
        regions = store(
            _plan_regions(members, level, max_region_size, chunk_size), "regions"
        )
        planned = Lookup(regions).attach(members, ["region"])
        steps = set(regions.agg(F.collect_set("step")).first()[0])
        small_regions.append(
            planned.filter("step = 'compare'").select(*_MEMBER_COLUMNS)
        )
        if "tile" in steps:
            large_regions.append(
                planned.filter("step = 'tile'").select(*_MEMBER_COLUMNS)
            )
        if "divide" not in steps:
            break
        members = store(
            _partition_by_pivot(
                planned.filter("step = 'divide'"), level, 1 - threshold_pct / 100
            ),
            "regions",
        )

    tiles = [
        union_by_name(small_regions).withColumns(
            dict.fromkeys(("chunk", "low", "high"), F.lit(0))
        )
    ]
    core_links = []
    if large_regions:
        clusters = store(
            _with_core_flag(
                union_by_name(large_regions), 1 - threshold_pct / 100, store
            ),
            "clusters",
        )
        clusters = Lookup(
            store(_plan_clusters(clusters, chunk_size), "clusters")
        ).attach(clusters, ["region"])
        tiles.append(_replicate_to_tiles(clusters))
        core_links.append(
            clusters.filter("in_core").selectExpr(
                "node", "core_copies - copies AS links", "root"
            )
        )

    def join(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold_pct)

    tile_links = (
        union_by_name(tiles)
        .groupBy("region", "low", "high")
        .applyInArrow(join, "node long, links long, root long")
    )
    return union_by_name([tile_links, *core_links])


def _plan_regions(
    members: DataFrame, level: int, max_region_size: int, chunk_size: int
) -> DataFrame:
    """Choose each region's next ``step``: 'divide' it by pivots, 'compare' its sets directly, or 'tile' it."""
    non_replica_count = F.count_if(F.col("guest") < 2 ** max(level - 1, 0)).alias(
        "residents"
    )
    num_chunks = _chunk_count(F.lit(True), chunk_size).alias("chunks")
    sizes = members.groupBy("parent", "region").agg(
        F.count("*").alias("sets"), non_replica_count, num_chunks
    )
    num_sets = F.col("sets")
    has_shrunk = (
        num_sets
        <= _PROGRESS_THRESHOLD * F.sum("residents").over(Window.partitionBy("parent"))
        if level
        else F.lit(True)
    )
    step = F.when(
        (num_sets > max_region_size) & has_shrunk & F.lit(level < _MAX_LEVELS), "divide"
    )
    return sizes.select(
        "region",
        step.when(F.col("chunks") <= 2, "compare").otherwise("tile").alias("step"),
    )


def _chunk_count(condition: Column, chunk_size: int) -> Column:
    """Return the number of chunks needed for a group's sets that match ``condition``. A tile holds two chunks."""
    num_sets = F.count_if(condition)
    num_elements = F.sum(F.when(condition, F.size("shingles")))
    return F.least(
        num_sets,
        F.ceil(F.greatest(num_sets / chunk_size, num_elements / _CHUNK_ELEMENTS)),
    )


def _distance(left: Column, right: Column) -> Column:
    return 2 - (F.size(left) + F.size(right)) / F.size(F.array_union(left, right))


def _partition_by_pivot(members: DataFrame, level: int, radius: float) -> DataFrame:
    """Assign each set to its nearest pivot's cell and replicate it to the earlier cells whose window contains it."""

    # Keep pivots far apart: the window between two close pivots would contain both cells entirely.
    def append_if_distant(selected: Column, candidate: Column) -> Column:
        is_close = F.exists(
            selected, lambda pivot: _distance(pivot, candidate) < 0.5 + radius
        )
        return F.when(is_close, selected).otherwise(F.array_append(selected, candidate))

    sampled = top_n_per_group(
        members,
        ["region"],
        [F.xxhash64("node", F.lit(level)), F.col("node")],
        _NUM_PIVOTS,
        "rank",
    )
    candidates = F.array_sort(F.collect_list(F.struct("rank", "shingles")))["shingles"]
    pivots = F.aggregate(
        candidates, F.array().cast("array<array<long>>"), append_if_distant
    ).alias("pivots")

    min_distance = F.array_min("distances")
    cell = F.col("cell")
    nearest_cell = F.col("home")
    return (
        join_lookup(members, sampled.groupBy("region").agg(pivots), ["region"])
        .withColumn(
            "distances",
            F.transform("pivots", lambda pivot: _distance(F.col("shingles"), pivot)),
        )
        .select(
            *_MEMBER_COLUMNS,
            "distances",
            F.posexplode("distances").alias("cell", "distance"),
        )
        .withColumn("home", F.array_position("distances", min_distance) - 1)
        .filter(
            (cell <= nearest_cell)
            & (F.col("distance") - min_distance <= 2 * radius + _TOLERANCE)
        )
        .withColumns(
            {
                "parent": F.col("region"),
                "region": F.concat_ws("/", "region", cell),
                "guest": F.col("guest")
                + F.when(cell == nearest_cell, 0).otherwise(2**level),
            }
        )
        .select(*_MEMBER_COLUMNS, "parent")
    )


def _with_core_flag(members: DataFrame, radius: float, store: Store) -> DataFrame:
    """Add ``in_core``: true for non-replica sets within half the radius of the centre (the majority shingles)."""
    sizes = Lookup(
        store(members.groupBy("region").agg(F.count("*").alias("sets")), "centres")
    )
    postings = sizes.attach(members, ["region"]).select(
        "region", "sets", F.explode("shingles").alias("shingle")
    )
    majority = (
        postings.groupBy("region", "sets", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("sets"))
    )
    centres = Lookup(
        store(
            majority.groupBy("region").agg(F.collect_list("shingle").alias("centre")),
            "centres",
        )
    )
    is_close = F.col("centre").isNotNull() & (
        _distance(F.col("shingles"), F.col("centre")) < radius / 2 - _TOLERANCE
    )
    in_core = (is_close & (F.col("guest") == 0)).alias("in_core")
    return centres.attach(members, ["region"], "left").select(*_MEMBER_COLUMNS, in_core)


def _plan_clusters(members: DataFrame, chunk_size: int) -> DataFrame:
    in_core = F.col("in_core")
    return members.groupBy("region").agg(
        _chunk_count(~in_core, chunk_size).alias("rim_chunks"),
        _chunk_count(in_core, chunk_size).alias("core_chunks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("node"))).alias("root"),
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each set to every (``low``, ``high``) chunk pair that includes its chunk, except core-core pairs."""
    rim_chunks, core_chunks, in_core, chunk, other = map(
        F.col, ("rim_chunks", "core_chunks", "in_core", "chunk", "other")
    )
    node_hash = F.xxhash64("node")
    return (
        members.withColumn(
            "chunk",
            F.when(in_core, rim_chunks + F.pmod(node_hash, core_chunks)).otherwise(
                F.pmod(node_hash, rim_chunks)
            ),
        )
        .filter(rim_chunks > 0)
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_core, rim_chunks).otherwise(rim_chunks + core_chunks) - 1,
                )
            ),
        )
        .select(
            *_MEMBER_COLUMNS,
            chunk,
            F.least(chunk, other).alias("low"),
            F.greatest(chunk, other).alias("high"),
        )
    )


def _join_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Compare sets pairwise across a tile's two chunks, or within the chunk if there is only one."""
    tile = tile.sort_by("node")
    nodes, copies, replica_mask, chunk = (
        tile[name].to_numpy() for name in ("node", "copies", "guest", "chunk")
    )
    sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    intersections = _intersection_sizes(sets)

    adjacency = (100 + threshold_pct) * intersections >= threshold_pct * (
        sizes[:, None] + sizes
    )
    adjacency &= (replica_mask[:, None] & replica_mask) == 0
    adjacency &= (
        nodes[:, None] != nodes
        if tile["low"][0] == tile["high"][0]
        else chunk[:, None] != chunk
    )
    roots = np.arange(len(tile), dtype=np.int32)
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return pa.table(
        {"node": nodes, "links": adjacency @ copies, "root": nodes[roots]}
    ).filter(adjacency.any(axis=1))


def _intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by blockwise products of the membership matrix."""
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    is_new = changes(elements[order])
    is_shared = ~(is_new & np.roll(is_new, -1))
    rows = pc.list_parent_indices(sets).to_numpy()[order[is_shared]]
    columns = np.cumsum(is_new[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    block_width = max(_MATRIX_CELLS // len(sets), 1)
    splits = np.flatnonzero(changes(columns // block_width))[1:]
    for block_rows, block_columns in zip(
        np.split(rows, splits), np.split(columns % block_width, splits)
    ):
        block = np.zeros((len(sets), block_columns.max(initial=0) + 1), np.float32)
        block[block_rows, block_columns] = 1
        intersections += block @ block.T
    return intersections
