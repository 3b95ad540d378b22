"""An exact similarity join in the metric space of Jaccard distance.

Based on Quickjoin (Jacox and Samet, 2008) and its distributed variant (Silva and Reed, 2012). Pivots
partition a region into Voronoi cells, members near a boundary are replicated across it, and each cell
becomes a region at the next level. Spark repeats this until a region fits in one task, where
``voronoi.Region`` takes over.

Pivots cannot split a region whose members are all close together. In that case, members linked to the
most central pivot need not be compared with each other. The rest are compared with all members in
block pairs of bounded size, so no match is missed.
"""

from fractions import Fraction
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daybars.llm.groups import with_group_aggregates
from daybars.llm.tasks import Batches, map_batches
from daybars.llm.voronoi import NUM_PIVOTS, EPSILON, MAX_SPLIT_COST_RATIO, Region
from daybars.operators.skew import broadcast_if_small
from daybars.sources.scratch import Store

# Maximum region load per task, in shingles. Each member adds ``MEMBER_OVERHEAD`` to its shingle count.
REGION_CAPACITY = 2_000_000
MEMBER_OVERHEAD = 100
ASSIGNMENT_COLUMNS = ("region", "node", "size", "centrality")


def with_region_loads(assignments: DataFrame) -> DataFrame:
    """Add the region's total ``load`` to each region assignment (see ``neighbourhoods``)."""
    return with_group_aggregates(
        assignments.select(*ASSIGNMENT_COLUMNS),
        "region",
        "node",
        load=(F.sum, _member_load()),
    )


def find_spanning_edges(
    assignments: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    capacity: int,
    store: Store,
) -> DataFrame:
    """Return edges that form the same connected components as all similar pairs within the regions.

    ``assignments`` comes from ``with_region_loads``, and ``shingle_sets`` holds the ``shingles`` of each ``node``.
    """
    edges, leaves = [], []
    while True:
        leaves.append(
            assignments.filter(col("load") <= capacity).select(
                "region", "node", col("node").alias("label")
            )
        )
        oversized = assignments.filter(col("load") > capacity)
        if oversized.isEmpty():
            break
        pivot_matches = store(_measure(oversized, shingle_sets, threshold, capacity))
        edges.append(
            pivot_matches.select("node", explode("linked.node").alias("label"))
        )
        cells = pivot_matches.withColumn("cell", explode("cells"))
        cell_loads = cells.groupBy("region", "load", "cell").agg(
            (F.sum(_member_load()) / col("load")).alias("share")
        )
        split_costs = cell_loads.groupBy("region").agg(
            F.sum(F.pow("share", 2)).alias("pairs_left")
        )
        splittable = store(
            split_costs.filter(col("pairs_left") <= MAX_SPLIT_COST_RATIO)
        )
        split_regions = broadcast_if_small(splittable, splittable)
        leaves.append(
            _build_block_pairs(
                pivot_matches.join(split_regions, "region", "left_anti"), capacity
            )
        )
        assignments = store(
            with_region_loads(
                cells.join(split_regions, "region").withColumn(
                    "region", xxhash64("region", "cell")
                )
            )
        )

    leaf_assignments = store(reduce(DataFrame.unionByName, leaves))
    members = shingle_sets.join(
        broadcast_if_small(leaf_assignments, leaf_assignments), "node"
    )
    by_region = members.repartition("region").sortWithinPartitions(
        "region", xxhash64("node")
    )
    edges.append(
        map_batches(
            by_region,
            partial(_join_regions, threshold=threshold),
            "node long, label long",
        )
    )
    return reduce(DataFrame.unionByName, edges).filter("node != label").distinct()


def _measure(
    assignments: DataFrame, shingle_sets: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Add each member's ``cells`` (using the same rule as ``assign_voronoi_cells``) and its ``linked`` pivots."""
    slot = pmod(xxhash64("region", "node"), lit(NUM_PIVOTS))
    num_parts = ceil(col("load") * NUM_PIVOTS / capacity)
    pivot_nodes = assignments.groupBy("region", "load", slot).agg(
        F.max(struct("centrality", "node")).alias("pivot")
    )
    pivots = (
        shingle_sets.join(pivot_nodes.select("region", "load", "pivot.*"), "node")
        .groupBy("region", "load")
        .agg(
            sort_array(collect_list(struct("centrality", "node", "shingles"))).alias(
                "pivots"
            )
        )
        .select(
            "region", "pivots", explode(sequence(lit(0), num_parts - 1)).alias("part")
        )
    )
    members = assignments.join(shingle_sets, "node").withColumn(
        "part", pmod(xxhash64("node"), num_parts)
    )

    def compute_overlap(pivot: Column) -> Column:
        intersection_size = size(array_intersect("shingles", pivot["shingles"])).cast(
            "long"
        )
        size_sum = col("size") + size(pivot["shingles"])
        return struct(
            pivot.dropFields("shingles").alias("pivot"),
            intersection_size.alias("common"),
            size_sum.alias("both"),
        )

    def meets_threshold(pair: Column) -> Column:
        return (
            pair["common"] * threshold.denominator
            >= (pair["both"] - pair["common"]) * threshold.numerator
        )

    def belongs_to_cell(cell: Column) -> Column:
        min_distance = array_min("distances")
        in_window = element_at("distances", cell) <= min_distance + 2 * (
            1 - float(threshold) + EPSILON
        )
        return in_window & (cell >= array_position("distances", min_distance))

    return (
        members.join(pivots, ["region", "part"])
        .withColumn("pairs", transform("pivots", compute_overlap))
        .withColumn(
            "distances",
            transform(
                "pairs", lambda pair: 1 - pair.common / (pair.both - pair.common)
            ),
        )
        .withColumn(
            "cells", F.filter(sequence(lit(1), size("distances")), belongs_to_cell)
        )
        .select(
            *ASSIGNMENT_COLUMNS,
            "load",
            "cells",
            F.filter("pairs", meets_threshold)["pivot"].alias("linked"),
        )
    )


def _build_block_pairs(pivot_matches: DataFrame, capacity: int) -> DataFrame:
    """Split regions into blocks and create a region per block pair, skipping pairs known to be connected."""
    with_hubs = pivot_matches.withColumn(
        "hub", F.max(array_max("linked")).over(Window.partitionBy("node"))
    )
    in_core = col("hub").isNotNull() & (col("hub") == col("main_hub"))
    with_main_hub = with_group_aggregates(
        with_hubs, "region", "node", main_hub=(F.max, "hub")
    )
    with_outer_load = with_group_aggregates(
        with_main_hub,
        "region",
        "node",
        outer_load=(F.sum, when(in_core, 0).otherwise(_member_load())),
    )

    outer_blocks = ceil(2 * col("outer_load") / capacity)
    core_blocks = ceil(2 * (col("load") - col("outer_load")) / capacity)
    node_hash = xxhash64("node", "region")
    block = when(in_core, outer_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    partner_blocks = sequence(
        lit(0), outer_blocks + when(in_core, 0).otherwise(core_blocks) - 1
    )
    block_pairs = (
        with_outer_load.filter("outer_load > 0")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
    )
    return block_pairs.filter("block != partner").select(
        xxhash64(
            "region", least("block", "partner"), greatest("block", "partner")
        ).alias("region"),
        "node",
        coalesce("hub.node", "node").alias("label"),
    )


def _join_regions(batches: Batches, threshold: Fraction) -> Batches:
    def iter_rows(batch: pa.RecordBatch) -> zip:
        shingle_lists = batch["shingles"]
        shingle_sets = np.split(
            shingle_lists.flatten().to_numpy(),
            np.cumsum(shingle_lists.value_lengths().to_numpy()),
        )
        return zip(
            *(batch[name].to_pylist() for name in ("region", "node", "label")),
            shingle_sets[:-1],
            strict=True,
        )

    edges = []
    for _, members in groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(0)
    ):
        _, nodes, labels, shingle_sets = zip(*members, strict=True)
        edges += zip(
            nodes,
            Region(shingle_sets, np.array(labels), threshold).connect().tolist(),
            strict=True,
        )
        if len(edges) >= 10_000:
            yield pa.record_batch([*zip(*edges, strict=True)], ["node", "label"])
            edges = []
    if edges:
        yield pa.record_batch([*zip(*edges, strict=True)], ["node", "label"])


def _member_load() -> Column:
    return col("size") + MEMBER_OVERHEAD
