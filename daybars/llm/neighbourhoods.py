"""Build the initial regions for the metric-space join.

Pivots cannot partition a whole corpus: unrelated texts are all at distance 1 from each other, so each
would fall within every pivot's window. The corpus is therefore first split into neighbourhoods where
distances are informative. This blocking step is exact: any two similar sets share at least one region.

A *region assignment* table has one row per ``region`` and member ``node``, with the node's ``size`` and
its ``centrality``, which increases with the node's overlap with other nodes.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, desc, explode, lit, row_number

from daybars.operators.skew import skew_aware_lookup_join
from daybars.sources.scratch import Store


def build_anchor_regions(signatures: DataFrame, store: Store) -> DataFrame:
    """Return ``region``, ``node`` and ``centrality``, grouping nodes that share a signature (``mark``).

    A signature's anchor is its lowest node, and all signatures with the same anchor form one region, so
    two near-duplicates are compared once however many signatures they share. Nodes that share none are omitted.
    """
    anchors = signatures.groupBy("mark").agg(
        F.min("node").alias("region"), count("*").alias("holders")
    )
    shared_signatures = skew_aware_lookup_join(
        signatures, store(anchors.filter("holders > 1")), "mark", "holders"
    )
    assignments = shared_signatures.groupBy("region", "node").agg(
        F.sum("holders").alias("centrality")
    )
    return assignments.withColumn(
        "centrality", F.sum("centrality").over(Window.partitionBy("node"))
    )


def select_rarest_shingles(
    shingle_sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Select the rarest shingles of each ``node`` as its prefix-filtering signatures (``mark``).

    The prefix has one more shingle than a matching set can be missing. This requires counting every
    shingle, but separates texts that consist largely of the same boilerplate, which the cheaper
    ``shingles.compute_bin_signatures`` would group together.
    """
    size = F.size("shingles").cast("long")
    max_missing = call_function(
        "div",
        size * (threshold.denominator - threshold.numerator),
        lit(threshold.denominator),
    )
    exploded = shingle_sets.select(
        "node", (size - max_missing).alias("needed"), explode("shingles").alias("mark")
    )
    shared_shingles = skew_aware_lookup_join(
        exploded,
        store(exploded.groupBy("mark").count().filter("count > 1")),
        "mark",
        "count",
    )
    # Rank by descending frequency, so dropping shingles unique to one node does not affect the ranks.
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), desc("mark"))
    )
    return (
        shared_shingles.withColumn("place", rank)
        .filter("place >= needed")
        .select("node", "mark")
    )
