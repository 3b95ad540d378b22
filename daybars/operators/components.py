"""Connected components for graphs of any size and diameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from daybars.sources.scratch import materialize, rolling_table, temporary_tables

# A star graph fully contracts in two iterations with the same ordering; reordering each time only halves it.
ITERATIONS_PER_ORDERING = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``component``, identified by one of its nodes.

    Each iteration labels every node with the minimum of itself and its neighbours under a pseudorandom
    ordering, then merges nodes with the same label. This shrinks the graph by a constant factor on average,
    so the iteration count is logarithmic even for a long chain (Lacki, Mirrokni and Wlodarczyk,
    "Connected Components at Scale via Local Contractions", 2018). Adjacency lists are never collected.

    Labels are then propagated back one materialized step at a time, and the result is also materialized,
    so query plans here and in the caller do not grow with the number of iterations.
    """
    spark, label_history = edges.sparkSession, []
    edges = edges.toDF("node", "neighbour")
    with temporary_tables(spark, "node-names") as write_temp, rolling_table(
        spark, "graph"
    ) as write_rolling:
        while not label_history or not edges.isEmpty():
            labels = write_temp(
                _min_neighbour_labels(
                    edges, shuffle=len(label_history) // ITERATIONS_PER_ORDERING
                )
            )
            label_history.append(labels)
            edges = write_rolling(_contract(edges, labels))

        roots = label_history.pop()
        for labels in reversed(label_history):
            root_lookup = write_rolling(roots).toDF("name", "root")
            roots = labels.join(root_lookup, "name", "left").select(
                "node", coalesce("root", "name").alias("name")
            )
        return materialize(roots.toDF("node", "component"), "components")


def _min_neighbour_labels(edges: DataFrame, shuffle: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(shuffle), node_col).alias("draw"), col(node_col).alias("name")
        )

    min_endpoint = least(priority("node"), priority("neighbour")).alias("first")
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("node"), min_endpoint
    )
    return candidates.groupBy("node").agg(F.min("first")["name"].alias("name"))


def _contract(edges: DataFrame, names: DataFrame) -> DataFrame:
    relabelled = edges.join(names.toDF("node", "a"), "node").join(
        names.toDF("neighbour", "b"), "neighbour"
    )
    endpoints = least("a", "b").alias("node"), greatest("a", "b").alias("neighbour")
    return relabelled.filter(col("a") != col("b")).select(*endpoints).distinct()
