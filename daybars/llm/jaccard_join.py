"""Group near-duplicate documents into classes by the exact Jaccard similarity of their word shingles.

Documents with identical shingle sets are collapsed into one node. ``neighbourhoods`` assigns nodes to regions,
``metric_join`` finds the edges within each region, and the connected components form the classes.
Texts are scanned twice so that shingles are only stored and shuffled for documents with a neighbour.
A set is shuffled once per region assignment, so overlapping regions are merged first, and only those
too large for one task are split again. Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from daybars.llm import metric_join, neighbourhoods
from daybars.llm.groups import with_group_aggregates
from daybars.llm.shingles import (
    to_list_array,
    compute_bin_signatures,
    build_shingle_sets,
)
from daybars.llm.tasks import map_text
from daybars.operators.components import connected_components
from daybars.operators.skew import broadcast_if_small
from daybars.sources.scratch import (
    Store,
    materialize,
    short_lived_shuffles,
    temporary_tables,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def find_similarity_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    capacity: int = metric_join.REGION_CAPACITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_size`` for each row of ``docs``.

    Two rows are connected if their sets of ``width``-word shingles (see ``build_shingle_sets``) have a
    similarity of at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the row's connected
    component, and is null only if all its ids are null. Null, empty and blank texts match nothing.
    Duplicate rows match like any identical texts, but a shared id alone does not connect rows. Empty input
    yields no rows, and columns other than ``doc_id`` and ``text`` are not read.

    Texts are never truncated. ``capacity`` limits the region data held per task and does not affect the result.
    """
    classes = _assign_classes(docs, width, threshold, capacity)
    return classes.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each class from ``find_similarity_classes``, with all its columns.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    classes = _assign_classes(
        docs, width, threshold, metric_join.REGION_CAPACITY
    ).filter("class_size > 1")
    is_kept = (col("locator") == col("first.locator")).alias("stays")
    duplicates = materialize(
        classes.groupBy("locator", is_kept).count().filter("not stays or count > 1"),
        "near-copies",
    )

    def join_docs(locators: DataFrame, how: str) -> DataFrame:
        condition = _row_locator("doc.doc_id", "doc.text") == col("verdict.locator")
        return docs.alias("doc").join(
            broadcast_if_small(locators, locators).alias("verdict"), condition, how
        )

    unique = join_docs(duplicates, "left_anti")
    tied = duplicates.filter("stays")
    return (
        unique
        if tied.isEmpty()
        else unique.union(
            join_docs(tied, "left_semi").dropDuplicates(["doc_id", "text"])
        )
    )


def _assign_classes(
    docs: DataFrame, width: int, min_similarity: float, capacity: int
) -> DataFrame:
    """Return one row per input row, including its ``locator`` and its class's ``class_size`` and ``first`` row."""
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    texts = docs.select("doc_id", "text")
    with temporary_tables(docs.sparkSession, "jaccard") as store, short_lived_shuffles(
        docs.sparkSession
    ):
        nodes, assignments = _assign_nodes_to_regions(texts, width, threshold, store)
        sets = store(
            _build_node_shingles(
                texts,
                store(
                    nodes.join(assignments, "node", "left_semi").select(
                        "locator", "node"
                    )
                ),
                width,
            )
        )
        assignments = _split_oversized_regions(
            store(_merge_overlapping_regions(assignments)),
            sets,
            threshold,
            capacity,
            store,
        )
        edges = store(
            metric_join.find_spanning_edges(
                assignments, sets, threshold, capacity, store
            )
        )

        # Only canonical nodes ("twin") have edges. Propagate their components to duplicates, which may be heavily skewed.
        with_roots = nodes.join(
            connected_components(edges).toDF("node", "root"), "node", "left"
        )
        canonical_root = when(col("node") == col("twin"), coalesce("root", "node"))
        members = store(
            with_group_aggregates(
                with_roots, "twin", "node", component=(F.min, canonical_root)
            ).drop("root")
        )
        sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "locator")
        classes = with_group_aggregates(
            members,
            "component",
            "node",
            first=(F.min, sort_key),
            class_size=(F.sum, lit(1)),
        )
        return materialize(classes, "similarity-classes")


def _assign_nodes_to_regions(
    texts: DataFrame, width: int, threshold: Fraction, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` per row, and the region assignments of the canonical nodes.

    The ``twin`` column holds a row's canonical node: the first node with the same shingle set.
    """

    def profile_texts(batch: pa.Array) -> pa.StructArray:
        sets = [*build_shingle_sets(batch, width)]
        sizes = pa.array(map(len, sets), pa.int64())
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        signatures = to_list_array(
            [compute_bin_signatures(shingles, threshold) for shingles in sets]
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, signatures], ["n_shingles", "digest", "marks"]
        )

    summary = map_text(
        "text",
        profile_texts,
        "struct<n_shingles: long, digest: binary, marks: array<long>>",
    )
    summaries = texts.select(
        "doc_id",
        _row_locator("doc_id", "text").alias("locator"),
        summary.alias("summary"),
    )
    with_node_ids = summaries.select(
        "doc_id", "locator", "summary.*", monotonically_increasing_id().alias("node")
    )
    with temporary_tables(texts.sparkSession, "marks") as temp_store:
        profiles = temp_store(with_node_ids)
        with_canonical = with_group_aggregates(
            profiles.drop("marks"), "digest", "node", twin=(F.min, "node")
        )
        canonical_node = when(col("n_shingles") > 0, col("twin")).otherwise(col("node"))
        nodes = store(with_canonical.withColumn("twin", canonical_node).drop("digest"))
        signatures = profiles.select("node", explode("marks").alias("mark"))
        regions = temp_store(
            neighbourhoods.build_anchor_regions(signatures, temp_store)
        )
        assignments = regions.join(
            nodes.filter("node = twin").withColumnRenamed("n_shingles", "size"), "node"
        )
        return nodes, store(_drop_singleton_regions(assignments))


def _build_node_shingles(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    node_texts = texts.join(
        broadcast_if_small(nodes, nodes),
        _row_locator("doc_id", "text") == col("locator"),
    )
    shingles = map_text(
        "text",
        lambda batch: to_list_array([*build_shingle_sets(batch, width)]),
        "array<long>",
    )
    return node_texts.dropDuplicates(["node"]).select(
        "node", shingles.alias("shingles")
    )


def _merge_overlapping_regions(assignments: DataFrame) -> DataFrame:
    """Merge each region into the highest-load region it shares a node with, then deduplicate the assignments."""
    largest = F.max(struct("load", "region")).over(Window.partitionBy("node"))
    with_targets = with_group_aggregates(
        assignments.withColumn("fullest", largest),
        "region",
        "node",
        host=(F.max, "fullest"),
    )
    reassigned = with_targets.withColumn("region", col("host.region")).select(
        *metric_join.ASSIGNMENT_COLUMNS
    )
    return metric_join.with_region_loads(reassigned.distinct())


def _split_oversized_regions(
    assignments: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    capacity: int,
    store: Store,
) -> DataFrame:
    """Reassign the nodes of regions that exceed ``capacity``, using their rarest shingles."""
    overflow_nodes = assignments.filter(col("load") > capacity).select("node", "size")
    if overflow_nodes.isEmpty():
        return assignments
    overflow_nodes = store(overflow_nodes.distinct())
    overflow_sets = sets.join(
        broadcast_if_small(overflow_nodes, overflow_nodes), "node"
    )
    with temporary_tables(assignments.sparkSession, "marks") as temp_store:
        signatures = temp_store(
            neighbourhoods.select_rarest_shingles(overflow_sets, threshold, temp_store)
        )
        reassigned = store(
            _drop_singleton_regions(
                neighbourhoods.build_anchor_regions(signatures, temp_store).join(
                    overflow_nodes, "node"
                )
            )
        )
    return assignments.filter(col("load") <= capacity).unionByName(reassigned)


def _drop_singleton_regions(assignments: DataFrame) -> DataFrame:
    """Add region loads to the assignments and drop regions with a single member."""
    return metric_join.with_region_loads(assignments).filter(
        col("load") > col("size") + metric_join.MEMBER_OVERHEAD
    )


def _row_locator(id_col: str, text_col: str) -> Column:
    """Build a join key that identifies a row on the second scan, even if its id is null or not unique."""
    return struct(
        xxhash64(id_col).alias("id_hash"), xxhash64(text_col).alias("text_hash")
    )
