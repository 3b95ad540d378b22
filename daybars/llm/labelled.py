"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from daybars.llm.groups import take_ordered
from daybars.llm.tasks import sanitize_text

FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return (crc32(doc_id.cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` (aliased to ``label``) for documents outside the holdout."""
    return labels.filter(~is_held_out(col("doc_id"))).select(
        "doc_id", col(label_col).alias("label")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Null ids and null labels are skipped. Multiple labels for an id are averaged, and multiple texts
    for an id are deduplicated to the lexicographically smallest.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .dropna()
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = take_ordered(
        matched_labels, max_rows, xxhash64("doc_id"), "doc_id"
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
