"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but
the last return documents with an unchanged schema. Every stage processes text without truncation, treats
null text as empty, handles a null id like any other id, and accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybars import build_session
from daybars.llm import decontamination, jaccard_join, mixing, quality
from daybars.llm.labelled import training_labels
from daybars.llm.queries import TRAINING_MIX, read_corpus_table, tokenize_and_verify
from daybars.sources.scratch import temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``.

    Only the text is scored, even if empty, so duplicate rows get the same result. Without labels, all rows are kept.
    """
    labels = training_labels(read_corpus_table(spark, sf_dir, "labels"), "quality")
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of pairs with five-word shingle similarity of at least 0.8.

    Keeps the smallest id and one copy of duplicate rows. Texts without words never match and are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, either exactly or within a small edit distance.

    Empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target. Copies keep their id.

    Null is treated as a separate source. Empty texts have size zero, and duplicate rows are sampled together.
    """
    return mixing.mix_sources(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read them back to return each document's position, length and checksum.

    All rows are written, including duplicates, with null ids last. Empty text encodes to just the end token.
    """
    return tokenize_and_verify(docs, output)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing intermediate results as Parquet between stages.

    Token files are written to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, write_stage = (stage for _, stage in STAGES)
    if output:
        write_stage = partial(write_stage, output=output)
    with temporary_tables(spark, "pipeline") as store:
        for stage in transform_stages:
            docs = store(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output).selectExpr(
        "count(*) documents", "sum(n_tokens) tokens"
    ).show()
