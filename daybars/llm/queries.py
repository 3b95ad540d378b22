"""Queries that run each operator with its production settings on the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
Queries that produce files write to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
)

from daybars.llm import (
    collocations,
    decontamination,
    exact_dedup,
    jaccard_join,
    language,
    mixing,
    quality,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
    warc,
)
from daybars.llm.groups import with_group_aggregates
from daybars.llm.labelled import is_held_out, training_labels
from daybars.llm.language_text import fit_text_model
from daybars.sources.scratch import new_scratch_path

TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), volume=1.5, max_copies=2)
CONTEXT_TOKENS = 2_048


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest item with its edit distance."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    closest_match = get("matches", 0)
    return decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("distance"),
    )


def token_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    return tokenize_and_verify(read_corpus_table(spark, data_dir, "documents"), output)


def tokenize_and_verify(docs_df: DataFrame, output: str | None = None) -> DataFrame:
    """Run the ``token_output`` round trip on any DataFrame of documents."""
    output_dir = output or new_scratch_path(docs_df.sparkSession, "tokens").path
    token_files.write_token_files(docs_df, output_dir)
    tokens_df = token_files.read_token_files(
        docs_df.sparkSession, output_dir, packed=True
    )
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. Held-out labels are excluded from training."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(docs_df, training_labels(labels_df, "toxic"))
    return _predictions(
        docs_df, toxicity.toxicity_score("text", model), toxicity.THRESHOLD
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, then read back each record's type, payload size and digest, and revisit target."""
    output_dir = output or new_scratch_path(spark, "archive").path
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records_df = warc.read_warc(spark, output_dir, with_payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per fixed secret pattern, a digest of those spans, and all spans.

    A fixed pattern's span covers the full match, so an assignment span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 4-gram Jaccard similarity of at least 0.85."""
    return jaccard_join.find_similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words sampled by ``TRAINING_MIX``."""
    plan_df = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy, duplicate group size and text digest."""
    return exact_dedup.mark_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Held-out labels are excluded from training."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs_df, training_labels(labels_df, "quality"))
    return _predictions(
        docs_df, quality.quality_score("text", model), quality.MIN_SCORE
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, using a text model trained on ``documents``."""
    pages_df, docs_df = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "documents")
    )
    return language.identify_languages(pages_df, fit_text_model(docs_df))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` count the sides of its weakest split, and ``n`` is the language's word total.
    """
    collocations_df = collocations.mine_collocations(
        read_corpus_table(spark, data_dir, "documents")
    )
    return collocations_df.drop("cut").withColumnsRenamed(
        {"uses": "a", "left_uses": "l", "right_uses": "r", "words": "n"}
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's four-byte code in hex, quantization error, per-label error and codebook digest."""
    compressed = vector_codes.compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.flat)).encode()
    ).hexdigest()
    # Wrap the label in a struct to make it a null-safe key.
    labelled_df = compressed.codes.withColumn("label", struct("label"))
    return with_group_aggregates(
        labelled_df, "label", "vec_id", label_error=(F.sum, "error")
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS`` tokens."""
    counts_df = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _predictions(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
