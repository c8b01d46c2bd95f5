"""Queries that run each corpus operator with its production settings.

Each query takes a Spark session and a data directory containing ``documents.parquet``
(doc_id, text, lang, source) and ``pages.parquet`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from rehabtally.llm.columns import null_to_empty, word_count
from rehabtally.llm.exact_dedup import mark_duplicates
from rehabtally.llm.html_extraction import extract_articles, fit_block_classifier
from rehabtally.llm.kneser_ney import KneserNeyModel
from rehabtally.llm.language_id import fit_language_tagger, identify_languages
from rehabtally.llm.mixing import assign_cyclic_weights, mix_sources
from rehabtally.llm.packing import pack_documents
from rehabtally.llm.quality import PerplexityBands
from rehabtally.llm.sharding import assign_shards
from rehabtally.llm.simhash import SimHash
from rehabtally.llm.suffix_dedup import remove_repeats
from rehabtally.session import checkpoint
from rehabtally.sources.tables import read_table, repartition_small_input

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a word trigram model trained on six of seven folds."""
    docs = _load_repartitioned_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=7)
    )
    model = KneserNeyModel.fit(docs.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans, holding out 25% from training."""
    is_held_out = _is_held_out(folds=4)
    tagger = fit_language_tagger(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    keep_cols = ["doc_id", is_held_out.alias("held_out")]
    return identify_languages(
        _load_repartitioned_documents(spark, data_dir), tagger, keep_cols
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, perplexity, perplexity bounds and kept flag."""
    return PerplexityBands().assess(_load_repartitioned_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = checkpoint(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed_df = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), col("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return mark_duplicates(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts adjacent."""
    text_bytes = null_to_empty("text").cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("key"),
    )
    return assign_shards(
        checkpoint(records_df), SHARDS, col("size"), col("key")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest doc_id in its connected component."""
    marked_df = SimHash().mark(_load_repartitioned_documents(spark, data_dir))
    return marked_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text and add its character count."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_articles(
        repartition_small_input(pages, "page_id"), fit_block_classifier(pages)
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 words, each with a bucket, batch and slot."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes.

    Returns each document's removal counts and the SHA-256 digest of its remaining text.
    """
    return remove_repeats(_load_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remaining")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def _load_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents partitioned across all cores, in a row order that is stable on task retry."""
    docs = read_table(spark, data_dir, "documents")
    repartitioned_df = repartition_small_input(docs, "doc_id")
    return (
        docs
        if repartitioned_df is docs
        else repartitioned_df.sortWithinPartitions("doc_id")
    )


def _is_held_out(folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == 2
