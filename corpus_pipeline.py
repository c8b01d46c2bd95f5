"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training batches.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last returns unmodified document rows and preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from rehabtally.llm.columns import word_count
from rehabtally.llm.exact_dedup import drop_duplicates
from rehabtally.llm.mixing import assign_cyclic_weights, resample_sources
from rehabtally.llm.packing import pack_documents
from rehabtally.llm.quality import PerplexityBands
from rehabtally.llm.queries import SOURCE_WEIGHTS
from rehabtally.llm.simhash import SimHash
from rehabtally.session import new_scratch_path
from rehabtally.sources.tables import read_table, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts, and those outside their language's perplexity band."""
    return PerplexityBands().keep(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring spacing, keeping the smallest doc_id. Null counts as empty."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest doc_id per group. Null text counts as empty."""
    return SimHash().drop(docs)


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its word target, using a row at most three times."""
    return resample_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences and assign batches. Null text yields one empty sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mix_corpus),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to a shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), scratch_dir, name)
    return docs
