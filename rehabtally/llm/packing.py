"""Pack documents into token-budgeted batches using optimal length buckets.

Sequences in a batch are padded to their bucket's upper bound. The bounds that minimize padding are
computed by dynamic programming over the exact length histogram.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from rehabtally.llm.columns import (
    SPACE,
    WORD,
    null_to_empty,
    unwrap_rows,
    word_count,
    wrap_rows,
)
from rehabtally.llm.tasks import map_texts
from rehabtally.operators.reshape import literal_array
from rehabtally.session import checkpoint, get_shuffle_partitions
from rehabtally.sources.tables import write_scratch_table

_LANES_PER_PARTITION = 4
_MAX_LANES = 1 << 16


def pack_documents(
    docs: DataFrame,
    max_length: int = 2048,
    token_budget: int = 65536,
    buckets: int = 16,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into sequences without truncation and batch with :func:`batch_sequences`.

    Tokens are words (:func:`cut_sequences`) unless a tokenizer is given (:func:`encode_sequences`).
    """
    if tokenizer_path:
        encoded_df = encode_sequences(
            docs, max_length, tokenizer_path, id_col, text_col
        )
        sequences = write_scratch_table(encoded_df)
    else:
        sequences = cut_sequences(docs, max_length, id_col, text_col)
    return batch_sequences(
        sequences, "n_tokens", [id_col, "piece"], token_budget, buckets
    )


def cut_sequences(
    docs: DataFrame, max_length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Split each text into chunks of at most ``max_length`` words.

    Returns the ID, piece, first_token, n_tokens and text columns. Concatenating a text's chunks
    reproduces the original. A null or blank text yields one chunk with no tokens.
    """
    texts_df = docs.select(
        col(id_col).alias("id"), null_to_empty(text_col).alias("text")
    )
    chunk_pattern = f"(?:{SPACE}*+{WORD}+){{1,{max_length}}}+{SPACE}*+"
    matches = regexp_extract_all("text", lit(chunk_pattern), lit(0))
    chunks = when(col("words") > max_length, matches).otherwise(array("text"))
    sized_df = texts_df.withColumn("words", word_count("text"))
    token_offset = col("piece").cast("long") * max_length
    return sized_df.select(
        "id", "words", posexplode_outer(chunks).alias("piece", "text")
    ).select(
        col("id").alias(id_col),
        "piece",
        token_offset.alias("first_token"),
        least(col("words") - token_offset, lit(max_length)).alias("n_tokens"),
        "text",
    )


def encode_sequences(
    docs: DataFrame, max_length: int, tokenizer_path: str, id_col: str, text_col: str
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` JSON file and split the tokens into chunks.

    Returns the same columns as :func:`cut_sequences`, with token_ids in place of text.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[bytes]) -> list[list]:
        chunks = []
        for text in texts:
            ids = tokenizer.encode(text.decode(errors="replace")).ids
            chunks.append(
                [ids[i : i + max_length] for i in range(0, len(ids) or 1, max_length)]
            )
        return [chunks]

    encoded_df = map_texts(docs, encode, "pieces array<array<int>>", [id_col], text_col)
    return encoded_df.select(
        id_col, posexplode("pieces").alias("piece", "token_ids")
    ).select(
        id_col,
        "piece",
        (col("piece").cast("long") * max_length).alias("first_token"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


def batch_sequences(
    df: DataFrame, length_col: str, id_cols: list[str], token_budget: int, buckets: int
) -> DataFrame:
    """Add bucket, padded_length, batch_id and slot columns, overwriting any that already exist.

    Lengths may come from any tokenizer, but must not exceed the budget; null and 0 count as 1.
    Every batch except the last in each bucket holds as many padded sequences as fit the budget.
    Rows are assigned to batches by a hash of ``id_cols``. Duplicate rows get consecutive slots.
    """
    n_lanes = min(
        _LANES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_LANES
    )
    length = greatest(col(length_col).cast("int"), lit(1))
    hashed_df = wrap_rows(
        df, length=length, draw=shiftrightunsigned(xxhash64(*id_cols), 1)
    )
    hashed_df = hashed_df.withColumn("lane", floor(col("draw") / 2.0**63 * n_lanes))
    counts_df = checkpoint(hashed_df.groupBy("length", "lane").count())
    capped_length = least("length", lit(token_budget + 1))
    histogram = dict(counts_df.groupBy(capped_length).agg(F.sum("count")).collect())
    if token_budget + 1 in histogram:
        raise ValueError(
            f"Some sequences are longer than the budget of {token_budget} tokens"
        )
    bounds = optimal_bounds(histogram, buckets)
    bucket_by_length = np.searchsorted(bounds, np.arange(max(histogram, default=0) + 1))
    bucket = get(literal_array(bucket_by_length.tolist(), "int"), "length")

    # A skewed bucket may hold most of the corpus, so number its rows per lane (hash range) and add
    # each lane's offset. The offsets table has at most buckets * _MAX_LANES rows.
    lanes_df = counts_df.groupBy(bucket.alias("bucket"), "lane").agg(
        F.sum("count").alias("count")
    )
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - col(
        "count"
    )
    offsets_df = lanes_df.select("bucket", "lane", offset.alias("start"))
    bucketed_df = hashed_df.withColumn("bucket", bucket)
    joined_df = bucketed_df.join(broadcast(offsets_df), ["bucket", "lane"], "left")
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "lane").orderBy("draw", "length")
    )
    numbered_df = joined_df.withColumn("number", col("start") + row_number - 1)

    batch_sizes = [token_budget // bound for bound in bounds]
    sequence_counts = [0] * len(bounds)
    for sequence_length, count in histogram.items():
        sequence_counts[bucket_by_length[sequence_length]] += count
    batch_counts = [
        -(-count // size) for count, size in zip(sequence_counts, batch_sizes)
    ]
    padded_length, batch_size, first_batch_id = (
        get(literal_array(values, "long"), "bucket")
        for values in (bounds, batch_sizes, np.cumsum([0, *batch_counts]).tolist())
    )
    output_cols = {
        "bucket": col("bucket"),
        "padded_length": padded_length,
        "batch_id": first_batch_id + call_function("div", col("number"), batch_size),
        "slot": col("number") % batch_size,
    }
    return unwrap_rows(numbered_df, output_cols)


def optimal_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper bounds that minimize total padding."""
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=float
    )
    # costs[k, j] is the minimum padded token count for the j shortest lengths in k buckets.
    costs = np.full((buckets + 1, len(lengths) + 1), np.inf)
    costs[0, 0] = 0
    splits = np.zeros(costs.shape, int)
    for end, bound in enumerate(lengths, start=1):
        candidates = costs[:-1, :end] + bound * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        costs[1:, end], splits[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )
    bounds, end = [], len(lengths)
    for k in range(buckets, 0, -1):
        bounds.insert(0, lengths[end - 1])
        end = splits[k, end]
    return bounds
