"""Exact substring deduplication of long passages, using a distributed sparse suffix array.

Sampled splitters range-partition the suffixes by prefix. Each bucket is sorted with multikey
quicksort to find the duplicates within it. A splitter may fall inside a run of equal suffixes, so
a very frequent passage cannot overload one bucket. Suffixes that match a bucket's first or last
suffix are compared across bucket boundaries: they are repartitioned by their preceding bytes, and
the few windows still on a boundary are then shuffled and compared individually.

The result is exact. See :mod:`rehabtally.llm.anchors` for why a sparse set of suffixes is enough.
"""

import bisect
import itertools
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from rehabtally.llm.anchors import (
    Span,
    Suffix,
    Windows,
    merge_spans,
    deduplicate_suffixes,
)
from rehabtally.llm.columns import deterministic_uniform
from rehabtally.llm.tasks import (
    checkpoint_and_release,
    small_batches,
    text_bytes,
    iter_text_chunks,
)
from rehabtally.session import get_shuffle_partitions

# Suffixes take about three times the size of their source text. Two splitters are broadcast per
# bucket, so the bucket count is capped; a larger corpus gets larger buckets.
BUCKET_TEXT_BYTES = 8 << 20
_MAX_BUCKETS = 1 << 19
_SAMPLES_PER_BUCKET = 64
_WINDOWS_PER_SAMPLED_SPAN = 10
_SUFFIXES_PER_BATCH = 30_000

_DOCUMENT_KEY = ["id_hash", "text_hash"]
# A row holds a bucket's block of suffixes, a repeated span, or a span with the window it covers.
_RESULT_SCHEMA = (
    "id_hash long, text_hash long, start long, end long, bucket int, content binary"
)
_SPAN_FIELDS = dict.fromkeys([*_DOCUMENT_KEY, "start", "end"], pa.int64())
_ARROW_RESULT_SCHEMA = pa.schema(
    {**_SPAN_FIELDS, "bucket": pa.int32(), "content": pa.binary()}
)
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Batches = Iterable[pa.RecordBatch]
Router = Callable[[Sequence[Suffix]], Batches]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Remove repeated passages, returning each row's id, n_bytes, spans and remaining bytes.

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs at any
    other position, in the same text or another. All occurrences are removed, including the first.
    ``spans`` lists the maximal removed ranges as (start, end). A range may split a character, so
    ``remaining`` is binary. Null text is treated as empty. Duplicate rows count as separate
    documents, so they match each other.

    ``docs`` is scanned four times and should be a materialized table.
    """
    windows = Windows(min_bytes)
    keyed_df = docs.select(col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    keyed_df = keyed_df.withColumns(
        {"id_hash": xxhash64("id"), "text_hash": xxhash64("text")}
    )
    with small_batches(docs.sparkSession):
        spans = _find_repeated_spans(
            keyed_df.select(*_DOCUMENT_KEY, "text"), windows, bucket_text_bytes
        )
    doc_spans_df = spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    joined_df = keyed_df.join(doc_spans_df.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
    annotated_df = joined_df.select("id", "spans", "text")
    id_type = keyed_df.schema["id"].dataType.simpleString()
    spans_type = "array<struct<start long, end long>>"
    schema = f"id {id_type}, n_bytes long, spans {spans_type}, remaining binary"
    return annotated_df.mapInArrow(_remove_spans, schema).withColumnRenamed(
        "id", id_col
    )


def _find_repeated_spans(
    texts: DataFrame, windows: Windows, bucket_text_bytes: int
) -> DataFrame:
    forward_splitters, backward_splitters = _sample_splitters(
        texts, windows, bucket_text_bytes
    )
    forward_router = _make_router(windows, forward_splitters, forward=True)
    backward_router = _make_router(windows, backward_splitters, forward=False)

    def partition_suffixes(batches: Batches) -> Batches:
        suffixes = _suffixes(batches, windows)
        while suffix_batch := list(itertools.islice(suffixes, _SUFFIXES_PER_BATCH)):
            spans, unique_suffixes = deduplicate_suffixes(suffix_batch)
            yield _spans_to_batch(spans)
            yield from forward_router(unique_suffixes)

    def route_by_window(suffixes: Sequence[Suffix]) -> Batches:
        _, unique_windows = deduplicate_suffixes(
            w for s in suffixes for w in windows.each_window(s)
        )
        yield _rows((*window.span, None, window.text) for window in unique_windows)

    is_resolved = col("content").isNull()
    bucketed_df = texts.mapInArrow(partition_suffixes, _RESULT_SCHEMA)
    forward_df = _sort_buckets(
        bucketed_df, windows, len(forward_splitters.value) + 1, True, backward_router
    )
    boundary_df = forward_df.filter(~is_resolved)
    backward_df = _sort_buckets(
        boundary_df, windows, len(backward_splitters.value) + 1, False, route_by_window
    )
    # Each bucket emits a window only once, so no group has more rows than there are buckets.
    copy_count = count("*").over(Window.partitionBy("content"))
    duplicates_df = (
        backward_df.filter(~is_resolved)
        .withColumn("copies", copy_count)
        .filter(col("copies") > 1)
    )
    return (
        forward_df.union(backward_df)
        .filter(is_resolved)
        .union(duplicates_df.drop("copies"))
    )


def _sort_buckets(
    blocks_df: DataFrame,
    windows: Windows,
    buckets: int,
    forward: bool,
    boundary_router: Router,
) -> DataFrame:
    """Find duplicates with one task per bucket, and route boundary suffixes to the next pass.

    Spans that are already resolved pass through an arbitrary bucket unchanged.
    """

    def sort_bucket(batches: Batches) -> Batches:
        suffixes = []
        for batch in batches:
            yield batch.filter(batch["content"].is_null()).cast(_ARROW_RESULT_SCHEMA)
            for block in batch["content"].drop_null().to_pylist():
                suffixes += map(Suffix._make, pickle.loads(zstandard.decompress(block)))
        duplicate_spans, suffixes = deduplicate_suffixes(suffixes)
        matched_spans, boundary_suffixes = windows.compare(suffixes, forward)
        yield _spans_to_batch(duplicate_spans + matched_spans)
        yield from boundary_router(deduplicate_suffixes(boundary_suffixes)[1])

    fallback_bucket = pmod(F.hash("id_hash", "start"), lit(buckets))
    partitioned_df = blocks_df.repartitionById(
        buckets, coalesce("bucket", fallback_bucket)
    )
    return _compact_and_checkpoint(
        partitioned_df.mapInArrow(sort_bucket, _RESULT_SCHEMA),
        *_DOCUMENT_KEY,
        "start",
        "bucket",
    )


def _compact_and_checkpoint(rows: DataFrame, *keys: str) -> DataFrame:
    """Rebalance and checkpoint ``rows`` so the file count depends on data size, not task count.

    Without its native library, Hadoop forks the executor twice for every file in a mounted folder.
    """
    return checkpoint_and_release(rows.hint("rebalance", *keys))


def _sample_splitters(
    texts: DataFrame, windows: Windows, bucket_text_bytes: int
) -> tuple[Broadcast, Broadcast]:
    """Compute splitters for the forward and backward passes from randomly sampled text spans.

    Spark sorts the sample. Only the splitters are collected to the driver, each truncated to its
    shortest distinguishing prefix.
    """
    spark = texts.sparkSession
    text_length = length("text")
    [(total_bytes,)] = texts.agg(F.sum(text_length)).collect()
    total_bytes = total_bytes or 1
    buckets = min(
        max(total_bytes // bucket_text_bytes, get_shuffle_partitions(spark)),
        _MAX_BUCKETS,
    )
    sample_fraction = buckets * _SAMPLES_PER_BUCKET / (2 * total_bytes / windows.length)
    stride = max(1, round(_SAMPLES_PER_BUCKET / max(1.0, sample_fraction)))
    step = _WINDOWS_PER_SAMPLED_SPAN * windows.length
    offsets_df = texts.withColumn(
        "start", explode(sequence(lit(0), text_length, lit(step)))
    )
    span_text = substring("text", col("start") + 1, step + windows.length - 1)
    sampled_df = offsets_df.filter(
        deterministic_uniform("suffix sample", *_DOCUMENT_KEY, "start")
        < sample_fraction
    )

    def extract_sort_keys(batches: Batches) -> Batches:
        suffixes = _suffixes(batches, windows)
        while suffix_batch := list(itertools.islice(suffixes, _SUFFIXES_PER_BATCH)):
            for forward in (True, False):
                columns = [
                    [forward] * len(suffix_batch),
                    *zip(*_sort_keys(suffix_batch, windows, forward)),
                ]
                yield pa.record_batch(
                    list(map(list, columns)), names=["forward", "key", "tie"]
                )

    def select_splitters(batches: Batches) -> Batches:
        pairs = itertools.pairwise(
            row for batch in batches for row in batch.to_pylist()
        )
        for previous_row, row in itertools.islice(pairs, stride // 2, None, stride):
            if previous_row["key"] != row["key"]:
                prefix_length = len(commonprefix([previous_row["key"], row["key"]])) + 1
                row = {**row, "key": row["key"][:prefix_length], "tie": -1}
            yield pa.RecordBatch.from_pylist([row])

    schema = "forward boolean, key binary, tie long"
    sample_keys_df = sampled_df.select(*_DOCUMENT_KEY, span_text).mapInArrow(
        extract_sort_keys, schema
    )
    sorted_keys_df = _compact_and_checkpoint(sample_keys_df, "tie").orderBy(
        "forward", "key", "tie"
    )
    splitter_rows = sorted_keys_df.mapInArrow(select_splitters, schema).collect()
    splitter_lists = (
        [(bytes(r.key), r.tie) for r in splitter_rows if r.forward == is_forward]
        for is_forward in (True, False)
    )
    return tuple(
        spark.sparkContext.broadcast(sorted(splitters)) for splitters in splitter_lists
    )


def _make_router(windows: Windows, splitters: Broadcast, forward: bool) -> Router:
    """Build a router that packs suffixes into one compressed block per bucket."""

    def route(suffixes: Sequence[Suffix]) -> Batches:
        buckets = defaultdict(list)
        bounds = splitters.value
        for suffix, key in zip(suffixes, _sort_keys(suffixes, windows, forward)):
            buckets[bisect.bisect(bounds, key)].append(tuple(suffix))
        compress = zstandard.ZstdCompressor(level=1).compress
        null_span = [None] * len(_SPAN_FIELDS)
        yield _rows(
            (*null_span, bucket_id, compress(pickle.dumps(rows)))
            for bucket_id, rows in buckets.items()
        )

    return route


def _sort_keys(
    suffixes: Sequence[Suffix], windows: Windows, forward: bool
) -> Iterator[tuple[bytes, int]]:
    """Return a (key, salt) pair per suffix. The salt lets equal keys span multiple buckets."""
    salts = (
        (suffix.id_hash ^ suffix.text_hash ^ suffix.start) & 0xFFFFFFFF
        for suffix in suffixes
    )
    return zip(windows.readings(suffixes, forward), salts)


def _suffixes(batches: Batches, windows: Windows) -> Iterator[Suffix]:
    for chunk, texts in iter_text_chunks(batches):
        for text, *document_key in zip(
            texts, *(chunk[name].to_pylist() for name in _DOCUMENT_KEY)
        ):
            yield from windows.suffixes(text, *document_key)


def _spans_to_batch(spans: Iterable[Span]) -> pa.RecordBatch:
    return _rows((*span, None, None) for span in merge_spans(spans))


def _rows(records: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(list(records), pa.struct(_ARROW_RESULT_SCHEMA))
    )


def _remove_spans(batches: Batches) -> Batches:
    for chunk, texts in iter_text_chunks(batches):
        spans = [
            merge_spans(map(tuple, doc_spans or ()))
            for doc_spans in chunk["spans"].to_pylist()
        ]
        remaining = []
        for text, removed_spans in zip(texts, spans):
            offsets = [0, *itertools.chain(*removed_spans), len(text)]
            remaining.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(spans, _ARROW_SPANS_TYPE),
                "remaining": remaining,
            }
        )
