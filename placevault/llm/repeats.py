"""Exact substring deduplication: remove every repeated passage in the corpus by suffix sorting.

A single suffix array over the whole corpus would need cluster-wide coordination. Instead, texts are
split into chunks around anchors (``anchors``), so that identical windows fall in chunks with the
same anchor. If an anchor occurs only once, its windows are unique and its bytes are never shuffled.
The chunks of every other anchor form a small group, whose Burrows-Wheeler transform and longest
common prefixes are built column by column (``bwt``) using sequential files (``bwt_files``). A
suffix that shares a window-length prefix with an adjacent suffix starts a repeated window.

A skewed anchor with too many chunks for one task, such as one inside a very common line, is split
by recursing on those chunks with a longer anchor. A Bloom filter keeps texts with no shared content
out of the shuffles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from placevault.llm import arrays
from placevault.llm.anchors import find_anchored_chunks
from placevault.llm.bwt_files import build_transform, find_repeated_windows
from placevault.llm.frames import digest, materialize, text_or_empty
from placevault.operators.joins import lookup_join, bloom_semi_join, bloom_anti_join
from placevault.operators.nested import compute_once
from placevault.operators.schema import unused_column_names
from placevault.runtime.scratch import ScratchDir

_LOCATIONS_SCHEMA = (
    "key binary, anchor long, start long, length long, lead long, echo long"
)
_CHUNKS_SCHEMA = (
    "key binary, anchor long, start long, lead long, copies long, content binary"
)
_SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, window: int = 200, group_size: int = 2000
) -> DataFrame:
    """Add columns with each text's repeated byte ranges (``spans``) and remaining bytes (``kept``).

    Texts are processed as UTF-8 bytes, and null is treated as empty. A byte is removed if it lies
    in a substring of ``window`` bytes that also occurs at any other position, in the same text or
    another, overlapping or not. Every occurrence is removed, so duplicate rows are all emptied;
    texts shorter than a window are left intact. ``spans`` lists the maximal removed ranges as
    ``start`` and exclusive ``end``. ``kept`` is binary because a range may end inside a multi-byte
    character. Existing columns with either name are overwritten.

    ``group_size`` limits how many chunks are sorted together and does not affect the result.
    """
    if window < 1 or group_size < 2:
        raise ValueError("window must be at least 1 and group_size at least 2")
    key_col, spans_col = unused_column_names(docs, "key", "found")
    content = text_or_empty().cast("binary")
    with ScratchDir(docs.sparkSession) as scratch:
        texts = docs.select(content.alias("content"))
        spans = _find_repeated_spans(
            texts, window, max(window // 3, 1), group_size, scratch
        )
        span_lists = spans.groupBy("key").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        merged_spans = arrow_udf(_merge_spans, _SPAN_LIST_TYPE)(sort_array("spans"))
        spans_by_key = materialize(
            span_lists.select(col("key").alias(key_col), merged_spans.alias(spans_col))
        )

    keyed = compute_once(docs, {key_col: digest(content)})
    empty_spans = array().cast(_SPAN_LIST_TYPE)
    unchanged = bloom_anti_join(keyed, spans_by_key, [key_col]).withColumns(
        {"spans": empty_spans, "kept": content}
    )
    candidates = bloom_semi_join(keyed, spans_by_key, [key_col])
    joined = lookup_join(candidates, spans_by_key, [key_col], stream_rows=True)
    with_spans = joined.withColumn("spans", coalesce(spans_col, empty_spans))
    remaining_bytes = arrow_udf(_remove_spans, "binary")(content, "spans")
    return (
        with_spans.withColumn("kept", remaining_bytes)
        .drop(spans_col)
        .unionByName(unchanged)
        .drop(key_col)
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    group_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return spans, keyed by ``content`` digest, whose union is exactly the repeated windows."""
    chunks, periodic_spans = _find_shared_chunks(texts, window, anchor_bytes, scratch)
    duplicate_spans = chunks.filter("copies > 1").selectExpr(
        "key", "start", "start + length(content) AS end"
    )

    anchor_counts = chunks.groupBy("anchor").count()
    skewed_anchors = materialize(
        anchor_counts.filter(col("count") > group_size).select("anchor"), scratch
    )
    regular_chunks = lookup_join(
        chunks.drop("copies"), skewed_anchors, ["anchor"], "left_anti", split_by=["key"]
    )
    with ScratchDir(texts.sparkSession) as temp_dir:
        bwt_spans = find_repeated_windows(
            build_transform(regular_chunks, temp_dir), window, scratch
        )
    spans = bwt_spans.union(duplicate_spans).union(periodic_spans)
    if skewed_anchors.isEmpty():
        return spans

    skewed_chunks = lookup_join(
        chunks, skewed_anchors, ["anchor"], "left_semi", split_by=["key"]
    )
    skewed_chunks = materialize(
        skewed_chunks.withColumn("piece", digest(col("content"))), scratch
    )
    next_anchor_bytes = window - (window - anchor_bytes) // 5
    chunk_spans = _find_repeated_spans(
        skewed_chunks.select("content"), window, next_anchor_bytes, group_size, scratch
    )
    chunk_spans = materialize(chunk_spans.toDF("piece", "first", "last"), scratch)
    joined = lookup_join(
        skewed_chunks, chunk_spans, ["piece"], "inner", split_by=["key"]
    )
    return spans.union(
        joined.selectExpr("key", "start + first AS start", "start + last AS end")
    )


def _find_shared_chunks(
    texts: DataFrame, window: int, anchor_bytes: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks with a repeated anchor (once per distinct text) and the periodic spans."""
    keyed = compute_once(texts, {"key": digest(col("content"))})
    with ScratchDir(texts.sparkSession) as temp_dir:
        locations = materialize(
            keyed.mapInArrow(
                partial(_locate_chunks, window, anchor_bytes), _LOCATIONS_SCHEMA
            ),
            temp_dir,
        )
        shared_anchors = materialize(
            locations.groupBy("anchor").count().filter("count > 1").drop("count"),
            temp_dir,
        )
        shared_locations = lookup_join(
            locations,
            shared_anchors,
            ["anchor"],
            "left_semi",
            split_by=["start"],
            stream_rows=True,
        )
        location_cols = ["start", "length", "anchor", "lead"]
        location_counts = shared_locations.groupBy("key", *location_cols).agg(
            count("*").alias("copies")
        )
        # Sort by position in the text, since overlapping chunks compress well in that order.
        sorted_locations = sort_array(
            collect_list(struct(*location_cols, "copies"))
        ).alias("wanted")
        locations_by_key = materialize(
            location_counts.groupBy("key").agg(sorted_locations), temp_dir
        )

        candidates = bloom_semi_join(keyed, locations_by_key, ["key"])
        matched_texts = candidates.dropDuplicates(["key"]).join(locations_by_key, "key")
        periodic_spans = locations.filter("echo > 0").selectExpr(
            "key", "start", "start + echo AS end"
        )
        return materialize(
            matched_texts.mapInArrow(_extract_chunks, _CHUNKS_SCHEMA), scratch
        ), materialize(periodic_spans, scratch)


def _locate_chunks(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in arrays.text_slices(batch["content"]):
            chunks = find_anchored_chunks(
                batch["content"][text_slice], window, anchor_bytes
            )
            yield pa.record_batch(
                {"key": batch["key"][text_slice].take(chunks.pop("owner")), **chunks}
            )


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into their parent list indices, followed by one array per field."""
    parent_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return parent_indices, *(field.to_numpy() for field in lists.flatten().flatten())


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.to_byte_buffer(batch["content"])
        row_indices, starts, lengths, anchors, leads, copies = _flatten_struct_lists(
            batch["wanted"]
        )
        for chunk_slice in arrays.slices_by_size(lengths, arrays.SLICE_BYTES):
            chunk_data = data[
                arrays.concat_ranges(
                    offsets[row_indices[chunk_slice]] + starts[chunk_slice],
                    lengths[chunk_slice],
                )
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices[chunk_slice]),
                    "anchor": anchors[chunk_slice],
                    "start": starts[chunk_slice],
                    "lead": leads[chunk_slice],
                    "copies": copies[chunk_slice],
                    "content": arrays.to_binary_array(
                        chunk_data, arrays.lengths_to_offsets(lengths[chunk_slice])
                    ),
                }
            )


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each sorted list."""
    parent_indices, starts, ends = _flatten_struct_lists(lists)
    # Shift each list past the previous one so that a single running maximum covers all lists.
    shift = parent_indices << 32
    running_max_end = np.maximum.accumulate(ends + shift)
    group_starts = np.flatnonzero(starts + shift > np.append(-1, running_max_end[:-1]))
    merged = pa.StructArray.from_arrays(
        [starts[group_starts], np.maximum.reduceat(ends, group_starts)],
        ["start", "end"],
    )
    offsets = arrays.lengths_to_offsets(
        np.bincount(parent_indices[group_starts], minlength=len(lists))
    )
    return pa.ListArray.from_arrays(offsets, merged)


def _remove_spans(contents: pa.Array, lists: pa.Array) -> pa.Array:
    def strip_spans(content: bytes, spans: list[dict[str, int]]) -> bytes:
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(content),
        ]
        return b"".join(
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    rows = zip(contents, lists.to_pylist())
    return pa.array(
        [strip_spans(content.as_py(), spans) for content, spans in rows], pa.binary()
    )
