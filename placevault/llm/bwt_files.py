"""Build and search the transform from ``bwt`` using sequential files in the shared directory.

There are three passes, each a Spark job that sequentially reads the output of the previous one:

1. The collections are packed into blocks and transposed into *column files*, in which a record
   holds one symbol of every string in its block.
2. Each record is inserted in turn, appending one segment of the Burrows-Wheeler transform and its
   LCP array to the *transform files*.
3. A scan of the transform files finds the suffixes that share a long prefix.

Only the first pass shuffles. A file holds whole blocks and is read by a single task, so losing an
executor only loses the files it was writing. A block's first record also lists the block's chunks.
Identical chunks in a collection are deduplicated to one string, and each counts as fully repeated.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import partial
from itertools import chain, islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placevault.llm import arrays
from placevault.llm.bwt import GAP_SYMBOL, Segment, insert_columns, with_suffix_array
from placevault.llm.frames import materialize
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import session_setting
from placevault.runtime.sizing import estimate_size_bytes

_STRINGS_SCHEMA = "strings array<struct<collection: long, key: binary, origin: long, string_number: long>>"
_COLUMNS_SCHEMA = f"{_STRINGS_SCHEMA}, column long, preceding binary"
_TRANSFORM_SCHEMA = f"{_COLUMNS_SCHEMA}, lcp binary"
_SPANS_SCHEMA = "key binary, start long, end long"

_RECORDS_PER_BATCH = 64
# Files are never split, so the file count scales with data size, not the shuffle partition setting.
_CHUNK_BYTES_PER_FILE = 2**24
_NO_SPLIT_BYTES = 2**36
_WHOLE_FILE_WRITE_CONF = {
    "spark.sql.files.maxRecordsPerFile": 0,
    "spark.sql.parquet.compression.codec": "zstd",
}
_WHOLE_FILE_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": _NO_SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": _NO_SPLIT_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": _RECORDS_PER_BATCH,
    "spark.sql.execution.arrow.maxRecordsPerBatch": _RECORDS_PER_BATCH,
}


def build_transform(chunks: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Write the transform files for the chunks, with one collection per ``anchor``.

    A chunk is the ``content`` at offset ``start`` of the text ``key``, with ``lead`` bytes before
    its anchor. ``chunks`` must come from a stored table, and the caller must limit the chunks per
    anchor. A chunk with a unique anchor has nothing to be compared with and is dropped.
    """
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    n_files = max(parallelism, estimate_size_bytes(chunks) // _CHUNK_BYTES_PER_FILE)
    by_anchor = chunks.repartition(n_files, "anchor").sortWithinPartitions("anchor")
    with ScratchDir(chunks.sparkSession) as column_scratch:
        columns = _run_pass(
            by_anchor.mapInArrow(_transpose, _COLUMNS_SCHEMA),
            column_scratch,
            _WHOLE_FILE_WRITE_CONF,
        )
        segments = columns.mapInArrow(_build_segments, _TRANSFORM_SCHEMA)
        return _run_pass(
            segments, scratch, _WHOLE_FILE_READ_CONF | _WHOLE_FILE_WRITE_CONF
        )


def find_repeated_windows(
    transform: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of each chunk's windows repeated in its collection."""
    spans = transform.mapInArrow(partial(_scan, window), _SPANS_SCHEMA)
    return _run_pass(spans, scratch, _WHOLE_FILE_READ_CONF)


def _run_pass(
    df: DataFrame, scratch: ScratchDir, settings: Mapping[str, str | int]
) -> DataFrame:
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(df.sparkSession, name, value))
        return materialize(df, scratch)


def _transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in arrays.rebatch_by_key(batches, "anchor"):
        _, sizes = np.unique(chunks["anchor"].to_numpy(), return_counts=True)
        chunks = chunks.filter(np.repeat(sizes > 1, sizes))
        sizes = sizes[sizes > 1]
        if not len(chunks):
            continue
        collection_ids = np.repeat(np.arange(len(sizes)), sizes)
        anchor_offsets = chunks["lead"].to_numpy()
        content_ids = chunks["content"].dictionary_encode().indices.to_numpy()
        dedup_keys = (collection_ids * len(chunks) + content_ids) * (
            anchor_offsets.max() + 1
        ) + anchor_offsets
        _, first_indices, string_ids = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        preceding, left_padding = _align_on_anchors(chunks.take(first_indices))
        strings = pa.StructArray.from_arrays(
            [
                collection_ids,
                chunks["key"],
                chunks["start"].to_numpy() - left_padding[string_ids],
                string_ids,
            ],
            ["collection", "key", "origin", "string_number"],
        )
        yield from _write_block(strings, reversed(list(enumerate(preceding))))


def _align_on_anchors(chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Align the anchors and return each column's preceding symbols and each chunk's left padding."""
    data, offsets = arrays.to_byte_buffer(chunks["content"])
    anchor_offsets = chunks["lead"].to_numpy()
    left_padding = anchor_offsets.max() - anchor_offsets
    ends = left_padding + np.diff(offsets)
    columns = np.arange(ends.max() + 1)
    preceding = np.full((len(chunks), len(columns)), GAP_SYMBOL, np.uint16)
    preceding[(left_padding[:, None] < columns) & (columns <= ends[:, None])] = data
    return np.ascontiguousarray(preceding.T), left_padding


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for strings, columns in _read_blocks(batches):
        yield from _write_block(
            strings, insert_columns(columns, _collection_ids(strings))
        )


def _collection_ids(strings: pa.StructArray) -> np.ndarray:
    """Return the collection id of each distinct string in a block."""
    _, first_indices = np.unique(
        strings.field("string_number").to_numpy(), return_index=True
    )
    return strings.field("collection").to_numpy()[first_indices]


def _scan(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's repeated windows as a single span, since all its windows overlap."""
    for strings, records in _read_blocks(batches):
        _, keys, origins, string_ids = strings.flatten()
        has_duplicate = np.bincount(string_ids.to_numpy()) > 1
        first_col, last_col = np.full((2, len(has_duplicate)), -1)
        # LCP of each string's current suffix with that of its duplicate, which runs to the next gap.
        duplicate_lcp = np.zeros(len(has_duplicate), np.int32)
        for segment, suffix_array in with_suffix_array(
            starmap(Segment, records), _collection_ids(strings)
        ):
            matches = np.flatnonzero(segment.lcp >= window)
            duplicates = np.flatnonzero(duplicate_lcp >= window)
            repeated = np.concatenate(
                [suffix_array[matches - 1], suffix_array[matches], duplicates]
            )
            first_col[repeated] = segment.column
            last_col[repeated] = np.maximum(last_col[repeated], segment.column)
            duplicate_lcp += has_duplicate
            duplicate_lcp[suffix_array[segment.preceding == GAP_SYMBOL]] = 0
        first_col = first_col[string_ids.to_numpy()]
        last_col = last_col[string_ids.to_numpy()]
        starts, ends = origins.to_numpy() + [first_col, last_col + window]
        yield pa.record_batch({"key": keys, "start": starts, "end": ends}).filter(
            first_col >= 0
        )


def _write_block(
    strings: pa.StructArray, records: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    """Serialise a block. Each record is a column index and arrays with one entry per string."""
    while batch := list(islice(records, _RECORDS_PER_BATCH)):
        columns, *fields = zip(*batch)
        string_lists = pa.ListArray.from_arrays(
            [0] + [len(strings)] * len(batch), strings
        )
        values = [
            columns,
            *(pa.array(map(_pack_uints, field), pa.binary()) for field in fields),
        ]
        yield pa.record_batch(
            {"strings": string_lists} | dict(zip(Segment._fields, values))
        )
        strings = strings[:0]


def _read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, Iterator]]:
    """Deserialise :func:`_write_block` output. Fully consume each block before reading the next."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for first_row in rows:
        strings, width = first_row[0].values, first_row[1].as_py()
        n_strings = len(_collection_ids(strings))
        records = (
            (
                column.as_py(),
                *(_unpack_uints(field.as_buffer(), n_strings) for field in fields),
            )
            for _, column, *fields in chain([first_row], islice(rows, width))
        )
        yield strings, records


def _pack_uints(values: np.ndarray) -> bytes:
    """Pack the values using the narrowest unsigned integer type that fits them."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpack_uints(packed: pa.Buffer, n_values: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{packed.size // n_values}")
