"""SimHash near-duplicate detection using a grid join on segment bit counts.

Each fingerprint is split into segments, whose bit counts form the coordinates of a point. Flipping
a bit changes one coordinate by 1, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints.

Each segment has a boundary between every two adjacent counts. Points within distance r are
separated by at most r boundaries. The boundaries are assigned round-robin to a few groups, and one
grid is built for every way of excluding r groups, so such points share a cell in at least one grid.
Candidate pairs in a cell are filtered by the Manhattan bound and then by exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from placevault.llm.arrays import rebatch_by_key
from placevault.llm.frames import digest, materialize
from placevault.operators.joins import lookup_join, bloom_semi_join, bloom_anti_join
from placevault.operators.linking import find_connected_components
from placevault.operators.schema import unused_column_names

_BITS = 64
_SEED = 42
_SEGMENT_BITS = 2
# Probability that two random points lie on the same side of a given boundary in a two-bit segment.
_SAME_SIDE_PROBABILITY = 0.625
# Shuffling a point into one more grid costs about as much as this many extra points in its cell.
_GRID_COST = 16


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a null text or one without words returns 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        contents = (value.as_py() or b"" for value in texts.cast(pa.large_binary()))
        return pa.array(
            [_simhash(content, shingle_words) for content in contents], pa.int64()
        )

    return fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_bits`` are linked, and ``component_id`` is the
    smallest id in the connected component. Texts without words share the fingerprint 0. Duplicate
    rows are preserved. Rows with a null id are linked like any other, and the component id is null
    only if all ids in the group are null. ``tile_size`` limits how much of a skewed cell a single
    task compares, and does not affect the result.
    """
    hashed_df = materialize(
        docs.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    representatives_df = _get_group_representatives(
        hashed_df, col("doc_id"), max_bits, tile_size
    )
    return lookup_join(
        hashed_df, representatives_df, ["fingerprint"], split_by=["doc_id"]
    ).select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, tile_size: int = 512
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by content
    hash, so the result does not depend on input partitioning. A Bloom filter of the ids that need
    deduplication lets all other documents bypass the shuffle.
    """
    (key_col,) = unused_column_names(docs, "key")
    content_hash = digest(to_json(struct("*")))
    fingerprint = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    hashed_df = materialize(
        docs.select("doc_id", content_hash.alias(key_col), fingerprint)
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", key_col)
    representatives_df = _get_group_representatives(
        hashed_df, sort_key, max_bits, tile_size
    )
    members_df = lookup_join(
        hashed_df, representatives_df, ["fingerprint"], "inner", split_by=[key_col]
    )
    duplicates_df = materialize(
        members_df.groupBy(key_col, "doc_id")
        .agg(
            bool_or(col(key_col) == col("leader")[key_col]).alias("leads"),
            F.count("*").alias("n"),
        )
        .filter("NOT leads OR n > 1")
    )
    candidates_df = bloom_semi_join(docs, duplicates_df, ["doc_id"]).withColumn(
        key_col, content_hash
    )
    retained_df = lookup_join(
        candidates_df, duplicates_df.select(key_col), [key_col], "left_anti"
    )
    repeated_representatives_df = materialize(
        duplicates_df.filter("leads").select(key_col)
    )
    if not repeated_representatives_df.isEmpty():
        exact_duplicates_df = lookup_join(
            candidates_df, repeated_representatives_df, [key_col], "left_semi"
        )
        retained_df = retained_df.union(exact_duplicates_df.dropDuplicates([key_col]))
    return bloom_anti_join(docs, duplicates_df, ["doc_id"]).union(
        retained_df.drop(key_col)
    )


def build_spanning_edges(
    fingerprints_df: DataFrame, max_bits: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return (``fingerprint``, ``hub``) edges that span the near-duplicate connected components.

    ``fingerprints_df`` is a materialized table of distinct fingerprints. Each cell emits a spanning
    forest instead of all pairs within ``max_bits``, so the edge count grows linearly with the
    number of fingerprints regardless of group density.
    """
    point = col("point")
    cells = [
        xxhash64(lit(mask), point.bitwiseAND(mask))
        for mask in _build_grid_masks(fingerprints_df.count(), max_bits)
    ]
    members_df = fingerprints_df.withColumn("point", _encode_segment_counts()).select(
        "fingerprint", explode(array(*cells)).alias("cell")
    )
    skewed_cells_df = materialize(
        members_df.groupBy("cell")
        .agg(ceil(F.count("*") / tile_size).alias("blocks"))
        .filter("blocks > 2")
    )

    # Split skewed cells into blocks and compare each pair of blocks in a separate tile.
    n_blocks = coalesce("blocks", lit(1))
    block_pairs_df = lookup_join(
        members_df, skewed_cells_df, ["cell"], split_by=["fingerprint"]
    ).select(
        "fingerprint",
        "cell",
        pmod(xxhash64("fingerprint"), n_blocks).alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    tile = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    tiles_df = block_pairs_df.select(tile.alias("tile"), "fingerprint").repartition(
        "tile"
    )
    # A total sort order keeps the choice of ``hub`` deterministic across task retries.
    return (
        tiles_df.sortWithinPartitions("tile", "fingerprint")
        .withColumn("point", _encode_segment_counts())
        .mapInArrow(
            partial(_find_edges_in_tiles, max_bits), "fingerprint long, hub long"
        )
        .distinct()
    )


def _get_group_representatives(
    df: DataFrame, sort_key: Column, max_bits: int, tile_size: int
) -> DataFrame:
    """Map each fingerprint in a group with multiple rows to the group's minimum ``sort_key``."""
    fingerprints_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("own"), F.count("*").alias("n")
        )
    )
    edges_df = build_spanning_edges(fingerprints_df, max_bits, tile_size)
    roots_df = find_connected_components(edges_df, "fingerprint", [col("hub")], "root")
    components_df = materialize(
        fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("own").alias("leader"), F.sum("n").alias("size")
    )
    members_df = lookup_join(
        components_df,
        groups_df.filter("size > 1"),
        ["root"],
        "inner",
        split_by=["fingerprint"],
    )
    return materialize(members_df.select("fingerprint", "leader"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _encode_segment_counts() -> Column:
    """Replace each segment of ``fingerprint`` with the unary encoding of its bit count.

    Each bit then indicates which side of one boundary the point lies on, so the Hamming distance
    between two encoded points equals their Manhattan distance.
    """
    segment_mask = 2**_SEGMENT_BITS - 1
    count_exprs = {
        offset: f"bit_count(shiftright(fingerprint, {offset}) & {segment_mask})"
        for offset in range(0, _BITS, _SEGMENT_BITS)
    }
    unary_exprs = (
        f"shiftleft(shiftleft(1L, {count_sql}) - 1, {offset})"
        for offset, count_sql in count_exprs.items()
    )
    return expr(" | ".join(unary_exprs))


def _build_grid_masks(n_points: int, max_bits: int) -> list[int]:
    """Return a bit mask of each grid's boundaries, using the group count with the lowest cost."""
    if not 0 <= max_bits < _BITS:
        raise ValueError(f"max_bits must lie between 0 and {_BITS - 1}")

    def estimate_cost(n_groups: int) -> float:
        collisions_per_cell = n_points * _SAME_SIDE_PROBABILITY ** (
            _BITS * (1 - max_bits / n_groups)
        )
        return comb(n_groups, max_bits) * (_GRID_COST + collisions_per_cell)

    n_groups = min(range(max_bits + 1, _BITS + 1), key=estimate_cost)
    masks = [
        sum(
            1 << boundary
            for boundary in range(_BITS)
            if boundary % n_groups not in excluded_groups
        )
        for excluded_groups in combinations(range(n_groups), max_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_edges_in_tiles(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles, fingerprints, points = (
            column.to_numpy().view(np.uint64) for column in batch.columns
        )
        roots = np.arange(len(tiles))
        left = np.arange(len(tiles))
        for offset in count(1):
            left = left[left + offset < len(tiles)]
            left = left[tiles[left] == tiles[left + offset]]
            if not len(left):
                break
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_bits
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_bits
            ]
            roots = _union_sets(roots, matches, matches + offset)
        connected = np.flatnonzero(np.bincount(roots)[roots] > 1)
        signed_fingerprints = fingerprints.view(np.int64)
        yield pa.record_batch(
            {
                "fingerprint": signed_fingerprints[connected],
                "hub": signed_fingerprints[roots[connected]],
            }
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair, compressing paths so members point to their set's minimum."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
