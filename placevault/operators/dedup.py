"""Deduplicate rows and select the latest version of each record.

These operators use aggregations rather than window functions. Partial aggregation runs before the
shuffle, so even a heavily skewed key shuffles only one row per task.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, first, isnotnull, lit, max_by, struct

from placevault.functions import ColumnOrName
from placevault.functions.binding import quoted
from placevault.functions.digests import fingerprint
from placevault.operators.joins import lookup_join
from placevault.operators.nested import compute_once
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import use_concurrent_writers
from placevault.runtime.sizing import hot_keys_by_count

REST_DIGEST = "_rest"
MATCH_KEY = "_likeness"


def select_with_digest(df: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Select ``cols`` plus :data:`REST_DIGEST`, a SHA-256 digest of the columns not named in them.

    Row equality is preserved, so the result can be deduplicated without shuffling wide records.
    """
    selected_names = {col for col in cols if isinstance(col, str)}
    remaining_dtypes = {
        quoted(name): data_type
        for name, data_type in df.dtypes
        if name not in selected_names
    }
    # A digest would distinguish 0.0 from -0.0, so floating-point columns are left unhashed.
    float_cols = [
        name
        for name, data_type in remaining_dtypes.items()
        if re.search("double|float", data_type)
    ]
    digest = fingerprint(*(name for name in remaining_dtypes if name not in float_cols))
    return df.select(*cols, struct(digest, *float_cols).alias(REST_DIGEST))


def dedup_with_counts(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Deduplicate on all columns, including nested ones, and add each row's occurrence count."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def dedup_by_key(df: DataFrame, key_col: str, count_col: str = "n_copies") -> DataFrame:
    """Keep one arbitrary row per ``key_col`` value, dropping the key and adding its row count."""
    row = struct(*(column for column in df.columns if column != key_col))
    deduped_df = df.groupBy(key_col).agg(
        first(row).alias("_row"), count("*").alias(count_col)
    )
    return deduped_df.select("_row.*", count_col)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``order_by``, plus ``aggregates`` over all the key's rows."""
    row = struct(*(column for column in df.columns if column not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(row, struct(*order_by)).alias("_row"), *aggregates
    )
    return latest_df.select(*keys, "_row.*", *latest_df.columns[len(keys) + 1 :])


def count_duplicate_keys(
    df: DataFrame, match_key: Column, scratch: ScratchDir
) -> DataFrame:
    """Return each duplicated ``match_key`` value as :data:`MATCH_KEY`, with its ``count``."""
    return scratch.materialise(
        df.groupBy(match_key.alias(MATCH_KEY)).count().filter("count > 1")
    )


def split_unique_and_duplicates(
    df: DataFrame,
    match_key: Column,
    duplicate_keys: DataFrame,
    stored_at: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a null or unique ``match_key`` and rows with a duplicated one.

    With a cheap hash as the match key, an expensive comparison only needs to run on the second
    DataFrame. ``duplicate_keys`` is the result of :func:`count_duplicate_keys`. Both outputs come
    from one join, so a plan that uses both shuffles the rows at most once but evaluates the join
    twice. If ``stored_at`` is set to a new path, the join runs once and each output is read from
    its own partition directory there.
    """
    joined_df = lookup_join(
        df.withColumn(MATCH_KEY, match_key),
        duplicate_keys.select(MATCH_KEY, lit(True).alias("_found")),
        [MATCH_KEY],
        hot_keys=lambda: hot_keys_by_count(duplicate_keys, [MATCH_KEY], "count"),
    )
    flagged_df = compute_once(joined_df, {"_twin": isnotnull("_found")}).drop(
        MATCH_KEY, "_found"
    )
    if stored_at:
        with use_concurrent_writers(df.sparkSession):
            flagged_df.write.parquet(stored_at, partitionBy="_twin")
        flagged_df = df.sparkSession.read.schema(flagged_df.schema).parquet(stored_at)
    return flagged_df.filter("NOT _twin").drop("_twin"), flagged_df.filter(
        "_twin"
    ).drop("_twin")


def unique_rows_path(stored_at: str) -> str:
    """Return the path of the unique-rows partition from :func:`split_unique_and_duplicates`."""
    return f"{stored_at}/_twin=false"
