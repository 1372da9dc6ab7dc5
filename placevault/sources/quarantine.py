"""Single-pass writes of accepted and quarantined rows.

Both are partitions of one table, ``outcome=accepted`` and ``outcome=quarantined``. The rows are
computed once and committed together, so no row can be missing from both.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from placevault.sources import files

OUTCOME_COLUMN = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class ValidatedTable:
    """A table in which each row is marked as accepted or quarantined."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.filter(col(OUTCOME_COLUMN) == ACCEPTED).drop(OUTCOME_COLUMN)

    @property
    def quarantined(self) -> DataFrame:
        """The rows that failed validation."""
        return self.rows.filter(col(OUTCOME_COLUMN) == QUARANTINED).drop(OUTCOME_COLUMN)


def with_outcome(df: DataFrame, is_quarantined: Column) -> DataFrame:
    """Add the partition column that marks each row as accepted or quarantined."""
    return df.withColumn(
        OUTCOME_COLUMN, when(is_quarantined, QUARANTINED).otherwise(ACCEPTED)
    )


def write_with_quarantine(
    df: DataFrame,
    is_quarantined: Column,
    path: str,
    *partition_by: str,
    columns: Sequence[str] = ()
) -> ValidatedTable:
    """Overwrite ``path``, partitioned by outcome and then ``partition_by``, and read it back.

    If ``columns`` is given, only those columns and the outcome are written.
    """
    output_df = with_outcome(df, is_quarantined).select(
        *dict.fromkeys(columns or df.columns), OUTCOME_COLUMN
    )
    return ValidatedTable(
        files.write_partitioned(output_df, path, OUTCOME_COLUMN, *partition_by)
    )


def get_accepted_path(path: str) -> str:
    """Return the path of the accepted partition, which can be read as a standalone table."""
    return files.get_partition_path(path, OUTCOME_COLUMN, ACCEPTED)
