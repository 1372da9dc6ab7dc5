"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import table
from tests.support.tables import get_data_dir

SYLLABLES = "ka lo mi ren tu sha vel or en dis pra qué ñu ßa zo it".split()


def prose(seed: object, n_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(
    long_text_words: int = 20_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, non-ASCII and very long text, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "ÉCOLE École\u00a0école\u2003日本語 😀 \x00 \x1c end\n\n"),
        (None, prose("nameless", 60)),
        (None, None),
        (9005, prose("twice", 80)),
        (9005, prose("twice", 80)),
        (9006, prose("one id", 50)),
        (9006, prose("two texts", 50)),
        (-9007, prose("long", long_text_words)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with each extra column set to its own name as a literal."""
    docs_df = table(spark, "doc_id long, text string", rows).coalesce(3)
    return docs_df.withColumns({name: lit(name) for name in extra_columns})


def tokenize_lowercase(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only the letters A to Z."""
    return re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def get_dataset_path(scale: str = "sf0.001") -> str:
    """Return the directory of the test dataset for a scale factor."""
    return str(get_data_dir(scale))


def read_dataset_rows(name: str, columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read a test dataset table as tuples, selecting the space-separated column names."""
    arrow_table = pq.read_table(
        f"{get_dataset_path(scale)}/{name}.parquet", columns=columns.split()
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
