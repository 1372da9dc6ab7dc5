"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``) and
``embeddings`` (``vec_id``, ``embedding``), each stored as ``<name>.parquet``.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from placevault.llm.decontamination import to_continuation_items, find_leaks
from placevault.llm.frames import materialize, text_or_empty
from placevault.llm.language_model import score_texts
from placevault.llm.packing import pack_documents
from placevault.llm.quality import CompressionClassifier
from placevault.llm.repeats import remove_repeats
from placevault.llm.secret_scan import SecretScanner
from placevault.llm.sharding import assign_shards, line_size_bytes
from placevault.llm.simhash import find_near_duplicate_groups
from placevault.llm.top_k import quantise, top_k_inner_products
from placevault.llm.url_filter import apply_url_rules
from placevault.runtime.sizing import repartition_small_input
from placevault.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
QUALITY_THRESHOLD = 0.7
CONTEXT_BYTES = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Keywords that indicate gambling or adult sites when they appear as whole words in a host name.
UNWANTED_HOST_WORDS = ("bets", "betting", "casino", "poker", "porn", "xxx")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that leaks a benchmark item, with the item and the overlap."""
    return find_leaks(
        _read_documents(spark, data_dir), load_benchmark_items(spark, data_dir)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 16 shards of nearly equal byte size."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        line_size_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_shards(materialize(sizes), 16, col("size"), sizes.columns)
    return sharded.selectExpr(
        *sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site ``rule``, falling back to a host blocklist ``pattern``."""
    templates = ("{}.*", "{}-*", "*-{}.*", "*-{}-*")
    patterns = {
        template.format(word): "block"
        for word in UNWANTED_HOST_WORDS
        for template in templates
    }
    rules, verdicts = zip(*(SITE_RULES | patterns).items())
    rules_df = spark.createDataFrame(pa.table({"rule": rules, "verdict": verdicts}))
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    is_pattern = col("rule").contains("*")
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        when(~is_pattern, col("rule")).alias("rule"),
        "verdict",
        when(is_pattern, col("rule")).alias("pattern"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 90% of the documents."""
    scores = score_texts(
        _read_documents(spark, data_dir), ~_is_held_out(10, 0), CONTEXT_BYTES
    )
    return scores.select(
        "doc_id", (~col("learnt")).alias("held_out"), *scores.columns[2:]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 integer inner products for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    return top_k_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    deduplicated = remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text"), window=200
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials from each document and count its candidates and secrets."""
    docs = _read_documents(spark, data_dir)
    return SecretScanner.for_corpus(docs).report(docs, col("source"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, training on 75% of the labels."""
    score = train_quality_classifier(spark, data_dir).score("text")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(4, 2).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token sequences."""
    return pack_with_checksums(_read_documents(spark, data_dir)).drop("ids")


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark table as question-answer pairs."""
    return to_continuation_items(read_table(spark, data_dir, "benchmark"))


def train_quality_classifier(
    spark: SparkSession, data_dir: str
) -> CompressionClassifier:
    """Train the classifier on the labelled documents, excluding the held-out 25%."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4, 2))
    return CompressionClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Return packed chunks with token ids and a CRC32, using the tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, tokenizer_path, END_ID, window=2048).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows in ``fold``. Rows with a null id have no fold and are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))
