"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on Spark DataFrames.

Each byte is decomposed into eight binary decisions. A node is keyed by a decision (the preceding
bits of the same byte) and a context of 0 to ``depth`` preceding bytes. It holds a
Krichevsky-Trofimov (KT) estimate, and its weighted probability is the mean of that estimate and the
product over its children, whose contexts are one byte longer. Both depend only on counts, so the
tree is computed as a chain of aggregations and is independent of input order.

An n-gram is ``depth + 1`` bytes packed into a long, with the predicted byte least significant.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, log10, shiftright, when

from placevault.llm.frames import materialize
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import session_setting

MAX_DEPTH = 6
_NODE_KEY = ["context", "decision"]
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute the ``log10`` probability of each ``gram``'s last byte given its preceding bytes.

    ``ngrams`` is a materialized table of distinct n-grams and their training counts ``n``. N-grams
    that are only needed for scoring have a count of 0. Each probability is the weighted tree's
    prediction after seeing all the training data.
    """
    spark = ngrams.sparkSession
    ngrams = ngrams.withColumn("context", shiftright("gram", 8))
    with ScratchDir(spark) as scratch:
        leaves = _mix_probabilities_top_down(
            _compute_weights_bottom_up(_explode_bit_decisions(ngrams), depth, scratch),
            scratch,
        )
        bit_prob = when(col("bit") == 1, col("p_one")).otherwise(col("p_zero"))
        # An n-gram's eight decisions share a context, so they are exploded and summed in one task.
        nodes = leaves.repartition("context").hint("shuffle_hash")
        joined = _explode_bit_decisions(ngrams.repartition("context")).join(
            nodes, _NODE_KEY
        )
        log_probs = joined.groupBy("context", "gram").agg(
            F.sum(log10(bit_prob)).alias("log10")
        )
        with session_setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, False):
            return materialize(log_probs.drop("context"))


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    return ngrams.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "gram",
        "n",
        "context",
        "CAST(shiftright(gram & 255 | 256, place + 1) AS INT) AS decision",
        "shiftright(gram, place) & 1 AS bit",
    )


def _compute_weights_bottom_up(
    decisions: DataFrame, depth: int, scratch: ScratchDir
) -> list[DataFrame]:
    """Return each level's nodes, root first, with bit counts and the KT mixing weight ``stop``."""
    kt_log_prob = _log_kt(col("zeros"), col("ones"))
    bit_counts = decisions.groupBy(*_NODE_KEY).agg(
        expr("sum(n * (1 - bit)) AS zeros"), expr("sum(n * bit) AS ones")
    )
    levels = [
        materialize(
            bit_counts.withColumns({"weighted": kt_log_prob, "stop": lit(1.0)}), scratch
        )
    ]
    for context_length in reversed(range(depth)):
        by_parent = levels[0].groupBy(
            _context_suffix(context_length).alias("context"), "decision"
        )
        parent_totals = by_parent.agg(
            expr("sum(zeros) AS zeros"),
            expr("sum(ones) AS ones"),
            expr("sum(weighted) AS split"),
        )
        weighted_nodes = parent_totals.withColumn("own", kt_log_prob).selectExpr(
            *_NODE_KEY,
            "zeros",
            "ones",
            "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS weighted",
            "1 / (1 + exp(split - own)) AS stop",
        )
        levels.insert(0, materialize(weighted_nodes, scratch))
    return levels


def _mix_probabilities_top_down(
    levels: list[DataFrame], scratch: ScratchDir
) -> DataFrame:
    """Return the leaf nodes with ``p_zero`` and ``p_one`` mixed along each root-to-leaf path."""

    def add_estimate(nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr(
            *_NODE_KEY,
            "p_zero + rest * stop * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + rest * stop * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "rest * (1 - stop) AS rest",
        )

    mixed = add_estimate(
        levels[0].selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS rest")
    )
    for parent_length, nodes in enumerate(levels[1:]):
        children = nodes.withColumn("parent", _context_suffix(parent_length))
        parents = mixed.withColumnRenamed("context", "parent")
        mixed = materialize(
            add_estimate(children.join(parents, ["parent", "decision"])), scratch
        )
    return mixed


def _context_suffix(length: int) -> Column:
    return col("context").bitwiseAND(256**length - 1)


def _log_kt(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for the given bit counts."""
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(x: Column, shift: int = 8) -> Column:
    """Approximate log-gamma to about 1e-11 using Stirling's series evaluated at ``x + shift``."""
    z = x + shift
    correction = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    rising_factorial = reduce(mul, (x + step for step in range(shift)))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + correction
        - log(rising_factorial)
    )
