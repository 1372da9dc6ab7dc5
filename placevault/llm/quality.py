"""A quality classifier based on two zstandard dictionaries, trained on good and on bad text.

A text compresses better with the dictionary of its own class. Its margin is the difference between
the two compressed sizes, normalised by its length. A logistic function maps the margin to the
probability that the text is good.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from placevault.llm.frames import materialize, text_or_empty
from placevault.runtime.scratch import ScratchDir

# Compress in passages of this size, since back-references in a long text outweigh the dictionary.
_PASSAGE_BYTES = 2048
_DICTIONARY_BYTES = 112_640
_COMPRESSION_LEVEL = 3
# Short texts give noisy margins, so smooth each margin with this many bytes of average text.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class CompressionClassifier:
    """Holds the two dictionaries, the prior margin (``typical``) and the logistic coefficients."""

    bad: bytes
    good: bytes
    typical: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample_size: int = 20_000) -> Self:
        """Train on at most ``sample_size`` labelled documents, sampled by a hash of their id.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Ids with no valid label,
        conflicting labels or no matching document are ignored, and examples are deduplicated. Half
        of the sample trains the dictionaries, with one passage per document, and the other half
        calibrates the score. With no training examples, every text scores 0.5.
        """
        labels_by_doc = labels.filter(col("quality").cast("int").isin(0, 1)).groupBy(
            "doc_id"
        )
        consistent_labels = labels_by_doc.agg(
            avg(col("quality").cast("int")).alias("label")
        ).filter("label IN (0, 1)")
        sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            sample_size
        )
        labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("hash"))
        examples = labelled.withColumn("hash", xxhash64("text")).withColumn(
            "nth", row_number
        )

        with ScratchDir(docs.sparkSession) as scratch:
            examples = materialize(examples.filter("nth = 1"), scratch)
            is_train = col("hash") < 0
            passages = examples.filter(is_train).select(
                "hash", "label", _sample_passage()
            )
            sorted_passages = sorted(passages.distinct().collect())
            bad_dict, good_dict = (
                _train_dictionary(
                    [
                        bytes(passage)
                        for _, label, passage in sorted_passages
                        if label == target_label
                    ]
                )
                for target_label in (0, 1)
            )
            calibration_df = examples.filter(~is_train).select(
                _bytes_saved(bad_dict, good_dict, "text"),
                octet_length("text"),
                "label",
                "hash",
            )
            calibration_rows = sorted(set(calibration_df.collect()))
        saved, sizes, true_labels, _ = (
            np.array(calibration_rows, float).reshape(-1, 4).T
        )
        prior_margin = float(saved.sum() / max(sizes.sum(), 1))
        margins = (
            (sizes > 0) * (saved + _PRIOR_BYTES * prior_margin) / (sizes + _PRIOR_BYTES)
        )
        return cls(bad_dict, good_dict, prior_margin, *_calibrate(margins, true_labels))

    def margin(self, text: Column | str) -> Column:
        """Return the smoothed bytes saved by the good dictionary over the bad, per byte of text."""
        saved = _bytes_saved(self.bad, self.good, text) + _PRIOR_BYTES * self.typical
        size = octet_length(text)
        return when(size > 0, saved / (size + _PRIOR_BYTES)).otherwise(0.0)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. Null or empty text has a margin of 0."""
        return 1 / (1 + exp(-(self.margin(text) * self.slope + self.intercept)))

    def keep_good(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to rows that score at least ``threshold``, based only on their ``text``."""
        return docs.filter(self.score("text") >= threshold)


def _bytes_saved(bad_dict: bytes, good_dict: bytes, text: Column | str) -> Column:
    @arrow_udf("long")
    def bytes_saved(texts: pa.Array) -> pa.Array:
        compress_bad = _build_compressor(bad_dict).compress
        compress_good = _build_compressor(good_dict).compress

        def compute_savings(content: bytes) -> int:
            starts = range(0, len(content), _PASSAGE_BYTES)
            passages = (content[start : start + _PASSAGE_BYTES] for start in starts)
            return sum(
                len(compress_bad(passage)) - len(compress_good(passage))
                for passage in passages
            )

        contents = (value.as_py() or b"" for value in texts.cast(pa.large_binary()))
        return pa.array(map(compute_savings, contents), pa.int64())

    return bytes_saved(text)


def _sample_passage() -> Column:
    """Select one passage from each text, deterministically by its hash."""
    n_passages = greatest(floor(octet_length("text") / _PASSAGE_BYTES), lit(1))
    start = (pmod("hash", n_passages) * _PASSAGE_BYTES + 1).cast("int")
    return substring(col("text").cast("binary"), start, _PASSAGE_BYTES).alias("passage")


def _train_dictionary(passages: list[bytes]) -> bytes:
    """Train a dictionary, or return the concatenated passages if they already fit in one."""
    content = b"".join(passages)
    if len(content) <= _DICTIONARY_BYTES:
        return content
    trained = zstandard.train_dictionary(
        _DICTIONARY_BYTES, passages, k=256, d=8, level=_COMPRESSION_LEVEL
    )
    return trained.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on smoothed labels, using damped Newton steps."""
    n_good = labels.sum()
    targets = np.where(
        labels, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(2)
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
    return float(weights[0]), float(weights[1])
