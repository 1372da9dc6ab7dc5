"""Credential detection and redaction, with a random forest to filter out false positives.

A high-recall regex extracts candidates. A forest trained on labelled findings scores each one on
its length, character transitions, dictionary coverage, path and surrounding words. The trees are
compiled to SQL, so a scan is a single projection in the JVM, with no Python UDF and no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from placevault.functions.binding import let_sql, literal
from placevault.llm.frames import materialize
from placevault.llm.secret_examples import generate_synthetic_findings
from placevault.llm.secret_features import (
    CANDIDATE_PATTERN,
    get_frequent_words,
    features_sql,
)
from placevault.operators.schema import unused_column_names
from placevault.runtime.scratch import ScratchDir

_FINDING_FIELDS = ("value", "before", "after", "path")
_CONTEXT_CHARS = 40
_WHITESPACE_PATTERN = r"\s+"


@dataclass(frozen=True)
class SecretScanner:
    """A trained scanner: dictionary, trees as SQL over feature array ``x``, and score threshold."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        n_trees: int = 21,
        depth: int = 9,
    ) -> Self:
        """Train on all findings with a non-null ``is_secret`` label.

        The input must have ``value``, ``before``, ``after`` and ``path``, as returned by
        :meth:`findings`. Nulls in these columns are treated as empty strings.

        Raises:
            ValueError: the findings do not include both secrets and false positives.
        """
        finding = struct(
            *(coalesce(field, lit("")).alias(field) for field in _FINDING_FIELDS)
        )
        labelled_df = findings.filter(isnotnull("is_secret")).select(
            finding.alias("finding"), col("is_secret").cast("double").alias("label")
        )
        features_df = labelled_df.selectExpr(
            "label", f"{features_sql('finding', dictionary)} AS x"
        )
        with ScratchDir(findings.sparkSession) as scratch:
            train_df = materialize(features_df, scratch)
            if train_df.selectExpr("min(label) < max(label)").first()[0] is not True:
                raise ValueError("training needs both secrets and false positives")
            forest = RandomForestClassifier(
                numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=0
            ).fit(train_df.select("label", array_to_vector("x").alias("features")))
        tree_lines = (
            iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees
        )
        return cls(tuple(dictionary), tuple(map(_parse_tree_to_sql, tree_lines)))

    @classmethod
    def for_corpus(cls, docs: DataFrame) -> Self:
        """Train on synthetic findings, using the corpus's most frequent words as the dictionary."""
        dictionary = get_frequent_words(docs)
        return cls.fit(
            generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
        )

    def redact(
        self, docs: DataFrame, path: Column | None = None, marker: str = "[REDACTED]"
    ) -> DataFrame:
        """Replace every secret in ``text`` with ``marker``, preserving all rows and columns.

        ``path`` is the row's source path and is treated as empty if omitted or null. Rows are
        scored independently, and null texts stay null.
        """
        (doc_col,) = unused_column_names(docs, "doc")
        redacted_text = expr(self._over_candidates(doc_col, self._redacted_sql(marker)))
        return (
            docs.withColumn(doc_col, _document_struct(path))
            .withColumn("text", redacted_text)
            .drop(doc_col)
        )

    def report(
        self, docs: DataFrame, path: Column | None = None, marker: str = "[REDACTED]"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_candidates``, ``n_secrets`` and the redacted ``text`` per row."""
        report_sql = f"""array(named_struct(
            'n_candidates', size(found),
            'n_secrets', size(filter(scores, score -> score >= {self.threshold})),
            'text', {self._redacted_sql(marker)}))"""
        input_df = docs.select("doc_id", _document_struct(path).alias("doc"))
        return input_df.selectExpr(
            "doc_id", f"inline({self._over_candidates('doc', report_sql)})"
        )

    def findings(self, docs: DataFrame, path: Column | None = None) -> DataFrame:
        """Return one row per candidate, for review and training. Secrets appear in plaintext.

        The columns are ``doc_id``, ``start`` (zero-based character offset), ``value``, ``before``,
        ``after``, ``path``, ``score`` (the fraction of trees voting secret) and ``is_secret``.
        """
        scored_sql = """transform(found, (finding, at) ->
            named_struct('at', at, 'gap', length(gaps[at]), 'f', finding, 'score', scores[at]))"""
        input_df = docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            _document_struct(path).alias("doc"),
        )
        candidates_df = input_df.selectExpr(
            "doc_id", "row", f"inline({self._over_candidates('doc', scored_sql)})"
        )
        running_window = Window.partitionBy("row").orderBy("at")
        end_offset = F.sum(col("gap") + length("f.value")).over(running_window)
        return materialize(candidates_df).select(
            "doc_id",
            (end_offset - length("f.value")).alias("start"),
            "f.*",
            "score",
            (col("score") >= self.threshold).alias("is_secret"),
        )

    def _redacted_sql(self, marker: str) -> str:
        replacement_sql = (
            f"IF(score >= {self.threshold}, {literal(marker)}, finding.value)"
        )
        return f"""array_join(zip_with(
            gaps, zip_with(found, scores, (finding, score) -> {replacement_sql}),
            (gap, shown) -> concat_ws('', gap, shown)), '')"""

    def _over_candidates(self, doc_col: str, body_sql: str) -> str:
        """Bind ``found`` (candidates), ``scores`` and ``gaps`` (other text) in ``body_sql``."""
        text = f"{doc_col}.text"
        pattern = literal(CANDIDATE_PATTERN)
        # The keyword before a value may be followed by long whitespace, or be a candidate itself.
        before_sql = f"""concat(
            IF(at > 0 AND trim(between[at]) = '', hits[at - 1], ''),
            between[at],
            regexp_replace(leads[at], {literal(_WHITESPACE_PATTERN)}, ' '))"""
        finding_sql = f"""named_struct(
            'value', substring(hit, length(leads[at]) + 1),
            'before', right({before_sql}, {_CONTEXT_CHARS}),
            'after', left(gaps[at + 1], {_CONTEXT_CHARS}),
            'path', {doc_col}.path)"""
        mean_vote_sql = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        score_sql = let_sql(
            "x", features_sql("finding", self.dictionary), mean_vote_sql
        )
        bindings = {
            "hits": f"regexp_extract_all({text}, {pattern}, 0)",
            "leads": f"IF(size(hits) = 0, hits, regexp_extract_all({text}, {pattern}, 1))",
            "between": f"IF(size(hits) = 0, array({text}), split({text}, {pattern}))",
            "gaps": "zip_with(between, leads, (gap, lead) -> concat_ws('', gap, lead))",
            "found": f"transform(coalesce(hits, array()), (hit, at) -> {finding_sql})",
            "scores": f"transform(found, finding -> {score_sql})",
        }
        for name, value in reversed(bindings.items()):
            body_sql = let_sql(name, value, body_sql)
        return body_sql


def _document_struct(path: Column | None) -> Column:
    path_or_empty = lit("") if path is None else coalesce(path.cast("string"), lit(""))
    return struct("text", path_or_empty.alias("path"))


def _parse_tree_to_sql(lines: Iterator[str]) -> str:
    """Recursively convert the next subtree in Spark's ``toDebugString`` output to SQL."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _parse_tree_to_sql(lines)
    next(lines)
    return f"IF(x[{feature}] <= {threshold}D, {left_sql}, {_parse_tree_to_sql(lines)})"
