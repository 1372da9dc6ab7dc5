"""Propensity model that estimates the probability of a binary label from categorical features."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    exp,
    from_json,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from placevault.runtime.scratch import ScratchDir


def hash_feature(name: str, value: Column) -> Column:
    """Hash a feature name and value to a long. Null is treated as its own category."""
    return xxhash64(lit(name), value)


@dataclass(frozen=True)
class PropensityModel:
    """Logistic regression on categorical features. Feature hashing avoids building a vocabulary."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features_col: str,
        label_col: str,
        *,
        n_features: int = 2**14,
        prior_std: float = 0.6,
    ) -> Self:
        """Fit the 0/1 ``label_col`` on ``features_col``, an array of :func:`hash_feature` values.

        Identical examples are aggregated first, so the optimiser iterates over weighted rows only.
        ``prior_std`` is the prior standard deviation of a feature's effect on the log-odds. It
        prevents overfitting to rare features, and its influence shrinks as the data grows.
        """
        with ScratchDir(df.sparkSession) as scratch:
            examples = df.groupBy(
                _sorted_distinct(features_col).alias("traits"),
                col(label_col).alias("label"),
            )
            weighted_df = scratch.materialise(examples.count())
            n_rows = weighted_df.agg(F.sum("count")).first()[0]
            if not n_rows:
                return cls(0.0, [0.0])
            hasher = HashingTF(
                inputCol="traits", outputCol="features", numFeatures=n_features
            )
            estimator = LogisticRegression(
                weightCol="count",
                regParam=1 / (prior_std**2 * n_rows),
                standardization=False,
                family="binomial",
                tol=1e-4,
            )
            model = estimator.fit(hasher.transform(weighted_df))
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def probability(self, features_col: str) -> Column:
        """Return the probability of label 1, or 0.5 if the training set was empty.

        The result is a plain column expression, so it also works on streaming DataFrames. Weights
        are looked up with ``hash`` because that is the function ``HashingTF`` applies to numbers.
        """
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")

        def add_weight(log_odds: Column, feature: Column) -> Column:
            return log_odds + weights[pmod(F.hash(feature), lit(len(self.weights)))]

        return 1 / (
            1
            + exp(
                -aggregate(
                    _sorted_distinct(features_col), lit(self.intercept), add_weight
                )
            )
        )


def _sorted_distinct(features_col: str) -> Column:
    return sort_array(array_distinct(features_col))
