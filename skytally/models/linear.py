"""Single-pass computation of means, covariances and linear regressions.

Spark aggregates the column cross-products into a small Gram matrix, which is solved on the
driver. Unlike MLlib's estimators, this needs no cached input and also handles constant columns
and underdetermined systems.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# L2 regularisation with the weight of one row. It only matters for small training sets.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class Moments:
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def correlation(self) -> np.ndarray:
        """Return the correlation matrix. Constant columns have zero off-diagonal entries."""
        stddev = np.sqrt(self.covariance.diagonal().clip(min=0))
        stddev[stddev == 0] = np.inf
        matrix = self.covariance / np.outer(stddev, stddev)
        np.fill_diagonal(matrix, 1)
        return matrix


@dataclass(frozen=True)
class LinearFit:
    """A linear model centred on the target mean `usual` and the feature means `usual_features`.

    `error` is the RMSE over the `count` training rows.
    """

    usual: float
    usual_features: Mapping[str, float]
    weights: Mapping[str, float]
    error: float
    count: int

    def predict(self) -> Column:
        """Return the prediction column. Null features are imputed with their training mean."""
        terms = (
            f"{weight!r}D * nvl(`{name}` - {self.usual_features[name]!r}D, 0)"
            for name, weight in self.weights.items()
        )
        return expr(" + ".join((f"{self.usual!r}D", *terms)))


def compute_moments(
    df: DataFrame, columns: Sequence[str], near: Sequence[float] = ()
) -> Moments:
    """Compute the population moments of `columns`, which must not contain nulls.

    Pass a typical row as `near` if values may vary little relative to their magnitude. It is
    subtracted before summing, which preserves precision and gives constant columns zero variance.
    """
    origin = np.array(near or [0] * len(columns), float)
    terms = [
        "1D",
        *(
            f"(`{name}` - {offset!r}D)"
            for name, offset in zip(columns, origin.tolist())
        ),
    ]
    upper = np.triu_indices(len(terms))
    sums_df = df.selectExpr(
        *(f"nvl(sum({terms[i]} * {terms[j]}), 0)" for i, j in zip(*upper))
    )
    gram = np.zeros((len(terms), len(terms)))
    gram[upper] = gram.T[upper] = sums_df.first()
    count = int(gram[0, 0])
    means = gram / max(count, 1)
    shift = means[0, 1:]
    return Moments(count, origin + shift, means[1:, 1:] - np.outer(shift, shift))


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Fit a ridge regression of `target` on `features`. With empty input, the model predicts 0."""
    moments = compute_moments(df, [*features, target])
    cov_xx = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    penalty = np.eye(len(features)) * _RIDGE_PENALTY / max(moments.count, 1)
    weights = np.linalg.lstsq(cov_xx + penalty, cov_xy)[0]
    residual_weights = np.append(-weights, 1)
    return LinearFit(
        usual=float(moments.mean[-1]),
        usual_features=dict(zip(features, moments.mean.tolist())),
        weights=dict(zip(features, weights.tolist())),
        error=float(
            np.sqrt(max(residual_weights @ moments.covariance @ residual_weights, 0))
        ),
        count=moments.count,
    )
