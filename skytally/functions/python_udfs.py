"""Pandas UDFs for operations with no Spark built-in. They run on Arrow batches.

The module is pickled by value with each task, so executors do not need this package installed.
"""

import json
import sys
import unicodedata

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, trim

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_MAX_SLOPES_PER_CHUNK = 2**20


def spelling_key(col_name: str) -> Column:
    """Trim the text, normalise it to Unicode NFC and convert it to lowercase."""

    @pandas_udf("string")
    def normalize_text(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), "ignore"
        )

    return normalize_text(trim(col_name))


def json_paths(col_name: str) -> Column:
    """Return the distinct (`path`, `json_type`) pairs for all values in each JSON object."""

    @pandas_udf("array<struct<path: string, json_type: string>>")
    def extract_paths(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _extract_typed_paths(json.loads(text)))

    return extract_paths(col_name)


def slope_summary(col_name: str) -> Column:
    """Return the `median` pairwise slope (Theil-Sen) and the `rising` and `falling` slope counts.

    The column is an array of two or more structs with an ascending integer `x` and a `y` with two
    decimal places. Series of equal length are stacked into one array and processed together.
    """

    @pandas_udf("median double, rising bigint, falling bigint")
    def summarize_slopes(x_arrays: pd.Series, y_arrays: pd.Series) -> pd.DataFrame:
        lengths = x_arrays.map(len).to_numpy()
        summaries = np.empty((len(x_arrays), 3))
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            chunk_size = max(2 * _MAX_SLOPES_PER_CHUNK // length**2, 1)
            for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                x, y = (
                    np.stack(series.to_numpy()[chunk])
                    for series in (x_arrays, y_arrays)
                )
                slopes = _pairwise_differences(np.rint(y * 100))
                slopes /= _pairwise_differences(x)
                rising = (slopes > 0).sum(axis=1)
                falling = (slopes < 0).sum(axis=1)
                median = np.median(slopes, axis=1, overwrite_input=True) / 100 + 0.0
                summaries[chunk] = np.column_stack([median, rising, falling])
        return pd.DataFrame(summaries, columns=["median", "rising", "falling"])

    return summarize_slopes(f"{col_name}.x", f"{col_name}.y")


def mahalanobis_summary(z_scores: Column, correlation: np.ndarray) -> Column:
    """Compute a multivariate outlier score from a struct of z-scores, ignoring null fields.

    Returns the squared Mahalanobis `distance`, the number of non-null `measures`, and the
    zero-based index of the `leading` measure, the one least explained by the others.
    """

    @pandas_udf("distance double, measures int, leading int")
    def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
        values = batch.to_numpy(float)
        is_observed = ~np.isnan(values)
        bitmasks = is_observed @ (1 << np.arange(values.shape[1]))
        distance = np.zeros(len(values))
        leading = np.zeros(len(values), int)
        for bitmask in np.unique(bitmasks[bitmasks > 0]):
            rows = np.flatnonzero(bitmasks == bitmask)
            observed_cols = np.flatnonzero(is_observed[rows[0]])
            precision = np.linalg.inv(correlation[np.ix_(observed_cols, observed_cols)])
            observed = values[np.ix_(rows, observed_cols)]
            residuals = observed @ precision
            distance[rows] = (residuals * observed).sum(axis=1)
            leading[rows] = observed_cols[
                (residuals**2 / precision.diagonal()).argmax(axis=1)
            ]
        return pd.DataFrame(
            {"distance": distance, "measures": is_observed.sum(1), "leading": leading}
        )

    return score_batch(z_scores)


def _extract_typed_paths(document: dict) -> list[dict[str, str]]:
    typed_paths = set()
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        typed_paths.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack += ((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
    return [{"path": path, "json_type": json_type} for path, json_type in typed_paths]


def _pairwise_differences(series: np.ndarray) -> np.ndarray:
    """Return one difference (a - b or b - a) per unordered pair of entries in each row.

    Circular shifts of up to half the row length produce each pair once. For even lengths the
    last shift produces its pairs twice, so its second half is dropped.
    """
    num_rows, length = series.shape
    shifted = sliding_window_view(np.tile(series, 2), length, axis=1)[
        :, 1 : length // 2 + 1
    ]
    return (shifted - series[:, None]).reshape(num_rows, -1)[
        :, : length * (length - 1) // 2
    ]
