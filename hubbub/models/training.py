"""Shared training utilities: deterministic row ordering and linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expm1, greatest, lit

from hubbub.scratch import checkpoint

# Round weights to this many decimals to mask floating-point differences caused by summation order.
_WEIGHT_DECIMALS = 6


def sort_deterministically(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort ``df`` by ``keys`` so that seeded sampling is reproducible."""
    return checkpoint(df.repartition(num_partitions, *keys).sortWithinPartitions(*keys))


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a lightly regularised ridge regression and return its prediction expression, or 0 for empty input."""
    if train_df.isEmpty():
        return lit(0.0)
    feature_columns = {f"x{index}": feature for index, feature in enumerate(features)}
    assembled_df = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(train_df.withColumns(feature_columns))
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        assembled_df.select("features", label.alias("label"))
    )
    weights = [
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
    return sum(
        (feature * weight for feature, weight in zip(features, weights[1:])),
        lit(weights[0]),
    )


def inverse_log1p(log_value: Column) -> Column:
    """Invert ``log1p``, clamping the result to a minimum of 0."""
    return expm1(greatest(log_value, lit(0.0)))
