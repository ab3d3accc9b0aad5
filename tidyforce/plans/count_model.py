"""Regression model for estimating missing layoff counts.

A ridge regression predicts the log count from the laid-off fraction, funds raised, stage and
industry. Each company's mean residual, shrunk towards zero, is then added as a proxy for workforce
size, which is not available in the data. The latest reports are held out for testing.

Reports are grouped by feature values. The regression is fitted to the group means, weighted by
group size, so the cost of fitting does not grow with the number of reports.
"""

from __future__ import annotations

import datetime
import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import match_key
from tidyforce.operators.grouping import group_by_key
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Exact
from tidyforce.schemas import (
    LAID_OFF_COUNT_COL,
    LAYOFF_DATE_COL,
    LAID_OFF_FRACTION_COL,
    FUNDS_RAISED_COL,
)
from tidyforce.sources.workspace import checkpoint, store

TEST_START_DATE = datetime.date(2025, 1, 1)

_STEPS_PER_LOG_UNIT = 4
_LABEL_BUCKETS = 256
_RIDGE_PENALTY = 0.01
# A company's mean residual gets a weight of 0.5 when it has this many training reports.
_COMPANY_SHRINKAGE = 2
_MAX_LOG_COUNT = math.log(2**31)


def estimate_counts(
    reports: DataFrame, test_start: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Add ``data_split`` and ``estimated_count`` to every report; reported counts are unchanged."""
    data_split = (
        F.when(
            F.isnull(LAID_OFF_COUNT_COL) | (F.col(LAID_OFF_COUNT_COL) < 0), "missing"
        )
        .when(F.col(LAYOFF_DATE_COL) >= test_start, "test")
        .otherwise("train")
    )
    reports = reports.withColumn("data_split", data_split)
    features = {**_numeric_features(), **_label_features()}
    target = F.when(F.col("data_split") == "train", F.log1p(LAID_OFF_COUNT_COL))
    features_df = reports.withColumns({**features, "_target": target})
    group_keys = [Exact(name) for name in features]
    groups_df = checkpoint(
        features_df.groupBy(group_keys).agg(
            F.avg("_target").alias("label"), F.count("_target").alias("n")
        )
    )
    if groups_df.where("n > 0").isEmpty():
        return reports.withColumn("estimated_count", F.lit(None).cast("double"))

    predictions_df = (
        _build_regression_pipeline().fit(groups_df.where("n > 0")).transform(groups_df)
    )
    scored_df = lookup(
        features_df, store(predictions_df.select(*group_keys, "prediction")), group_keys
    )
    offset = F.sum(F.col("_target") - F.col("prediction")) / (
        F.count("*") + _COMPANY_SHRINKAGE
    )
    offsets_df = store(
        group_by_key(
            scored_df.where(F.isnotnull("_target")), ["company"], _level=offset
        )
    )

    log_count = F.col("prediction") + F.coalesce("_level", F.lit(0.0))
    estimate = F.expm1(
        F.least(F.greatest(log_count, F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
    )
    joined_df = lookup(scored_df, offsets_df, ["company"])
    return joined_df.select(*reports.columns, estimate.alias("estimated_count"))


def evaluate(estimates_df: DataFrame) -> DataFrame:
    """Compute the test RMSLE of the model and of a baseline using the mean training log count."""
    actual = F.log1p(LAID_OFF_COUNT_COL)
    baseline = estimates_df.where("data_split = 'train'").agg(F.avg(actual)).scalar()
    errors_df = estimates_df.where("data_split = 'test'").select(
        (F.log1p("estimated_count") - actual).alias("model"),
        (baseline - actual).alias("constant"),
    )
    return errors_df.agg(
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg(F.col("model") ** 2)).alias("model_error"),
        F.sqrt(F.avg(F.col("constant") ** 2)).alias("constant_error"),
    )


def _numeric_features() -> dict[str, Column]:
    """Return log-binned features, plus indicators so missing values get their own coefficient."""

    def to_log_bin(value: Column) -> Column:
        return F.floor(F.log1p(F.greatest(value, F.lit(0))) * _STEPS_PER_LOG_UNIT)

    return {
        "_log_percent": to_log_bin(F.col(LAID_OFF_FRACTION_COL).cast("double") * 100),
        "_no_fraction": F.isnull(LAID_OFF_FRACTION_COL),
        "_log_funds": to_log_bin(F.col(FUNDS_RAISED_COL)),
        "_no_funds": F.isnull(FUNDS_RAISED_COL),
    }


def _label_features() -> dict[str, Column]:
    return {
        f"_{name}": F.coalesce(match_key(name), F.lit(""))
        for name in ("stage", "industry")
    }


def _build_regression_pipeline() -> Pipeline:
    category_cols = list(_label_features())
    numeric_cols = list(_numeric_features())
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=category_cols, outputCol="labels", numFeatures=_LABEL_BUCKETS
            ),
            VectorAssembler(inputCols=[*numeric_cols, "labels"], outputCol="features"),
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY, weightCol="n"),
        ]
    )
