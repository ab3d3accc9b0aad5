"""Tests that compare approximate aggregates to exact values and evaluate models on holdout data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, fold, records
from tidyforce.operators.mutate import update_where
from tidyforce.plans.count_model import estimate_counts
from tidyforce.plans.industry_model import predict_industries
from tidyforce.queries.enrichment import impute_count_model, impute_industry_model
from tidyforce.queries.reports import (
    approx_distinct_companies,
    approx_layoff_size_quantiles,
)
from tidyforce.sources.releases import read_published
from tidyforce.sources.tables import read_layoff_records


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_approx_distinct_companies_is_within_five_percent(spark, folder):
    groups = grouped(
        read_layoff_records(spark, folder).collect(),
        lambda row: (fold(row.industry), row.layoff_date and row.layoff_date.year),
    )
    for industry, year, num_reports, estimate in approx_distinct_companies(
        spark, folder
    ).collect():
        group = groups.pop((fold(industry), year))
        exact_count = len(
            {fold((row.company or "").strip(" ")) for row in group} - {""}
        )
        assert industry is None or industry == min(row.industry for row in group)
        assert num_reports == len(group)
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)
    assert not groups


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    non_null_df = read_layoff_records(spark, folder).where("total_laid_off IS NOT NULL")
    groups = grouped(non_null_df.collect(), lambda row: fold(row.stage))
    for stage, n, *estimates in approx_layoff_size_quantiles(spark, folder).collect():
        counts = [row.total_laid_off for row in groups.pop(fold(stage))]
        assert n == len(counts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in counts
            assert sum(count < estimate for count in counts) <= (quantile + 0.005) * n
            assert sum(count <= estimate for count in counts) >= (quantile - 0.005) * n
    assert not groups


def test_count_model_beats_mean_baseline_and_publishes_rmse(
    spark, medium_folder, output
):
    splits = grouped(
        impute_count_model(spark, medium_folder, output).collect(), lambda r: r[-2]
    )
    baseline = fmean(math.log1p(row.total_laid_off) for row in splits["train"])

    def rmse(model):
        return (
            fmean(
                (model(r) - math.log1p(r.total_laid_off)) ** 2 for r in splits["test"]
            )
            ** 0.5
        )

    errors = rmse(lambda row: math.log1p(row.estimated_count)), rmse(
        lambda row: baseline
    )
    assert errors[0] < 0.6 * errors[1]
    evaluation = read_published(spark, output, "evaluation").first()
    assert tuple(evaluation) == pytest.approx((len(splits["test"]), *errors))


def test_count_model_preserves_input_and_adds_valid_estimates(spark, folder):
    estimates = impute_count_model(spark, folder).collect()
    assert to_multiset([row[:-2] for row in estimates]) == to_multiset(
        read_layoff_records(spark, folder)
    )
    assert all(0 <= row.estimated_count < math.inf for row in estimates)
    for same_feature_rows in grouped(
        estimates, lambda row: row[:3] + row[4:-2]
    ).values():
        assert len({row.estimated_count for row in same_feature_rows}) == 1


def test_holdout_counts_do_not_leak_into_estimates(spark, small_folder):
    reports_df = read_layoff_records(spark, small_folder)
    is_holdout = F.col("layoff_date") >= date(2025, 1, 1)
    modified_df = update_where(reports_df, is_holdout, {"total_laid_off": F.lit(9999)})
    before = sorted(
        row.estimated_count for row in estimate_counts(reports_df).collect()
    )
    after = sorted(
        row.estimated_count for row in estimate_counts(modified_df).collect()
    )
    assert after == pytest.approx(before)


def test_count_model_requires_only_one_training_row(spark):
    excluded = [
        {"total_laid_off": -1},
        {"total_laid_off": 5, "layoff_date": date(2025, 1, 1)},
    ]
    untrained = estimate_counts(records(spark, *excluded)).select(
        "data_split", "estimated_count"
    )
    assert to_multiset(untrained) == to_multiset([("missing", None), ("test", None)])
    trained = estimate_counts(records(spark, *excluded, {"total_laid_off": 40}))
    assert [row.estimated_count for row in trained.collect()] == pytest.approx([40] * 3)


def test_industry_model_beats_majority_class_baseline(spark, medium_folder, output):
    companies = impute_industry_model(spark, medium_folder, output).collect()
    splits = grouped(companies, lambda row: row.data_split)
    train, test = splits["train"], splits["test"]
    assert 0.15 <= len(test) / (len(test) + len(train)) <= 0.25
    [(majority_class, _)] = Counter(
        fold(row.known_industry) for row in train
    ).most_common(1)
    accuracy = fmean(
        fold(row.predicted_industry) == fold(row.known_industry) for row in test
    )
    baseline = fmean(majority_class == fold(row.known_industry) for row in test)
    assert accuracy > 4 * baseline
    evaluation = read_published(spark, output, "evaluation").first()
    assert tuple(evaluation) == pytest.approx((len(test), accuracy, baseline))


def test_industry_model_keeps_known_industry_and_predicts_only_training_labels(
    spark, folder
):
    named_rows = [
        row
        for row in read_layoff_records(spark, folder).collect()
        if (row.company or "").strip(" ")
    ]
    expected = []
    for reports in grouped(
        named_rows, lambda row: fold(row.company.strip(" "))
    ).values():
        industry_counts = Counter(row.industry for row in reports if row.industry)
        known_industry = max(
            sorted(industry_counts), key=industry_counts.get, default=None
        )
        expected.append(
            (min(row.company.strip(" ") for row in reports), known_industry)
        )
    companies = impute_industry_model(spark, folder).collect()
    assert to_multiset([row[:2] for row in companies]) == to_multiset(expected)
    assert all(
        (row.data_split == "missing") == (row.known_industry is None)
        for row in companies
    )
    training_labels = {
        row.known_industry for row in companies if row.data_split == "train"
    }
    assert {row.predicted_industry for row in companies} <= training_labels


def test_holdout_industries_do_not_leak_into_predictions(spark):
    industry_by_suffix = {"Bank": "Money", "Farm": "Food"}
    labels = {
        f"Firm{n} {suffix}": industry
        for n in range(40)
        for suffix, industry in industry_by_suffix.items()
    }

    def predict():
        reports = (
            {"company": name, "industry": industry} for name, industry in labels.items()
        )
        return predict_industries(
            records(spark, *reports, {"company": "Unseen Farm"})
        ).collect()

    before = predict()
    assert all(
        row.predicted_industry == industry_by_suffix[row.company[-4:]] for row in before
    )
    labels.update({row.company: "Decoy" for row in before if row.data_split == "test"})
    assert "Decoy" in labels.values()
    assert {(row[0], *row[2:]) for row in predict()} == {
        (row[0], *row[2:]) for row in before
    }


def test_predicted_industry_is_null_without_training_data(spark):
    predictions_df = predict_industries(
        records(spark, {"company": "Acme", "industry": ""})
    )
    assert predictions_df.collect() == [("Acme", None, "missing", None)]
