"""Classifier that predicts a company's industry from its name.

The model is a decision list that maps each token in the training names to its most frequent
industry and a confidence score. A name is classified by its highest-confidence token. A fallback
token added to every name maps to the majority class, so every name gets a prediction. The list is
stored as a regular table, so the vocabulary can scale with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import empty_to_null, match_key
from tidyforce.operators.grouping import count, group_by, summarize, max_by_weight
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Exact
from tidyforce.plans.companies import get_reports_with_company
from tidyforce.sources.workspace import store

# Companies with a known industry are hashed by name into this many folds, and one is held out.
_FOLDS = 5
# Confidence is hits / (token count + _SMOOTHING), which prevents overconfidence in rare tokens.
_SMOOTHING = 5
_FALLBACK_TOKEN = ""


def predict_industries(reports: DataFrame) -> DataFrame:
    """Return one row per company with its ``known_industry``, ``data_split`` and prediction."""
    companies_df = store(_build_company_dataset(reports))
    tokens = F.regexp_extract_all(match_key("company"), F.lit(r"[\p{L}\p{N}]+"), 0)
    tokens_df = companies_df.withColumn(
        "word", F.explode(F.array_union(tokens, F.array(F.lit(_FALLBACK_TOKEN))))
    )
    rules_df = store(_fit_decision_list(tokens_df.where("data_split = 'train'")))
    rules_by_company = lookup(tokens_df, rules_df, [Exact("word")]).groupBy(
        *companies_df.columns
    )
    return rules_by_company.agg(
        max_by_weight("industry", "confidence").alias("predicted_industry")
    )


def evaluate(predictions_df: DataFrame) -> DataFrame:
    """Compute the test accuracy of the model and of a baseline using the training majority class."""
    normalized_df = predictions_df.withColumn("industry", match_key("known_industry"))
    class_counts_df = (
        normalized_df.where("data_split = 'train'").groupBy("industry").count()
    )
    majority_class = class_counts_df.agg(max_by_weight("industry", "count")).scalar()
    matches_df = normalized_df.where("data_split = 'test'").select(
        (F.col("industry") == match_key("predicted_industry"))
        .cast("int")
        .alias("model"),
        (F.col("industry") == majority_class).cast("int").alias("constant"),
    )
    return matches_df.agg(
        F.count("*").alias("test_companies"),
        F.avg("model").alias("model_accuracy"),
        F.avg("constant").alias("constant_accuracy"),
    )


def _build_company_dataset(reports: DataFrame) -> DataFrame:
    labels_df = get_reports_with_company(reports).select(
        "company", empty_to_null("industry").alias("industry")
    )
    counts_df = summarize(
        labels_df, ["company", Exact("industry")], reports=count("industry")
    )
    companies_df = group_by(
        counts_df, ["company"], known_industry=max_by_weight("industry", "reports")
    )
    is_test = F.pmod(F.xxhash64(match_key("company")), _FOLDS) == 0
    data_split = (
        F.when(F.isnull("known_industry"), "missing")
        .when(is_test, "test")
        .otherwise("train")
    )
    return companies_df.withColumn("data_split", data_split)


def _fit_decision_list(tokens_df: DataFrame) -> DataFrame:
    counts_df = group_by(
        tokens_df, [Exact("word"), "known_industry"], hits=F.count("*")
    )
    return counts_df.groupBy("word").agg(
        max_by_weight("known_industry", "hits").alias("industry"),
        (F.max("hits") / (F.sum("hits") + _SMOOTHING)).alias("confidence"),
    )
