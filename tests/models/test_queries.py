"""Evaluate the models on held-out dates against simple baselines."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.defaults import FORECAST_CUTOFF, LAPSE_CUTOFF, SALES_CUTOFF
from forecourt.models import demand, lapse, prices, queries, segments, sql
from forecourt.plans.cleaning import get_valid_sales
from forecourt.reports.sql import STANDARDIZED_SALES
from forecourt.schemas import AFTER_SALES_RAW, SALES_RAW
from forecourt.session import create_small_df
from forecourt.sources.extract import Extract
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    query_name,
    run_sql_to_pandas,
    make_table_df,
)

# For each model: the prediction column, its valid range, and reference SQL for the other columns.
CASES = [
    (queries.impute_missing_prices, ("estimated_price", 1, 2**63), sql.SALES_TO_PRICE),
    (
        queries.predict_service_lapse,
        ("lapse_score", 0, 1),
        sql.RECENTLY_SERVICED_VEHICLES,
    ),
    (queries.customer_segments, ("segment", 0, 4), sql.CUSTOMER_ACTIVITY),
    (
        queries.forecast_service_demand,
        ("forecast", 0, 1e18),
        sql.VISITS_ON_FORECAST_DAYS,
    ),
    (queries.detect_unmarked_companies, ("company_score", 0, 1), sql.NAMED_CUSTOMERS),
]


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "learned", "rest"), CASES, ids=query_name)
def test_every_row_has_prediction_in_range(
    spark, request, folder, query, learned, rest
):
    data_dir, (prediction_col, lower_bound, upper_bound) = (
        request.getfixturevalue(folder),
        learned,
    )
    predictions_df = query(spark, data_dir)
    assert_matches_sql(predictions_df.drop(prediction_col), rest, data_dir)
    assert all(
        lower_bound <= row[prediction_col] <= upper_bound
        for row in predictions_df.collect()
    )


def test_price_estimates_halve_median_baseline_error(spark, sample_dir):
    sales = run_sql_to_pandas(
        f"FROM ({STANDARDIZED_SALES}) WHERE invoice_date < '{SALES_CUTOFF}'", sample_dir
    )
    predictions = (
        queries.impute_missing_prices(spark, sample_dir)
        .where("price_clean > 0")
        .toPandas()
    )

    def median_relative_error(estimate):
        return (
            (estimate - predictions.price_clean).abs() / predictions.price_clean
        ).median()

    overall_median = sales.query("price_clean > 0").price_clean.median()
    assert (
        median_relative_error(predictions.estimated_price)
        <= median_relative_error(overall_median) / 2
    )


def test_price_estimates_are_robust_to_placeholder_dates_and_mistyped_prices(spark):
    raw_prices = {
        1900: "5",
        1970: "7",
        2021: "1.000",
        2022: "1.100",
        2023: "1.210",
        2024: "1.331",
    }
    rows = [
        {"invoice_date": date(year, 1, 1), "price": price}
        for year, price in raw_prices.items()
    ]
    sales_df = make_table_df(
        spark, SALES_RAW, *[row | {"model": "Orva"} for row in rows]
    )
    model = prices.fit_price_model(get_valid_sales(sales_df), SALES_CUTOFF)
    unpriced_df = make_table_df(
        spark, SALES_RAW, {"model": " órva", "invoice_date": date(2025, 1, 1)}
    )
    estimate = (
        prices.estimate_prices(unpriced_df, model, SALES_CUTOFF).first().estimated_price
    )
    assert estimate == pytest.approx(1464, rel=0.01)


def test_price_trend_extrapolates_only_to_plausible_dates(spark):
    raw_prices = {2023: "1.000.000", 2024: "1.100.000"}
    rows = [
        {"invoice_date": date(year, 7, 1), "price": price}
        for year, price in raw_prices.items()
    ]
    model = prices.fit_price_model(
        get_valid_sales(make_table_df(spark, SALES_RAW, *rows)), SALES_CUTOFF
    )
    expected = {2003: 1e6 / 1.1**20, 1900: 1.21e6, 9999: 1.21e6}
    unpriced_df = make_table_df(
        spark, SALES_RAW, *[{"invoice_date": date(y, 7, 1)} for y in expected]
    )
    predictions = prices.estimate_prices(unpriced_df, model, SALES_CUTOFF).collect()
    estimates_by_year = {
        row.invoice_date.year: row.estimated_price for row in predictions
    }
    assert estimates_by_year == pytest.approx(expected, rel=0.01)


def test_old_visits_affect_forecasts_and_lapse_scores(spark):
    def make_visits_df(*visits):
        rows = [
            {"vin": vin, "model": "Orva", "service_date": day} for vin, day in visits
        ]
        return make_table_df(spark, AFTER_SALES_RAW, *rows)

    recent_visits = [("A", date(2025, 1, 6)), ("A", date(2026, 2, 2))]
    old_visits = [("B", date(2015, 3, 3))] * 9
    sales_rows = [{"vin": vin, "invoice_date": date(2010, 1, 1)} for vin in "AB"]
    sales_df = make_table_df(spark, SALES_RAW, *sales_rows)
    forecasts, scores = set(), []
    for visits_df in (
        make_visits_df(*recent_visits),
        make_visits_df(*recent_visits, *old_visits),
    ):
        forecasts.add(
            max(
                row.forecast
                for row in demand.forecast_visits(visits_df, FORECAST_CUTOFF).collect()
            )
        )
        scores.append(
            lapse.predict_lapse_scores(visits_df, sales_df, LAPSE_CUTOFF)
            .first()
            .lapse_score
        )
    assert len(forecasts) == 2
    assert scores == pytest.approx([1 / 2, 2 / 3])


def test_lapse_scores_beat_idle_days_baseline_and_are_calibrated(spark, sample_dir):
    predictions = queries.predict_service_lapse(spark, sample_dir).toPandas()
    baseline_auc = compute_roc_auc(predictions.days_idle, predictions.lapsed)
    assert compute_roc_auc(predictions.lapse_score, predictions.lapsed) > baseline_auc
    assert predictions.lapse_score.mean() == pytest.approx(
        predictions.lapsed.mean(), abs=0.05
    )


def test_scores_and_forecasts_do_not_leak_post_cutoff_data(spark, sample_root):
    extract = Extract(spark, str(sample_root / "sf0.001"))

    def compute_scores(visits_df):
        scored_df = lapse.predict_lapse_scores(visits_df, extract.sales, LAPSE_CUTOFF)
        return dict(scored_df.select("vin", "lapse_score").collect())

    def compute_forecasts(visits_df):
        return demand.forecast_visits(visits_df, FORECAST_CUTOFF).drop("actual")

    def get_visits_before(cutoff):
        return extract.visits.where(col("service_date") < cutoff)

    assert compute_scores(get_visits_before(LAPSE_CUTOFF)) == pytest.approx(
        compute_scores(extract.visits)
    )
    assert_rows_equal(
        compute_forecasts(get_visits_before(FORECAST_CUTOFF)),
        compute_forecasts(extract.visits).collect(),
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_dir):
    customers = queries.customer_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(customers[list(segments.ACTIVITY_FEATURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.3 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_activity_profiles_get_separate_segments(spark, kinds):
    visit_counts = [0] * 300 + [10**exponent - 1 for exponent in range(kinds)]
    rows = [
        (customer_id, 0, -customer_id, count)
        for customer_id, count in enumerate(visit_counts)
    ]
    activity_df = create_small_df(
        spark, rows, "id bigint, n_sales bigint, total bigint, n_visits bigint"
    )
    pairs = (
        segments.segment_customers(activity_df)
        .select("n_visits", "segment")
        .distinct()
        .collect()
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == kinds


def test_forecasts_beat_recent_mean_baseline(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    recent_means = run_sql_to_pandas(sql.RECENT_DAILY_MEANS, data_dir)
    predictions = (
        queries.forecast_service_demand(spark, data_dir)
        .toPandas()
        .merge(recent_means, how="left")
    )
    baseline_error = (predictions.recent.fillna(0) - predictions.actual).abs().sum()
    assert (
        predictions.forecast - predictions.actual
    ).abs().sum() <= 0.8 * baseline_error
    assert math.isclose(
        predictions.forecast.sum(), predictions.actual.sum(), rel_tol=0.1
    )


def test_company_scores_beat_missing_birth_date_baseline(spark, sample_dir):
    predictions = (
        queries.detect_unmarked_companies(spark, sample_dir)
        .where("NOT in_training")
        .toPandas()
    )
    predictions = predictions.merge(
        run_sql_to_pandas(
            "SELECT id, dob IS NULL AS no_dob FROM customers_raw", sample_dir
        )
    )
    is_corporate = predictions.customer_type == "CORPORATE"
    assert compute_roc_auc(predictions.company_score, is_corporate) > compute_roc_auc(
        predictions.no_dob, is_corporate
    )
    assert (
        predictions[predictions.name.str.startswith("PT. ")].company_score.median()
        > 0.5
    )


def test_recommends_three_distinct_known_models_per_past_buyer(spark, data_dir):
    past_sales_sql = (
        f"FROM ({STANDARDIZED_SALES}) WHERE invoice_date < '{SALES_CUTOFF}'"
    )
    sales = run_sql_to_pandas(past_sales_sql, data_dir).dropna()
    rows = queries.recommend_next_model(spark, data_dir).collect()
    expected = [
        (customer_id, rank)
        for customer_id in set(sales.customer_id)
        for rank in (1, 2, 3)
    ]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert len({(row.customer_id, row.model) for row in rows}) == len(rows)
    assert {row.model for row in rows} <= set(sales.model)


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    sales = run_sql_to_pandas(STANDARDIZED_SALES, sample_dir).dropna()
    train_sales = sales[sales.invoice_date < SALES_CUTOFF]
    holdout_sales = sales[
        (sales.invoice_date >= SALES_CUTOFF)
        & sales.customer_id.isin(train_sales.customer_id)
    ]
    hits = holdout_sales.merge(
        queries.recommend_next_model(spark, sample_dir).toPandas()
    )
    baseline_hits = holdout_sales[
        holdout_sales.model.isin(train_sales.model.value_counts().index[:3])
    ]
    assert hits.customer_id.nunique() > baseline_hits.customer_id.nunique()
