"""Tests for request validation, scoring, model loading and error metrics."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from forecourt.errors import ModelUnavailableError
from forecourt.functions import display
from forecourt.models import model_store, scoring, uncertainty
from forecourt.models.training import train
from forecourt.operators import cleaning, diagnostics
from forecourt.plans import quotes, releases, stock
from forecourt.storage.store import TransactionalFolder
from tests import made_up
from tests.helpers import (
    add_tables,
    column,
    make_df,
    physical_plan,
    records,
    read_output_table,
)
from tests.made_up import make_request, make_saved_model

VALIDATION_CASES = [
    ({"year": 1990, "kms_driven": 0}, None),
    ({"year": 2026, "kms_driven": 1_000_000, "company": "Audi"}, None),
    ({"company": "Unheard", "model": " "}, None),
    ({"company": "", "year": 1800}, "invalid_company"),
    ({"model": None}, "invalid_model"),
    ({"year": 1989, "kms_driven": -1, "company": "Audi"}, "invalid_year"),
    ({"year": 2027}, "invalid_year"),
    ({"year": None}, "invalid_year"),
    ({"kms_driven": 1_000_001, "fuel_type": "LPG"}, "invalid_kms"),
    ({"fuel_type": "petrol"}, "invalid_fuel_type"),
    ({"fuel_type": None}, "invalid_fuel_type"),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return model_store.load_model(
        spark, add_tables(tmp_path_factory.mktemp("m"), **make_saved_model(1))
    )


def predictions(spark, *pairs):
    return spark.createDataFrame(list(pairs), "price long, predicted_price double")


def test_reports_first_failed_validation(spark, model):
    requests = [
        make_request(i, **overrides)
        for i, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    scored_df = scoring.score_requests(
        make_df(spark, "valuation_requests", requests), model
    )
    rows = scored_df.orderBy("request_id").collect()
    assert [row.error for row in rows] == [error for _, error in VALIDATION_CASES]
    assert [row.predicted_price is None for row in rows] == [
        bool(error) for _, error in VALIDATION_CASES
    ]
    assert [row.request_id for row in rows if row.low_confidence] == [1]
    unseen_car_log_price = -168.97 + 0.09 * 2015 - 0.04 + 9e-7 * 401_000 + 0.01
    assert rows[2].predicted_price == pytest.approx(math.expm1(unseen_car_log_price))


def test_scoring_does_not_shuffle_the_requests(spark, model, market_dir):
    requests = spark.read.parquet(f"{market_dir}/valuation_requests.parquet")
    plan = physical_plan(scoring.score_requests(requests, model))
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(" in physical_plan(
        scoring.score_valid_requests(requests, model)
    )


def test_reloaded_model_gives_identical_predictions(spark, tmp_path):
    listings = cleaning.clean_listings(make_df(spark, "raw_listings", made_up.ads(300)))
    trained = train(listings.where("price >= 0")).model
    model_store.save_model(trained, TransactionalFolder(spark, tmp_path))
    loaded = model_store.load_model(spark, str(tmp_path))
    assert records(loaded.coefficients.table()) == records(trained.coefficients.table())
    assert records(loaded.predict(listings)) == records(trained.predict(listings))


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({}, "No model is saved"),
        ({"saved_models": [], "saved_encodings": []}, "No model is saved"),
        (make_saved_model(1, coefficients=[1.0]), "incomplete"),
        (make_saved_model(1, fuel_types=["Steam"]), "incomplete"),
    ],
)
def test_scoring_fails_fast_on_missing_or_incomplete_model(
    spark, tmp_path, tables, message
):
    with pytest.raises(ModelUnavailableError, match=message):
        quotes.score_requests(
            spark, add_tables(tmp_path, valuation_requests=[make_request()], **tables)
        )


def test_corrupt_model_raises_clear_error(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "saved_models.parquet").write_text("not a table")
    with pytest.raises(ModelUnavailableError, match="cannot be read"):
        model_store.load_model(spark, str(tmp_path))


def test_stored_valuations_include_model_version(spark, market_dir, tmp_path):
    row_count = stock.value_listings(spark, market_dir, out_dir=tmp_path).count()
    versions = (
        read_output_table(spark, tmp_path, "listing_valuations")
        .groupBy("model_version")
        .count()
    )
    assert versions.collect() == [(7, row_count)]


def test_rescoring_impact_is_empty_with_one_saved_model(spark, tmp_path):
    data_dir = add_tables(
        tmp_path, valuation_requests=[make_request()], **make_saved_model(1)
    )
    assert releases.rescoring_impact(spark, data_dir).count() == 0


def test_prices_are_formatted_in_whole_rupees_with_half_even_rounding(spark):
    expected = {
        0.5: "₹0",
        1.5: "₹2",
        -0.2: "₹0",
        1234567.5: "₹1,234,568",
        1234568.5: "₹1,234,568",
    }
    actual = spark.range(1).select(
        *(display.price_text(lit(price)) for price in expected)
    )
    assert list(actual.first()) == list(expected.values())


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(100, 110.0), (200, 190.0), (300, 330.0), (400, 380.0)],
            (4, 17.5, 375, 375**0.5, 0.97),
        ),
        ([(1, 5.0), (3, -1.0)], (2, 4, 16, 4, -15)),
        ([(5, 5.0), (5, 5.0)], (2, 0, 0, 0, 1)),
        ([(5, 6.0), (5, 4.0)], (2, 1, 1, 1, 0)),
        ([(5, 7.0)], (1, 2, 4, 2, None)),
        ([], (0, None, None, None, None)),
    ],
)
def test_regression_metrics(spark, pairs, expected):
    metrics = diagnostics.regression_metrics(predictions(spark, *pairs)).first()
    assert tuple(metrics) == pytest.approx(expected)


@pytest.mark.parametrize(
    "errors", [np.random.default_rng(0).normal(0, 50, 500).tolist(), [5.0] * 2]
)
def test_error_histogram_matches_numpy(spark, errors):
    df = predictions(
        spark, (0, math.inf), (0, math.nan), *((0, -error) for error in errors)
    )
    histogram = diagnostics.error_histogram(df, 30).orderBy("bin").toPandas()
    counts, edges = np.histogram(errors, 30)
    assert list(histogram.listings) == list(counts)
    assert [*histogram.lower_edge, histogram.upper_edge[29]] == pytest.approx(
        list(edges)
    )


def test_error_histogram_is_empty_without_finite_residuals(spark):
    assert (
        diagnostics.error_histogram(predictions(spark, (1, math.inf)), 30).count() == 0
    )


def test_infinite_prediction_falls_in_top_band(spark):
    bands = diagnostics.residual_bands(
        predictions(spark, (1, math.inf), (1, -0.5)), 100, 500
    )
    assert column(bands, "listings", by="band_start") == {0: 1, 500: 1}


@pytest.mark.parametrize(
    ("size", "margin"), [(8, None), (9, 9.0), (19, 18.0), (20, 19.0)]
)
def test_conformal_margin_requires_enough_rows(spark, size, margin):
    df = spark.range(1, size + 1).selectExpr("0 AS price", "double(id) AS fitted")
    assert uncertainty.conformal_log_margin(df, coverage=0.9) == margin
