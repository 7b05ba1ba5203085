"""Tests that sketches and bootstrap estimates stay within their documented error bounds."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from forecourt.models import uncertainty
from forecourt.operators import frequent, ranges
from forecourt.plans import evaluation, profiles, stock
from forecourt.storage.scratch import checkpoint
from tests.helpers import run_reference_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, market_dir):
    return str(samples / "sf0.01") if request.param == "sample" else market_dir


def assert_near_rank(
    values: pd.Series, estimate: float, quantile: float, tolerance: float
):
    assert (values < estimate - 1e-9).sum() <= (quantile + tolerance) * len(values)
    assert (values <= estimate + 1e-9).sum() >= (quantile - tolerance) * len(values)


def test_price_quantiles(spark, data_dir):
    listings = (
        run_reference_sql(data_dir, "prepare_listings")
        .to_pandas()
        .fillna({"company": "<null>"})
    )
    quantile_rows = (
        stock.approx_price_quantiles(spark, data_dir).fillna("<null>").collect()
    )
    assert len(quantile_rows) == listings.company.nunique() + 1
    for row in quantile_rows:
        prices = listings.price[row.is_total | (listings.company == row.company)]
        assert row.listings == len(prices)
        for percentile in (10, 25, 50, 75, 90):
            assert row[f"p{percentile}"] in set(prices)
            assert_near_rank(prices, row[f"p{percentile}"], percentile / 100, 0.002)


def test_price_quantiles_preserve_large_integer_precision(spark):
    listings = spark.range(10).selectExpr(
        "string(null) AS company", f"{2**62} + id AS price"
    )
    quantiles = [2**62 + offset for offset in (0, 2, 4, 7, 8)]
    expected = [(is_total, None, 10, *quantiles) for is_total in (False, True)]
    assert sorted(ranges.price_quantiles(listings).collect()) == expected


def test_price_sketches_merge_across_partitions_within_error_bound(spark):
    row_count = 2_000_003
    prices = spark.range(0, row_count, 1, 500).selectExpr(
        "'A' AS company", f"id * 7919 % {row_count} AS price"
    )
    for row in ranges.price_quantiles(prices).collect():
        normalized_ranks = [value / row_count for value in row[3:]]
        assert normalized_ranks == pytest.approx([0.1, 0.25, 0.5, 0.75, 0.9], abs=0.005)


def test_error_quantiles(spark, data_dir):
    scored = (
        run_reference_sql(data_dir, "valued_listings")
        .to_pandas()
        .query("error.isna() and price > 0")
    )
    quantile_rows = stock.approx_error_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == scored.year.nunique()
    for row in quantile_rows:
        year_listings = scored[scored.year == row.year]
        errors = (
            year_listings.predicted_price - year_listings.price
        ).abs() / year_listings.price
        assert (row.listings, row.within_tenth) == (len(errors), (errors <= 0.1).sum())
        for percentile in (50, 90, 99):
            assert_near_rank(
                errors, row[f"error_p{percentile}"], percentile / 100, 0.002
            )


def test_category_growth(spark, data_dir):
    listings = (
        run_reference_sql(data_dir, "scraped_ads")
        .to_pandas()
        .query("reason.isna() and posted_at.notna()")
    )
    days = listings.posted_at.dt.date
    growth = profiles.approx_category_growth(spark, data_dir).collect()
    assert len(growth) == days.nunique()
    for row in growth:
        cumulative_listings = listings[days <= row.posted_day]
        assert row.listings == len(cumulative_listings)
        for col_name in ("title", "name", "model"):
            assert row[f"{col_name}s"] == pytest.approx(
                cumulative_listings[col_name].nunique(), rel=0.04
            )


def assert_plausible_interval(row, values):
    standard_error = np.std(values) / np.sqrt(len(values))
    assert row.estimate == pytest.approx(np.mean(values))
    assert 0.7 <= (row.estimate - row.lower_bound) / standard_error <= 2.6
    assert 1.4 <= (row.upper_bound - row.estimate) / standard_error <= 3.5


def test_error_intervals(spark, data_dir):
    residuals = run_reference_sql(data_dir, "holdout_predictions")[
        "residual"
    ].to_numpy()
    mae, mse = (
        evaluation.bootstrap_error_intervals(spark, data_dir)
        .orderBy("metric")
        .collect()
    )
    assert mae.test_rows == mse.test_rows == len(residuals)
    assert_plausible_interval(mae, np.abs(residuals))
    assert_plausible_interval(mse, residuals**2)


def test_bootstrap_interval_with_outlier_is_independent_of_partitioning(spark):
    metrics = {"mean": when(col("id") == 7, 1e6).otherwise(1.0)}
    first, second = (
        uncertainty.bootstrap_means(
            spark.range(0, 5000, 1, num_partitions), "id", metrics
        ).first()
        for num_partitions in (1, 5)
    )
    assert first == second
    assert_plausible_interval(first, [1e6] + [1.0] * 4999)


@pytest.mark.parametrize(("size", "estimate"), [(0, None), (1, 3.0)])
def test_bootstrap_interval_is_null_for_fewer_than_two_rows(spark, size, estimate):
    actual = uncertainty.bootstrap_means(spark.range(size), "id", {"mean": lit(3.0)})
    assert actual.collect() == [("mean", size, estimate, None, None)]


def test_bounded_frequency_sketch_retains_heavy_hitters(spark):
    rng = random.Random(0)
    # All counts in the first batch are tied, so every counter is evicted.
    batches = [list(range(100, 400))]
    batches += [[int(rng.paretovariate(0.6)) for _ in range(600)] for _ in range(3)]
    sketch = None
    for batch in batches:
        batch_df = spark.createDataFrame(pd.DataFrame({"car": batch}))
        sketch = checkpoint(frequent.update_frequency_sketch(batch_df, 20, sketch))
        assert sketch.count() <= 21

    exact_counts = Counter(car for batch in batches for car in batch)
    approx_counts = {row.car: row["count"] for row in sketch.collect()}
    assert sketch.first().seen == exact_counts.total()
    assert all(
        0 <= exact_counts[car] - approx_counts.get(car, 0) <= exact_counts.total() / 21
        for car in exact_counts
    )
    assert 1 in {row.car for row in frequent.filter_heavy_hitters(sketch, 10).collect()}
