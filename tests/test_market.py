"""Tests for ties and boundaries in market reports, using hand-checked synthetic data."""

import math
import random
import re
from collections import Counter
from datetime import timedelta

import pytest

from forecourt.operators import market
from forecourt.operators.skew import HOT_KEY_MIN_ROWS_KEY
from forecourt.plans import quotes, releases, updates
from tests.helpers import add_tables, column, physical_plan, records, session_settings
from tests.made_up import JULY, ad, make_request, update

CAR = {"company": "A", "model": "m", "year": 2015, "fuel_type": "Petrol"}


def cars(spark, columns: str, rows, **overrides):
    """Build a DataFrame from `rows`, using `CAR` for fields not in `columns` or `overrides`."""
    names = columns.split()
    return spark.createDataFrame(
        [{**CAR, **overrides, **dict(zip(names, row))} for row in rows]
    )


def test_comparables_are_ranked_by_kms_gap_then_id(spark, at_any_size):
    listing_rows = [
        (9, 900),
        (8, 1100),
        (7, 1000),
        (6, 1100),
        (5, 900),
        (4, 1101),
        (3, 2**62),
    ]
    listings = cars(spark, "listing_id kms_driven", listing_rows, price=1)
    listings = listings.union(
        cars(spark, "listing_id kms_driven", [(1, 1000)], price=1, year=2016)
    )
    request_rows = [
        (1, 1000, 2015),
        (2, 10**6, 2015),
        (3, 0, 2016),
        (4, 10**6 + 1, 2015),
        (5, 0, 2017),
    ]
    actual = market.comparable_listings(
        cars(spark, "request_id kms_driven year", request_rows), listings
    )
    assert [row[:4] for row in sorted(actual.collect())] == [
        *[(1, 1, 7, 0), (1, 2, 5, 100), (1, 3, 6, 100), (1, 4, 8, 100), (1, 5, 9, 100)],
        *[
            (2, 1, 4, 998_899),
            (2, 2, 6, 998_900),
            (2, 3, 8, 998_900),
            (2, 4, 7, 999_000),
        ],
        *[(2, 5, 5, 999_100), (3, 1, 1, 1000)],
    ]


def test_hot_key_is_split_into_bands_without_losing_neighbours(spark, as_if_large):
    rng = random.Random(0)
    listing_kms = [
        rng.choice([4095, 4096, rng.randrange(50_000), 700_000]) for _ in range(400)
    ]
    request_kms = [
        0,
        4095,
        4096,
        300_000,
        400_000,
        10**6,
        *rng.sample(range(60_000), 200),
    ]
    listings = cars(spark, "listing_id kms_driven", enumerate(listing_kms), price=1)
    requests = cars(spark, "request_id kms_driven", enumerate(request_kms))
    actual = market.comparable_listings(requests, listings)
    assert [row.listing_id for row in sorted(actual.collect())] == [
        listing_id
        for kms in request_kms
        for listing_id in sorted(range(400), key=lambda i: abs(listing_kms[i] - kms))[
            :5
        ]
    ]
    candidates = market._top_ads_per_distance(
        listings.withColumn("stop", listings.kms_driven), 5
    )
    band_sizes = (
        market._assign_distance_bands(candidates, 5).groupBy("band").count().collect()
    )
    assert max(size for _, size in band_sizes) < candidates.count() / 3


def test_comparables_without_skew_use_one_sort_and_no_join(spark, market_dir):
    plan = physical_plan(quotes.comparable_listings(spark, market_dir))
    assert "valuation_requests" not in plan and "Join" not in plan
    assert (
        plan.count("Exchange") == plan.count("Sort [") == plan.count("sort_array") == 1
    )


def test_comparable_ads_are_sorted_by_car_before_distance(spark):
    listings = cars(spark, "listing_id kms_driven stop", [(1, 10, 10)], price=1)
    plan = physical_plan(market._top_ads_per_distance(listings, 5))
    assert set(re.findall(r"(?:Sort |keys=)\[(\w+)#", plan)) == {"model"}


def test_comparables_handle_nulls_duplicates_and_empty_inputs(spark, at_any_size):
    listing_rows = [(1, 10, "m"), (1, 10, "m"), (None, 30, "m"), (3, 10, None)]
    listings = cars(spark, "listing_id kms_driven model", listing_rows, price=1)
    request_rows = [(1, 10, "m"), (1, 10, "m"), (1, 20, "m"), (None, 40, "m")]
    request_rows += [(2, None, "m"), (3, 10, None), (4, 10, "")]
    requests = cars(spark, "request_id kms_driven model", request_rows)
    actual = market.comparable_listings(requests, listings, count=2)
    assert Counter(row[:4] for row in actual.collect()) == Counter(
        [(1, 1, 1, 0), (1, 2, 1, 0)] * 2
        + [(1, 1, None, 10), (1, 2, 1, 10), (None, 1, None, 10), (None, 2, 1, 30)]
    )
    assert market.comparable_listings(requests.limit(0), listings).collect() == []
    assert market.comparable_listings(requests, listings.limit(0)).collect() == []


def test_identical_hot_key_requests_are_computed_once_alongside_other_keys(
    spark, monkeypatch
):
    rng = random.Random(1)
    models = [f"m{i}" for i in range(30)]
    listing_rows = [
        (i, rng.choice(models), rng.randrange(12) * 1000) for i in range(500)
    ]
    request_rows = [
        (i, rng.choice(models), rng.randrange(26) * 500) for i in range(200)
    ]
    request_rows += [(i, "m0", 5000) for i in range(200, 700)]
    listings = cars(spark, "listing_id model kms_driven", listing_rows, price=1)
    requests = cars(spark, "request_id model kms_driven", request_rows)

    with_near_ads = market._with_near_ads
    band_sizes = []

    def record_band_sizes(df, count):
        band_sizes.extend(
            row[-1] for row in df.groupBy(market._BAND_KEY).count().collect()
        )
        return with_near_ads(df, count)

    monkeypatch.setattr(market, "_with_near_ads", record_band_sizes)
    with session_settings(spark, {HOT_KEY_MIN_ROWS_KEY: "1"}):
        actual = market.comparable_listings(requests, listings).collect()
    assert max(band_sizes) < 50
    assert [
        (row.request_id, row.kms_gap, row.listing_id) for row in sorted(actual)
    ] == [
        (request_id, *nearest)
        for request_id, model, kms in request_rows
        for nearest in sorted(
            (abs(k - kms), i) for i, m, k in listing_rows if m == model
        )[:5]
    ]


def test_market_position_does_not_count_equal_prices_as_cheaper(spark, at_any_size):
    listings = cars(spark, "price", zip([0, 100, 200, 200, 301, 400, 500]))
    rows = [(1, 200.0, 2015), (2, 200.5, 2015), (3, -1.0, 2015), (4, 200.0, 2016)]
    actual = market.market_position(
        cars(spark, "request_id predicted_price year", rows), listings
    )
    assert [row[2:] for row in sorted(actual.collect())] == [
        (6, 1, 1 / 6, 250.5),
        (6, 3, 0.5, 250.5),
        (6, 0, 0, 250.5),
        (0, 0, None, None),
    ]


def test_price_exactly_at_threshold_is_not_an_outlier(spark):
    prices = [("m", price) for price in (19, 20, 99, 100, 101, 500, 501)]
    prices += [("few", price) for price in (1, 100, 100, 9999)]
    prices += [("free", price) for price in (0, 0, 0, 0, 7)]
    listings = cars(
        spark, "listing_id model price", [(i, *row) for i, row in enumerate(prices)]
    )
    actual = market.price_outliers(listings).select(
        "price", "peers", "median_price", "direction"
    )
    assert sorted(actual.collect()) == [(19, 7, 100, "low"), (501, 7, 100, "high")]


def test_depreciation_curve_starts_at_minimum_valid_age(spark):
    rows = [(2024, 100, 10), (2024, 301, 20), (1990, 50, 7)]
    rows += [(2027, 9, 0), (2025, 0, 0), (1989, 1, 1)]
    actual = market.depreciation_curves(cars(spark, "year price kms_driven", rows))
    assert [row[2:] for row in sorted(actual.collect())] == [
        (2, 2, 200.5, 15, 1),
        (36, 1, 50, 7, 50 / 200.5),
    ]


def test_best_deals_are_below_estimate_and_exclude_likely_typos(spark):
    rows = [
        (i, "m", ratio, False) for i, ratio in enumerate([0.29, 0.5, 0.5, 0.5, 0.3])
    ]
    rows += [(5, "n", 1.0, False), (6, "n", 0.99, False), (7, "n", 0.4, True)]
    actual = market.best_deals(
        cars(spark, "listing_id model price_ratio low_confidence", rows)
    )
    assert column(actual, "place", by="listing_id") == {4: 1, 1: 2, 2: 3, 6: 1}


def test_price_history_handles_tied_timestamps_and_null_prices(spark, tmp_path):
    events = [
        update(1, 1, 1, price="325000"),
        *[update(3, 1, 2, price="100")] * 2,
        update(2, 1, 2, price="300,000"),
        update(4, 1, 3, withdrawn=True),
        update(5, 1, 4, year="new"),
        update(6, 1, 5, price="100"),
        update(7, 3, 6, price="9"),
    ]
    data_dir = add_tables(
        tmp_path, raw_listings=[ad(1), ad(2, price=None)], listing_updates=events
    )
    times = {hour: JULY + timedelta(hours=hour) for hour in range(7)}
    actual = records(updates.listing_price_history(spark, data_dir))
    assert sorted(tuple(row.values()) for row in actual) == [
        (1, 1, 325_000, None, times[2], None),
        (1, 2, 300_000, times[2], times[2], -25_000),
        (1, 3, 100, times[2], times[3], -299_900),
        (1, 4, None, times[3], times[5], None),
        (1, 5, 100, times[5], None, None),
        (2, 1, None, None, None, None),
        (3, 1, 9, times[6], None, None),
    ]


def test_drift_at_week_and_bin_boundaries(spark, tmp_path):
    monday = JULY + timedelta(days=5)
    requests = [
        make_request(
            1, requested_at=monday - timedelta(microseconds=1), kms_driven=299_999
        )
    ]
    requests += [
        make_request(2, requested_at=monday, kms_driven=2**62, company=None)
    ] * 2
    ads = [ad(i, kms_driven="300,000 kms") for i in range(5)]
    data_dir = add_tables(tmp_path, raw_listings=ads, valuation_requests=requests)
    actual = releases.request_drift(spark, data_dir).where("bins > 1").collect()
    drifted = {(row.week_start.day, row.feature): row[2:] for row in actual}
    # Four training rows in one bin and one request in another: shares are 0.9/0.1 and 0.25/0.75.
    expected = (
        1,
        2,
        pytest.approx(0.65 * math.log(0.9 / 0.25) + 0.65 * math.log(0.75 / 0.1)),
    )
    assert drifted == {(29, "kms_driven"): expected, (6, "company"): expected}
