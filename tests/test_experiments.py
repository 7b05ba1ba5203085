"""Tests for models SQL cannot express, checked by brute force, optimality conditions or holdout accuracy."""

from datetime import timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from forecourt.errors import ModelUnavailableError
from forecourt.models import attribution, depreciation, effects, model_store, segments
from forecourt.models.forest import FEATURES, ForestModel
from forecourt.plans import evaluation, experiments, features, stock
from forecourt.storage.store import TransactionalFolder
from tests import brute_force, made_up
from tests.helpers import (
    add_tables,
    run_reference_sql,
    column,
    make_df,
    records,
    reports,
    session_settings,
    read_output_table,
)


@pytest.fixture(scope="module")
def train(market_dir):
    return brute_force.load_train_test(market_dir)[0]


@pytest.fixture(scope="module")
def matrix(train):
    return brute_force.features(train, train)


def to_fit(terms: pd.DataFrame) -> brute_force.Fit:
    weights = terms.sort_values("position").set_index("feature").coefficient
    return brute_force.Fit(weights["intercept"], weights.drop("intercept"))


def rms(values) -> float:
    return float(np.sqrt((values**2).mean()))


def test_cross_validation_refits_full_pipeline_per_fold(
    spark, market_dir, train, at_any_size
):
    actual = (
        experiments.cross_validate_price_model(spark, market_dir)
        .orderBy("fold")
        .collect()
    )
    expected = [
        (
            fold,
            len(train) - len(holdout),
            len(holdout),
            (holdout.price - holdout.predicted).abs().mean(),
            rms(holdout.price - holdout.predicted),
            brute_force.r2(holdout.price, holdout.predicted),
            rms(holdout.log_price - holdout.fitted),
        )
        for fold, holdout in brute_force.cross_val_predict(train, 10).groupby("fold")
    ]
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_best_smoothing_minimizes_pooled_log_rmse(spark, market_dir, train):
    actual = (
        experiments.tune_encoder_smoothing(spark, market_dir)
        .toPandas()
        .set_index("smoothing")
    )
    assert sorted(actual.index) == list(experiments.SMOOTHINGS)
    for smoothing, row in actual.iterrows():
        holdout = brute_force.cross_val_predict(train, smoothing)
        mae = (holdout.price - holdout.predicted).abs().mean()
        rmse_log = rms(holdout.log_price - holdout.fitted)
        assert (row.held_rows, row.mae, row.rmse_log) == pytest.approx(
            (len(train), mae, rmse_log)
        )
    assert list(actual.index[actual.best]) == [actual.rmse_log.idxmin()]


def test_monthly_backtest_trains_on_prior_months(spark, tmp_path):
    listings = made_up.ads(600)
    timestamps = [
        made_up.JULY + timedelta(days=days, microseconds=-1)
        for days in (-400, 0, 1, 70)
    ]
    listings = [
        {**listing, "posted_at": [*timestamps, None][i % 5]}
        for i, listing in enumerate(listings)
    ]
    data_dir = add_tables(tmp_path, raw_listings=listings)
    rows = pd.concat(brute_force.load_train_test(data_dir))
    expected = []
    for cutoff in timestamps[1:]:
        history = rows[rows.posted_at < cutoff]
        holdout = rows[rows.posted_at == cutoff]
        fit = brute_force.fit_least_squares(
            brute_force.features(history, history), history.log_price
        )
        log_predictions = fit.predict(brute_force.features(holdout, history))
        errors = holdout.price - np.expm1(log_predictions)
        r2_scores = brute_force.r2(
            holdout.price, np.expm1(log_predictions)
        ), brute_force.r2(holdout.log_price, log_predictions)
        row_counts = len(history), len(holdout)
        expected.append(
            (*row_counts, errors.abs().mean(), rms(errors), *r2_scores, errors.mean())
        )

    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = sorted(experiments.backtest_by_month(spark, data_dir).collect())
    assert [str(row.month_start) for row in actual] == [
        "2026-06-01",
        "2026-07-01",
        "2026-09-01",
    ]
    assert np.array([row[1:] for row in actual]) == pytest.approx(np.array(expected))


def test_influence_matches_hat_matrix_and_leave_one_out_refits(spark, tmp_path):
    listings = [
        {**listing, "company": "Only"} for listing in made_up.ads(150, fault_rate=0)
    ]
    listings += [
        made_up.ad(1000 + n, company="Only", fuel_type=f"f{n}") for n in range(3)
    ]
    data_dir = add_tables(tmp_path, raw_listings=listings)
    train = brute_force.load_train_test(data_dir)[0].set_index("listing_id")
    actual = (
        experiments.training_influence(spark, data_dir)
        .toPandas()
        .set_index("listing_id")
    )
    actual = actual.loc[train.index]
    matrix = brute_force.features(train, train)

    design = matrix.drop(columns="company_encoded").to_numpy()
    assert list(actual.leverage) == pytest.approx(
        (np.linalg.qr(design)[0] ** 2).sum(axis=1)
    )
    assert list(actual.cooks_distance.isna()) == list(
        train.fuel_type.str.startswith("f")
    )
    num_rows, num_terms = design.shape
    variance = ((train.log_price - actual.fitted_value) ** 2).sum() / (
        num_rows - num_terms
    )
    for listing_id, distance in actual.cooks_distance.dropna().items():
        loo_train = train.drop(listing_id)
        loo_fit = brute_force.fit_least_squares(
            matrix.loc[loo_train.index], loo_train.log_price
        )
        sum_squared_diff = ((loo_fit.predict(matrix) - actual.fitted_value) ** 2).sum()
        assert distance == pytest.approx(
            sum_squared_diff / (num_terms * variance), rel=1e-5
        )


def test_influence_trimming_excludes_price_outlier_and_refits(spark, tmp_path):
    listings = made_up.ads(300, fault_rate=0)
    outlier = max(
        listings, key=lambda listing: brute_force.md5(f"42:{listing['listing_id']}")
    )
    outlier.update(price="3", fuel_type="Petrol")
    data_dir = add_tables(tmp_path, raw_listings=listings)
    out_dir = tmp_path / "out"
    fit_metrics = records(
        experiments.influence_trimmed_model(spark, data_dir, out_dir=str(out_dir))
    )

    train, test = brute_force.load_train_test(data_dir)
    distances = experiments.training_influence(spark, data_dir).toPandas()
    influential_ids = set(
        distances.listing_id[distances.cooks_distance > 4 / len(train)]
    )
    assert outlier["listing_id"] in influential_ids
    assert (
        set(
            read_output_table(spark, out_dir, "influential_listings")
            .toPandas()
            .listing_id
        )
        == influential_ids
    )
    training_sets = {
        "full": train,
        "trimmed": train[~train.listing_id.isin(influential_ids)],
    }
    for actual, (name, rows) in zip(fit_metrics, training_sets.items(), strict=True):
        fit = brute_force.fit_least_squares(
            brute_force.features(rows, rows), rows.log_price
        )
        rmse_log = rms(test.log_price - fit.predict(brute_force.features(test, rows)))
        assert list(actual.values())[:3] == [name, len(rows), len(test)]
        assert actual["rmse_log"] == pytest.approx(rmse_log)
    saved_model = model_store.load_model(spark, str(out_dir / "trimmed_model"))
    assert saved_model.coefficients.intercept == pytest.approx(fit.intercept)


def test_cooks_distance_is_null_for_perfect_fit(spark, tmp_path):
    data_dir = add_tables(tmp_path, raw_listings=map(made_up.ad, range(5)))
    actual = experiments.training_influence(spark, data_dir).collect()
    assert [row[2:] for row in actual] == [(0.25, None)] * 4


def test_leakage_counts_only_exact_duplicates_of_training_rows(spark, tmp_path):
    test_ids = sorted(
        range(20), key=lambda listing_id: brute_force.md5(f"42:{listing_id}")
    )[:4]
    overrides = dict(
        zip(test_ids, [{}, {"price": "325000"}, {"name": "Twin"}, {"name": "Twin"}])
    )
    listings = [
        made_up.ad(listing_id, company=None, **overrides.get(listing_id, {}))
        for listing_id in range(20)
    ]
    actual = evaluation.repost_leakage(
        spark, add_tables(tmp_path, raw_listings=listings)
    )
    assert column(actual, "test_rows", by="subset") == {
        "all": 4,
        "leaked": 1,
        "not_leaked": 3,
    }


def test_single_fold_yields_empty_cross_validation_and_null_encodings(spark, tmp_path):
    data_dir = add_tables(tmp_path, raw_listings=[made_up.ad(1), made_up.ad(2)])
    assert experiments.cross_validate_price_model(spark, data_dir).count() == 0
    (row,) = features.out_of_fold_encoding(spark, data_dir).collect()
    assert (row.company_encoded, row.model_encoded) == (None, None)


def test_ablation_matches_refit_without_feature_columns(
    spark, market_dir, train, matrix
):
    test = brute_force.load_train_test(market_dir)[1]
    actual = experiments.feature_ablation(spark, market_dir).collect()
    assert len(actual) == 6
    for ablated_feature, *metrics in actual:
        reduced_matrix = matrix[
            [name for name in matrix if not name.startswith(ablated_feature)]
        ]
        fit = brute_force.fit_least_squares(reduced_matrix, train.log_price)
        log_predictions = fit.predict(brute_force.features(test, train))
        expected = [
            brute_force.r2(train.log_price, fit.predict(reduced_matrix)),
            brute_force.r2(test.log_price, log_predictions),
            (test.price - np.expm1(log_predictions)).abs().mean(),
        ]
        assert metrics == pytest.approx(expected)


def test_robust_fit_minimizes_huber_loss(spark, market_dir, train, matrix, tmp_path):
    def compute_abs_residuals(fit):
        return (train.log_price - fit.predict(matrix)).abs()

    def compute_huber_loss(fit):
        return np.where(
            compute_abs_residuals(fit) <= 0.5,
            compute_abs_residuals(fit) ** 2 / 2,
            (compute_abs_residuals(fit) - 0.25) / 2,
        ).mean()

    reference_fit = brute_force.fit_least_squares(matrix, train.log_price)
    for _ in range(300):
        reference_fit = brute_force.fit_least_squares(
            matrix,
            train.log_price,
            1 / compute_abs_residuals(reference_fit).clip(lower=0.5),
        )

    terms = experiments.robust_price_model(
        spark, market_dir, out_dir=tmp_path
    ).toPandas()
    assert terms.mean_loss[0] == pytest.approx(
        compute_huber_loss(to_fit(terms)), rel=1e-9
    )
    assert terms.mean_loss[0] == pytest.approx(
        compute_huber_loss(reference_fit), rel=1e-6
    )
    assert reports(tmp_path, "robust_fit")[0]["converged"]


def test_lasso_fits_satisfy_optimality_conditions(
    spark, market_dir, train, matrix, tmp_path
):
    actual = experiments.lasso_price_models(
        spark, market_dir, out_dir=tmp_path
    ).toPandas()
    feature_std = matrix.std(ddof=0)
    nonzero_counts = []
    for strength, penalty in enumerate(experiments.LASSO_PENALTIES, start=1):
        terms = actual[actual.strength == strength]
        fit = to_fit(terms)
        residual = train.log_price - fit.predict(matrix)
        objective = (residual**2).mean() / 2 + penalty * (
            fit.weights.abs() * feature_std
        ).sum()
        assert terms.objective.iloc[0] == pytest.approx(objective, rel=1e-9)

        neg_gradient = residual @ (matrix - matrix.mean()) / feature_std / len(train)
        is_active = fit.weights != 0
        assert residual.mean() == pytest.approx(0, abs=1e-9)
        penalty_gradient = penalty * np.sign(fit.weights[is_active])
        assert list(neg_gradient[is_active]) == pytest.approx(
            list(penalty_gradient), rel=1e-2
        )
        assert (neg_gradient.abs() <= penalty * 1.001).all()
        nonzero_counts.append(is_active.sum())
    assert nonzero_counts[0] > nonzero_counts[-1]
    assert [report["converged"] for report in reports(tmp_path, "lasso_fit")] == [
        True
    ] * 3


@pytest.mark.parametrize("block", [1024, 20])
def test_joint_effects_minimize_ridge_objective(spark, train, block):
    train_df = spark.createDataFrame(train[[*effects.FACTORS, "price"]])
    fit = effects.fit_effects(train_df, block=block)
    actual = fit.effects.toPandas()
    categorical_train = train.assign(year=train.year.astype(str))
    design = np.array(
        [categorical_train[row.factor] == row.category for row in actual.itertuples()],
        float,
    ).T
    assert len(actual) == sum(train[factor].nunique() for factor in effects.FACTORS)
    assert list(actual.train_rows) == list(design.sum(axis=0))

    target = (train.log_price - train.log_price.mean()).to_numpy()
    optimal_effects = np.linalg.lstsq(
        design.T @ design + 10 * np.eye(len(actual)), design.T @ target
    )[0]
    actual_objective, min_objective = (
        ((target - design @ coefficients) ** 2).sum() + 10 * coefficients @ coefficients
        for coefficients in (actual.effect.to_numpy(), optimal_effects)
    )
    assert fit.converged and fit.objective == pytest.approx(actual_objective, rel=1e-9)
    assert actual_objective == pytest.approx(min_objective, rel=1e-4)


def test_effects_job_covers_all_categories_and_reports_convergence(
    spark, market_dir, train, tmp_path
):
    actual = experiments.category_price_effects(
        spark, market_dir, out_dir=tmp_path
    ).toPandas()
    assert dict(actual.groupby("factor").size()) == dict(
        train[list(effects.FACTORS)].nunique()
    )
    assert actual.train_rows[actual.factor == "year"].sum() == len(train)
    (report,) = reports(tmp_path, "effects_fit")
    assert report["converged"] and {report["objective"]} == set(actual.objective)


def test_depreciation_rates_are_null_only_for_collinear_points(spark):
    decreasing_points = [(2000 + step, 10**7 - 300_001 * step) for step in range(12)]
    points_by_model = {
        "falling": decreasing_points,
        "rising": [(2000 + step % 3, 7 * (step % 3)) for step in range(12)],
        "one year": [(2015, 1000 * step) for step in range(12)],
        "one point": [(2015, 5)] * 12,
        "huge": [(2**63 - 1, 0), (0, 2**63 - 1)] * 6,
        "nearly": [*decreasing_points, (2003, decreasing_points[3][1] + 1)],
        "too few": decreasing_points[:9],
    }
    rows = [
        ("A", model, *point, 1000)
        for model, points in points_by_model.items()
        for point in points
    ]
    listings = spark.createDataFrame(
        rows, ["company", "model", "year", "kms_driven", "price"]
    )
    factors = column(depreciation.fit_per_model(listings), "year_factor", by="model")
    assert factors == {
        **dict.fromkeys(list(points_by_model)[:5]),
        "nearly": pytest.approx(1),
    }


def test_segments_are_converged_ordered_by_price_and_deterministic(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.01")
    actual = stock.market_segments(spark, data_dir, out_dir=tmp_path).toPandas()
    rows = run_reference_sql(data_dir, "sided_listings").to_pandas().merge(actual)
    points = rows[list(segments.CLUSTER_FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(rows.segment).mean()
    nearest_segment = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1

    assert list(centroids.index) == list(range(1, 9))
    assert (nearest_segment == rows.segment).mean() >= 0.99
    assert rows.groupby("segment").price.mean().is_monotonic_increasing
    profiles = (
        read_output_table(spark, tmp_path, "segment_profiles")
        .orderBy("segment")
        .toPandas()
    )
    assert list(profiles.listings) == list(rows.groupby("segment").size())
    assert profiles.filter(like="mean_z_").to_numpy() == pytest.approx(
        centroids.to_numpy()
    )
    rerun_segments = column(
        stock.market_segments(spark, data_dir), "segment", by="listing_id"
    )
    assert rerun_segments == dict(zip(actual.listing_id, actual.segment, strict=True))


@pytest.mark.parametrize("distinct", [0, 1, 3, 9])
def test_segment_count_does_not_exceed_distinct_points(spark, distinct):
    rows = [
        (2015, 5, 1000 * 2**point)
        for point in range(distinct)
        for _ in range(1 + 50 * point)
    ]
    listings = spark.createDataFrame(rows, "year long, kms_driven long, price long")
    actual = (
        segments.segment_market(listings).listings.select("price", "segment").distinct()
    )
    segments_by_price = [segment for _, segment in sorted(actual.collect())]
    assert len(segments_by_price) == distinct and segments_by_price == sorted(
        segments_by_price
    )
    assert set(segments_by_price) == set(range(1, min(distinct, 8) + 1))


def test_empty_segment_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "_seeds", lambda *_: np.array([[0.0] * 3, [50.0] * 3, [60.0] * 3])
    )
    listings = spark.range(90).selectExpr(
        "2000 + id % 3 * 10 year", "id % 3 kms_driven", "9 price"
    )
    result = segments.segment_market(listings, segments=3)
    assert result.passes > 1
    assert [row.listings for row in result.profiles.collect()] == [30, 30, 30]


@pytest.fixture(scope="module")
def challenger(spark, samples, tmp_path_factory):
    """Train the challenger on a sample dataset and return its predictions and the reloaded model."""
    out_dir = tmp_path_factory.mktemp("challenger")
    predictions = experiments.nonlinear_price_model(
        spark, str(samples / "sf0.01"), out_dir=out_dir
    )
    return predictions.toPandas(), ForestModel.load(
        TransactionalFolder(spark, out_dir / "nonlinear_model")
    )


def test_challenger_outperforms_linear_model(challenger, samples):
    linear_predictions = run_reference_sql(
        str(samples / "sf0.01"), "holdout_predictions"
    ).to_pandas()
    challenger_log_mae, linear_log_mae = (
        (np.log1p(predictions.price) - np.log1p(predictions.predicted_price))
        .abs()
        .mean()
        for predictions in (challenger[0], linear_predictions)
    )
    assert sorted(challenger[0].listing_id) == sorted(linear_predictions.listing_id)
    assert challenger_log_mae < 0.9 * linear_log_mae


def test_reloaded_challenger_reproduces_predictions(spark, challenger, samples):
    predictions, model = challenger
    test = brute_force.load_train_test(str(samples / "sf0.01"))[1].drop(
        columns="posted_at"
    )
    actual = column(
        model.predict(spark.createDataFrame(test)), "predicted_price", by="listing_id"
    )
    assert actual == dict(
        zip(predictions.listing_id, predictions.predicted_price, strict=True)
    )


def test_challenger_uses_car_model_when_company_is_null(spark):
    listings = spark.range(60).selectExpr(
        "id AS listing_id",
        "string(null) AS company",
        "string(id % 2) AS model",
        "if(id = 0, 9223372036854775807, 2015) AS year",
        "5000 AS kms_driven",
        "'Petrol' AS fuel_type",
        "if(id = 1, 0, 100000 + id % 2 * 900000) AS price",
    )
    predictions = ForestModel.fit(listings).predict(listings).where("listing_id > 1")
    prices = column(predictions, "predicted_price", by="model")
    assert prices == pytest.approx({"0": 100_000, "1": 1_000_000}, rel=0.03)


def test_challenger_is_independent_of_test_prices_and_row_order(
    spark, market_dir, tmp_path
):
    test_ids = set(brute_force.load_train_test(market_dir)[1].listing_id)
    listings = made_up.market()["raw_listings"]
    modified_listings = [
        {**listing, "price": "1"} if listing["listing_id"] in test_ids else listing
        for listing in reversed(listings)
    ]
    for offset in range(3):
        add_tables(tmp_path, raw_listings=modified_listings[offset::3])
    first, second = (
        column(
            experiments.nonlinear_price_model(spark, data_dir),
            "predicted_price",
            by="listing_id",
        )
        for data_dir in (market_dir, str(tmp_path))
    )
    assert first == second


def test_feature_effects_match_exact_shapley_values(spark, challenger):
    model = challenger[1]
    company, model_name, _ = model.models.table.orderBy("model_level").first()
    request = made_up.make_request(
        company=company, model=model_name, year=2023, kms_driven=9, fuel_type="CNG"
    )
    requests = make_df(spark, "valuation_requests", [request])
    (actual,) = records(attribution.explain_quotes(requests, model))

    request_features = model.with_features(requests).select(*FEATURES.values()).first()
    baseline = (2015.0, 40_000.0, 0.0, 0.0, 1.0)
    coalition_rows = [
        [
            (baseline, request_features)[coalition_mask >> bit & 1][bit]
            for bit in range(5)
        ]
        for coalition_mask in range(32)
    ]
    coalitions_df = spark.createDataFrame(coalition_rows, list(FEATURES.values()))
    prices = [
        row.predicted_price
        for row in model.predict_from_features(coalitions_df).collect()
    ]
    contributions = np.zeros(5)
    for order in permutations(range(5)):
        coalition_mask = 0
        for bit in order:
            contributions[bit] += (
                prices[coalition_mask | 1 << bit] - prices[coalition_mask]
            )
            coalition_mask |= 1 << bit

    assert [actual[f"{feature}_effect"] for feature in FEATURES] == pytest.approx(
        list(contributions / 120)
    )
    assert (actual["base_price"], actual["predicted_price"]) == (prices[0], prices[-1])
    assert actual["main_driver"] == list(FEATURES)[np.abs(contributions).argmax()]


def test_every_valid_request_is_explained_once(spark, market_dir):
    actual = experiments.explain_nonlinear_quotes(spark, market_dir).toPandas()
    valid_ids = run_reference_sql(market_dir, "quote_intervals")[
        "request_id"
    ].to_pylist()
    assert sorted(actual.request_id) == sorted(valid_ids)
    total = actual.base_price + actual.filter(like="_effect").sum(axis=1)
    assert list(total) == pytest.approx(list(actual.predicted_price))


def test_saved_challenger_explains_quotes_without_training_data(
    spark, challenger, tmp_path
):
    data_dir = add_tables(tmp_path, valuation_requests=[made_up.make_request()])
    store = TransactionalFolder(spark, tmp_path / "saved")
    with pytest.raises(ModelUnavailableError):
        experiments.explain_nonlinear_quotes(spark, data_dir, model_dir=store.path)
    challenger[1].save(store)
    (row,) = experiments.explain_nonlinear_quotes(
        spark, data_dir, model_dir=store.path
    ).collect()
    assert row.predicted_price == row.base_price
