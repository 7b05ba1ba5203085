"""Test the encoders, linear model and related jobs, using brute force and MLlib as references."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import lit

from forecourt.errors import ReleaseConflictError, SetupError, TrainingError
from forecourt.job import Job
from forecourt.models import model_store, scoring, training
from forecourt.operators import encoding
from forecourt.operators.lookup import Lookup
from forecourt.plans import releases
from forecourt.plans.training import (
    evaluate_price_model,
    run_all_stages,
    train_price_model,
)
from forecourt.storage.scratch import stage
from forecourt.storage.store import TransactionalFolder
from tests import brute_force, made_up
from tests.helpers import (
    add_tables,
    run_reference_sql,
    column,
    physical_plan,
    records,
    reports,
    read_output_table,
)

LISTING_SCHEMA = "company string, model string, year long, kms_driven long, fuel_type string, price long"


def listings(num_rows=80, **overrides) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "company": rng.choice(["A", "B", "C", None], num_rows),
            "model": rng.choice(["m", "n", "o", "p", None], num_rows),
            "year": rng.integers(2000, 2026, num_rows),
            "kms_driven": rng.integers(0, 200_000, num_rows),
            "fuel_type": rng.choice(["Petrol", "petrol", "C.N.G."], num_rows),
            "price": rng.integers(0, 2_000_000, num_rows),
        }
    )
    return pdf.assign(**overrides)


DESIGNS = {
    "full rank": listings(),
    "one row": listings(1),
    "fewer rows than features": listings(4),
    "one fuel": listings(fuel_type="Petrol"),
    "one company": listings(company="A"),
    "no categories": listings(company=None, model=None),
    "constant year": listings(year=2015),
    "constant price": listings(price=123_457),
    "one model per company": listings(model=lambda pdf: pdf.company),
    "one company per fuel": listings(company=lambda pdf: pdf.fuel_type),
    "distance follows year": listings(
        kms_driven=lambda pdf: 12_000 * (2026 - pdf.year)
    ),
    "year follows fuel": listings(
        year=lambda pdf: 2010 + 5 * (pdf.fuel_type == "Petrol")
    ),
}


@pytest.mark.parametrize("design", DESIGNS)
def test_fit_matches_minimum_norm_least_squares(spark, design):
    pdf = DESIGNS[design]
    expected = brute_force.fit_least_squares(
        brute_force.features(pdf, pdf), np.log1p(pdf.price)
    )
    fit = training.train(spark.createDataFrame(pdf, LISTING_SCHEMA)).model.coefficients
    _, features, actual = map(list, zip(*sorted(fit.table().collect()), strict=True))
    assert features == list(expected.terms())
    assert actual == pytest.approx(list(expected.terms().values()), rel=1e-6, abs=1e-12)


def test_outlier_with_unique_fuel_type_does_not_affect_slopes(spark):
    def fit_slopes(kms_driven):
        pdf = listings()
        pdf.loc[len(pdf)] = ["A", "m", 2015, kms_driven, "Steam", 500_000]
        return training.train(
            spark.createDataFrame(pdf, LISTING_SCHEMA)
        ).model.coefficients.slopes

    assert fit_slopes(2**62) == pytest.approx(fit_slopes(50_000), rel=1e-9, abs=0)


def test_predictions_match_mllib_on_same_feature_matrix(spark):
    df = spark.createDataFrame(listings(), LISTING_SCHEMA)
    model = training.train(df).model
    fuel_types = encoding.collect_fuel_types(encoding.category_vocabulary(df))
    features_df = encoding.feature_matrix(df, ["price"], model.encoders, fuel_types)
    assert features_df.columns[5:] == ["fuel_C.N.G.", "fuel_Petrol", "fuel_petrol_2"]

    full_rank_df = encoding.log_target(features_df.drop("fuel_C.N.G."))
    assembler = VectorAssembler(
        inputCols=full_rank_df.columns[1:-1], outputCol="features"
    )
    vectors_df = assembler.transform(full_rank_df)
    mllib_df = (
        LinearRegression(labelCol="log_price", solver="normal")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    expected = column(mllib_df, "prediction", by="price")
    assert column(model.predict(df), "fitted", by="price") == pytest.approx(expected)


def test_target_encoding_smooths_toward_global_mean(spark, at_any_size):
    prices = [("A", 100), ("A", 200), ("A", 300), ("B", 1000), (None, 400)]
    train_df = spark.createDataFrame(prices, "company string, price long")
    encoders = encoding.fit_target_encoding(
        train_df.withColumn("model", lit("m")), smoothing=10
    )
    cars_df = spark.createDataFrame(
        [(company, "m") for company in ("A", "B", "a", None)], ["company", "model"]
    )
    encoded = column(
        encoding.apply_target_encoding(cars_df, encoders),
        "company_encoded",
        by="company",
    )
    assert encoded == pytest.approx(
        {"A": 4600 / 13, "B": 5000 / 11, "a": 400, None: 400}
    )


def test_train_save_load_and_score_with_high_cardinality_fuel_type(spark, tmp_path):
    pdf = listings(76_000).fillna("other")
    fuel_types = ["f" * 60_000, *(f"fuel `{n}`" for n in range(69_999))]
    pdf.loc[:69_999, "fuel_type"] = np.array(fuel_types, dtype=object)
    cars_df = stage(spark.createDataFrame(pdf, LISTING_SCHEMA))
    model_store.save_model(
        training.train(cars_df).model, TransactionalFolder(spark, tmp_path)
    )
    scored_df = scoring.score_requests(
        cars_df, model_store.load_model(spark, str(tmp_path))
    )
    assert "array_position" not in physical_plan(scored_df)
    unique_fuel_pdf = scored_df.where("fuel_type LIKE 'f%'").toArrow().to_pandas()
    assert len(unique_fuel_pdf) == 70_000
    assert list(unique_fuel_pdf.predicted_price) == pytest.approx(
        list(unique_fuel_pdf.price)
    )


def test_constant_price_fit_is_numerically_stable_at_scale(spark):
    df = spark.range(0, 2_000_000, 1, 2).selectExpr(
        "string(least(id % 1000, 3)) AS company",
        "'m' AS model",
        "2000 + id % 7 AS year",
        "id % 13 AS kms_driven",
        "'Petrol' AS fuel_type",
        "325000 AS price",
    )
    result = training.train(df)
    assert result.moments.summary.total.correlation("year", "log_price") is None
    assert result.r2_log == 1 and result.model.coefficients.slopes == (0, 0, 0, 0)


def test_max_long_prices_do_not_overflow(spark):
    df = spark.createDataFrame(listings(price=2**63 - 1), LISTING_SCHEMA)
    assert training.train(df).model.encoders.global_mean == pytest.approx(2.0**63)


def test_one_hot_encodes_unknown_fuel_types_as_zeros(spark):
    cars_df = spark.createDataFrame(
        [("Petrol",), ("CNG",), (None,)], "fuel_type string"
    )
    indicators_df = encoding.one_hot(cars_df, ["Diesel", "Petrol"]).drop("fuel_type")
    assert indicators_df.collect() == [(0, 1), (0, 0), (0, 0)]


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        (listings(0), "no training rows"),
        (listings(3, price=-1), "3 training rows have a negative price"),
    ],
)
def test_invalid_training_data_raises_descriptive_error(spark, rows, message):
    with pytest.raises(TrainingError, match=message):
        training.train(spark.createDataFrame(rows, LISTING_SCHEMA))


def test_holdout_prices_and_vendor_table_do_not_leak_into_model(
    spark, market_dir, tmp_path
):
    test_ids = set(brute_force.load_train_test(market_dir)[1].listing_id)
    raw_listings = made_up.market()["raw_listings"]
    modified = [
        {**row, "price": "1"} if row["listing_id"] in test_ids else row
        for row in reversed(raw_listings)
    ]
    actual_df = train_price_model(
        spark, add_tables(tmp_path, raw_listings=modified), out_dir=tmp_path
    )
    expected_df = train_price_model(spark, market_dir, out_dir=tmp_path)

    actual = column(actual_df, "coefficient", by="feature")
    assert actual == pytest.approx(
        column(expected_df, "coefficient", by="feature"), rel=1e-9
    )
    assert [report["matches"] for report in reports(tmp_path, "reconciliation")] == [
        False
    ]
    metrics = (
        run_reference_sql(market_dir, "fit_by_side")
        .to_pandas()
        .set_index(["side", "scale"])
    )
    train_r2 = reports(tmp_path, "training")[-1]["train_r2_log"]
    assert train_r2 == pytest.approx(metrics.r2["train", "log"])
    assert model_store.load_versions(spark, f"{tmp_path}/price_model").versions == [1]


def test_evaluation_writes_diagnostic_plot_tables(spark, market_dir, tmp_path):
    test_size = (
        evaluate_price_model(spark, market_dir, out_dir=tmp_path).first().test_rows
    )
    assert (
        read_output_table(spark, tmp_path, "actual_vs_predicted").dropna().count()
        == test_size
    )
    assert read_output_table(spark, tmp_path, "residuals").dropna().count() == test_size
    histogram = column(
        read_output_table(spark, tmp_path, "error_histogram"), "listings", by="bin"
    )
    assert sorted(histogram) == list(range(30)) and sum(histogram.values()) == test_size


def test_full_pipeline_report_matches_brute_force(spark, market_dir, tmp_path):
    pdf = run_reference_sql(market_dir, "prepare_listing_files").to_pandas()
    keys = zip(pdf.file_id, pdf.record_no, strict=True)
    pdf["digest"] = [
        brute_force.md5(f"42:{file_id}:{record_no}") for file_id, record_no in keys
    ]
    pdf = pdf.sort_values("digest")
    test = pdf[: -(-len(pdf) // 5)]
    train = pdf[-(-len(pdf) // 5) :]
    matrix = brute_force.features(train, train)
    fit = brute_force.fit_least_squares(matrix, np.log1p(train.price))
    residuals = test.price - np.expm1(fit.predict(brute_force.features(test, train)))
    expected = {
        "files_refused": 7,
        "raw_rows": 321,
        "clean_rows": len(pdf),
        "matches_trusted": False,
        "train_rows": len(train),
        "test_rows": len(test),
        "companies": train.company.nunique(),
        "models": train.model.nunique(),
        "features": matrix.shape[1],
        "global_mean": train.price.mean(),
        "train_r2_log": brute_force.r2(np.log1p(train.price), fit.predict(matrix)),
        "mae": residuals.abs().mean(),
        "mse": (residuals**2).mean(),
        "rmse": np.sqrt((residuals**2).mean()),
        "r2": brute_force.r2(test.price, test.price - residuals),
    }
    assert records(run_all_stages(spark, market_dir, out_dir=tmp_path)) == [
        pytest.approx(expected)
    ]

    expected_train_only = {**expected, **dict.fromkeys(("mae", "mse", "rmse", "r2"))}
    train_report_df = run_all_stages(spark, market_dir, "train", out_dir=tmp_path)
    assert records(train_report_df) == [pytest.approx(expected_train_only)]
    log_df = read_output_table(spark, tmp_path, "run_log").orderBy("finished_at")
    assert [row.stage for row in log_df.collect()] == ["all", "train"]
    with pytest.raises(SetupError, match="Unknown stage"):
        run_all_stages(spark, market_dir, "deploy")


def test_promoting_better_model_is_idempotent(spark, market_dir, tmp_path):
    release_dir = f"{tmp_path}/released_models"
    weak_model = made_up.make_saved_model(3, intercept=-167.0)
    data_dir = add_tables(
        tmp_path, raw_listings=made_up.ads(500, fault_rate=0), **weak_model
    )

    # The last run uses the released models as its baseline, so nothing is promoted.
    for model_dir, winner in (
        (data_dir, "new"),
        (data_dir, "new"),
        (release_dir, "current"),
    ):
        options = {"out_dir": tmp_path, "model_dir": model_dir}
        comparison_df = releases.promote_model_if_better(spark, data_dir, **options)
        assert column(comparison_df, "contender", by="chosen")[True] == winner
        assert sorted(model_store.load_versions(spark, release_dir).versions) == [3, 4]


def test_released_version_is_immutable(spark, tmp_path):
    def release_model(seed):
        weak_model = made_up.make_saved_model(3, intercept=-167.0)
        data_dir = add_tables(
            tmp_path / str(seed), raw_listings=made_up.ads(300, seed, 0), **weak_model
        )
        releases.promote_model_if_better(spark, data_dir, out_dir=tmp_path)

    def load_released_slopes():
        return model_store.load_model(
            spark, f"{tmp_path}/released_models"
        ).coefficients.slopes

    release_model(1)
    original_slopes = load_released_slopes()
    with pytest.raises(ReleaseConflictError, match=r"versions \[4\]"):
        release_model(2)
    assert load_released_slopes() == original_slopes


def test_different_model_is_promoted_on_any_improvement(spark, tmp_path):
    data_dir = add_tables(tmp_path, raw_listings=made_up.ads(300, fault_rate=0))
    model = training.train(Job(spark, data_dir).split().train).model
    fit, winners = model.coefficients, []
    extended_effects_df = fit.fuel_effects.table.union(spark.sql("SELECT 'Steam', 0D"))
    for delta in (-1e-10, 1e-10):
        perturbed_fit = replace(
            fit,
            intercept=fit.intercept + delta,
            fuel_effects=Lookup.of(extended_effects_df),
        )
        store = TransactionalFolder(spark, tmp_path / "current")
        model_store.save_model(replace(model, coefficients=perturbed_fit), store)
        comparison_df = releases.promote_model_if_better(
            spark, data_dir, model_dir=store.path
        )
        winners.append(column(comparison_df, "contender", by="chosen")[True])
    assert sorted(winners) == ["current", "new"]
