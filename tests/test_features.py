"""Tests for generic column encoders and feature job outputs."""

import pytest

from forecourt import Settings
from forecourt.errors import MissingColumnsError, ModelUnavailableError
from forecourt.operators.column_encoders import ColumnEncoders
from forecourt.plans import features, steps
from forecourt.storage.store import TransactionalFolder
from tests import brute_force
from tests.helpers import column, reports


def test_each_encoder_skips_only_its_own_null_targets(spark, tmp_path, at_any_size):
    rows = [
        ("a", 1, 10, None),
        ("a", 1, None, 3.0),
        ("A", 2, 40, 9.0),
        (None, None, 100, None),
    ]
    df = spark.createDataFrame(
        rows, "`a.b` string, category int, price long, encoded double"
    )
    targets = {"a.b": "price", "category": "encoded", "price": "none"}
    fitted = ColumnEncoders.fit(
        df.selectExpr("*", "int(null) AS none"), targets, smoothing=2
    )
    fitted.save(store := TransactionalFolder(spark, tmp_path))
    loaded = ColumnEncoders.load(store)
    assert [summary[2:] for summary in loaded.summaries.values()] == [
        (2, 50),
        (2, 6),
        (0, None),
    ]

    new_rows = [
        ("a", 2, 10, 0.0),
        ("a", 2, 10, 0.0),
        ("a ", 1, 1, 1.0),
        (None, 3, None, 2.0),
    ]
    actual = loaded.apply(spark.createDataFrame(new_rows, df.schema), list(targets))
    encodings = [(110 / 3, 7, None)] * 2 + [(50, 5, None), (50, 6, None)]
    assert actual.orderBy("encoded").collect() == [
        a + b for a, b in zip(new_rows, encodings)
    ]


def test_unfitted_encoders_and_missing_columns_raise_clear_errors(spark, tmp_path):
    df = spark.range(3)
    with pytest.raises(
        ModelUnavailableError, match="No encoder has been fitted for colour"
    ):
        ColumnEncoders.fit(df, {"id": "id"}, 0).apply(df, ["id", "colour"])
    with pytest.raises(ModelUnavailableError, match="fit them first"):
        ColumnEncoders.load(TransactionalFolder(spark, tmp_path))
    with pytest.raises(MissingColumnsError, match="colour, price"):
        ColumnEncoders.fit(df, {"colour": "price"}, 0)


def test_tables_columns_and_smoothing_are_configurable(spark, market_dir, tmp_path):
    options = {"out_dir": tmp_path, "settings": Settings(smoothing=0)}
    targets = {"model_version": "global_mean"}
    table = "saved_models"
    actual = features.target_encode_columns(
        spark, market_dir, targets, table, table, **options
    )
    encoded = column(actual, "model_version_encoded", by="model_version")
    assert encoded == {2: 402_000, 5: 405_000, 7: 407_000}
    (report,) = reports(tmp_path, "column_encoders")
    assert (report["categories"], report["global_mean"]) == (
        3,
        pytest.approx(1_214_000 / 3),
    )


def test_feature_columns_and_stored_names_match_brute_force(
    spark, market_dir, tmp_path
):
    train, test = brute_force.load_train_test(market_dir)
    expected = brute_force.features(test, train)

    def get_test_rows(job):
        return (
            job(spark, market_dir)
            .toPandas()
            .set_index("listing_id")
            .loc[test.listing_id]
        )

    assert get_test_rows(steps.feature_matrix).iloc[:, 2:].values == pytest.approx(
        expected.values
    )
    assert (
        get_test_rows(steps.one_hot).iloc[:, 1:].values == expected.values[:, 4:]
    ).all()
    features.listing_features(spark, market_dir, out_dir=tmp_path)
    (part_dir,) = TransactionalFolder(spark, tmp_path / "listing_features").parts()
    names = sorted(spark.read.parquet(f"{part_dir}/names").collect())
    assert names == list(enumerate(expected.columns, start=1))
