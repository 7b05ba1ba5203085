"""Tests for the individual cleaning rules and the cleaning job, using synthetic invalid listings."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from forecourt import Settings
from forecourt.errors import MissingColumnsError, SetupError
from forecourt.operators import cleaning, reconciliation
from forecourt.plans.preparation import prepare_listings
from tests import made_up
from tests.helpers import (
    add_tables,
    column,
    make_df,
    physical_plan,
    records,
    reports,
    read_output_table,
)
from tests.made_up import ad

DROP_REASON_CASES = [
    ({}, None),
    ({"year": "7", "price": "-5", "kms_driven": "12 miles", "fuel_type": "lpg"}, None),
    (
        {
            "name": None,
            "company": None,
            "year": "02016",
            "price": " +1,0 ",
            "fuel_type": "",
        },
        None,
    ),
    ({"price": str(2**63 - 1), "kms_driven": ",5,"}, None),
    ({"year": "sale", "price": "Ask For Price", "fuel_type": None}, "invalid_year"),
    *(
        ({"year": y}, "invalid_year")
        for y in (None, "", " 2015", "+2015", "2015\n", "२०१५")
    ),
    ({"year": str(2**63)}, "invalid_year"),
    (
        {"price": "Ask For Price", "kms_driven": None, "fuel_type": "LPG"},
        "ask_for_price",
    ),
    *(
        ({"price": p}, "invalid_price")
        for p in (None, ",", "Ask For Price ", "1.5", "\t5", "- 5")
    ),
    *(
        ({"kms_driven": k}, "invalid_kms")
        for k in (None, "Petrol", "45000kms", " 5 kms", "-5")
    ),
    ({"fuel_type": None}, "missing_fuel_type"),
    ({"fuel_type": "LPG"}, "rare_fuel_type"),
]

NAME_CASES = [
    ("Orvel Grand Larch GX", "Orvel", "Orvel Grand Larch", "Grand"),
    ("Maruti Kobo Sprig LX", "Maruti", "Maruti Kobo Sprig", "Sprig"),
    ("Maruti Kobo Sprig LX", "maruti", "Maruti Kobo Sprig", "Kobo"),
    ("Maruti Kobo Sprig LX", None, "Maruti Kobo Sprig", "Kobo"),
    ("Maruti Sprig", "Maruti", "Maruti Sprig", "Sprig"),
    ("Maruti  Kobo Sprig", "Maruti", "Maruti  Kobo", "Kobo"),
    ("Orvel", "Orvel", "Orvel", "Orvel"),
    (
        "Orvel\N{NO-BREAK SPACE}Larch\tGX",
        "Orvel",
        "Orvel\N{NO-BREAK SPACE}Larch\tGX",
        "Larch",
    ),
    ("    Orvel", "Orvel", "  ", None),
    ("", "Orvel", "", None),
    (None, "Orvel", None, None),
]


def make_raw_listings(spark, row_overrides):
    return make_df(
        spark,
        "raw_listings",
        [ad(n, **overrides) for n, overrides in enumerate(row_overrides)],
    )


def test_drop_reason_is_first_failed_rule(spark):
    flagged_df = cleaning.with_drop_reason(
        make_raw_listings(spark, [overrides for overrides, _ in DROP_REASON_CASES])
    )
    expected = {n: reason for n, (_, reason) in enumerate(DROP_REASON_CASES)}
    assert column(flagged_df, cleaning.DROP_REASON_COLUMN, by="listing_id") == expected


def test_name_is_truncated_before_model_extraction(spark):
    raw_df = make_raw_listings(
        spark,
        [{"name": title, "company": company} for title, company, _, _ in NAME_CASES],
    )
    listings = cleaning.clean_listings(raw_df).orderBy("listing_id")
    assert listings.select("name", "model").collect() == [
        case[2:] for case in NAME_CASES
    ]


def test_chained_transforms_match_clean_listings(spark):
    raw_df = make_df(spark, "raw_listings", made_up.ads(400, fault_rate=0.1))
    chained_df = (
        raw_df.transform(cleaning.clean_year)
        .transform(cleaning.clean_price)
        .transform(cleaning.clean_kms)
        .transform(cleaning.drop_missing_fuel)
        .transform(cleaning.truncate_name)
        .transform(cleaning.drop_rare_fuel)
        .transform(cleaning.extract_model)
    )
    assert records(chained_df) == records(cleaning.clean_listings(raw_df))


def test_drop_rare_fuel_keeps_null_fuel_type(spark):
    assert (
        cleaning.drop_rare_fuel(make_raw_listings(spark, [{"fuel_type": None}])).count()
        == 1
    )


def test_cleaning_rules_use_custom_settings(spark):
    settings = Settings(
        price_on_request="POA",
        excluded_fuel_types=(),
        name_words=4,
        sub_brand_companies=("Orvel",),
    )
    flagged_df = cleaning.with_drop_reason(
        make_raw_listings(spark, [{"price": "POA"}, {"fuel_type": "LPG"}]), settings
    )
    assert column(flagged_df, cleaning.DROP_REASON_COLUMN, by="listing_id") == {
        0: "ask_for_price",
        1: None,
    }
    valid_df = cleaning.kept(flagged_df, settings)
    assert valid_df.select("name", "model").collect() == [("Orvel Larch GX well", "GX")]


def test_invalid_settings_are_rejected():
    with pytest.raises(SetupError, match="smoothing.*test_fraction"):
        Settings(smoothing=-1, test_fraction=1)


def test_extra_columns_pass_through(spark):
    raw_df = make_raw_listings(spark, [{}]).withColumns(
        {"seller.note": lit("call"), "reason": lit("moving")}
    )
    (listing,) = records(cleaning.clean_listings(raw_df))
    assert (listing["seller.note"], listing["reason"]) == ("call", "moving")
    assert listing["price"] == 325000


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="price, fuel_type"):
        cleaning.clean_listings(
            make_raw_listings(spark, [{}]).drop("price", "fuel_type")
        )


def test_drop_audit_lists_all_rules_for_empty_input(spark):
    audit = cleaning.drop_audit(
        cleaning.with_drop_reason(make_raw_listings(spark, []))
    ).collect()
    assert audit == [
        (step, rule, 0, 0, 0) for step, rule in enumerate(cleaning.RULES, start=1)
    ]


def test_cleaning_avoids_shuffle_and_prunes_columns(spark, market_dir):
    raw_df = spark.read.parquet(f"{market_dir}/raw_listings.parquet")
    plan = physical_plan(cleaning.clean_listings(raw_df).select("price"))
    assert "Exchange" not in plan and "Python" not in plan
    assert "struct<year:string,price:string,kms_driven:string,fuel_type:string>" in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_job_overwrites_output_quarantines_invalid_prices_and_reports_counts(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    prepare_listings(
        spark, add_tables(tmp_path / "old", raw_listings=[ad(9)]), out_dir=out_dir
    )
    listings = [ad(1), ad(2, price="Call"), ad(3, price="Call", year=None)]
    prepare_listings(
        spark, add_tables(tmp_path / "new", raw_listings=listings), out_dir=out_dir
    )

    assert column(
        read_output_table(spark, out_dir, "clean_listings"), "price", by="listing_id"
    ) == {1: 325000}
    assert column(
        read_output_table(spark, out_dir, "unreadable_prices"), "price", by="listing_id"
    ) == {2: "Call"}
    counts = {
        name: count for name, count in reports(out_dir, "cleaning")[-1].items() if count
    }
    assert counts == {
        "rows_in": 3,
        "invalid_year": 1,
        "invalid_price": 1,
        "rows_out": 1,
    }


def test_strict_prices_fails_job_and_preserves_previous_output(spark, tmp_path):
    options = {"out_dir": tmp_path / "out", "settings": Settings(strict_prices=True)}
    non_fatal_listings = [
        ad(1),
        ad(2, price="Call", year=None),
        ad(3, price="Ask For Price"),
    ]
    prepare_listings(
        spark, add_tables(tmp_path, raw_listings=non_fatal_listings), **options
    )

    add_tables(tmp_path, raw_listings=[ad(4), ad(5, price="Call", fuel_type=None)])
    with pytest.raises(PySparkException, match="Unreadable price: Call"):
        prepare_listings(spark, str(tmp_path), **options)
    assert read_output_table(spark, tmp_path / "out", "clean_listings").count() == 1


def test_reconciliation_counts_duplicates_and_ignores_order_and_titles(spark):
    def run_reconciliation(clean_overrides, trusted_overrides):
        clean_df, trusted_df = (
            cleaning.clean_listings(make_raw_listings(spark, side))
            for side in (clean_overrides, trusted_overrides)
        )
        return tuple(reconciliation.reconcile(clean_df, trusted_df).first())

    x, y = {"company": None}, {"price": "7"}
    assert run_reconciliation([x, x, y], [x, y, y]) == (3, 3, 1, 1, False)
    assert run_reconciliation([x, y], [y, {**x, "name": "Other"}]) == (2, 2, 0, 0, True)
    assert run_reconciliation([], []) == (0, 0, 0, 0, True)
