"""Tests for field recovery, fuel imputation, spelling groups and title parsing.

All malformed text is synthetic.
"""

import random
from itertools import combinations

import pandas as pd
import pytest

from forecourt.models.fuel import FuelGuesser
from forecourt.operators import cleaning, salvage, spelling, titles
from forecourt.plans import repairs
from tests import brute_force
from tests.helpers import run_reference_sql, column, make_df, records
from tests.made_up import ad

FREE_TEXT = {"company": "Selling", "year": "my", "price": "Call", "kms_driven": None}

# Pairs of (malformed ad fields, expected recovered values).
REPAIR_CASES = [
    *(
        ({"year": y}, {"year": 2016})
        for y in (" 2016", "2016.0", "'16", "२०१६", "2016 model")
    ),
    ({"year": "'98"}, {"year": 1998}),
    ({"year": "200420042004200420042004"}, {"year": None, "usable": False}),
    ({"year": "2015 or 2016"}, {"year": None}),
    ({"year": None, "name": "Orvel Larch 2000 cc"}, {"year": None}),
    ({"price": "4.35 Lakh"}, {"price": 435_000, "repaired": ["price"], "usable": True}),
    *(
        ({"price": p}, {"price": 315_000})
        for p in ("₹ 3,15,000", "Rs.315k", "3,15,000/-")
    ),
    ({"price": "३१५०००"}, {"price": 315_000}),
    ({"price": "1.2 crore"}, {"price": 12_000_000}),
    *(({"price": p}, {"price": None}) for p in ("Ask For Price", "9" * 30, "3-4 lakh")),
    ({"price": "call 5550100"}, {"price": None}),
    ({"kms_driven": "33,000kms"}, {"kms_driven": 33_000}),
    ({"kms_driven": "1.2 lakh kms"}, {"kms_driven": 120_000}),
    ({"kms_driven": "1,000miles"}, {"kms_driven": 1609}),
    ({"kms_driven": "-62,000 kms"}, {"kms_driven": None}),
    (
        {"kms_driven": "petrol", "fuel_type": None},
        {"kms_driven": None, "fuel_type": "Petrol"},
    ),
    (
        {"kms_driven": "Petrol", "fuel_type": "7 km"},
        {"kms_driven": 7, "fuel_type": "Petrol"},
    ),
    (
        {"fuel_type": None, "name": "Orvel Larch (petrol)"},
        {"fuel_type": "Petrol", "usable": True},
    ),
    ({"year": "", "company": "ORVEL "}, {"company": "Orvel", "repaired": ["company"]}),
    ({"fuel_type": "LPG"}, {"fuel_type": "LPG", "repaired": [], "usable": False}),
    ({**FREE_TEXT, "name": "Selling my car"}, {"company": None, "repaired": []}),
    (
        {
            **FREE_TEXT,
            "name": "Selling " + "nice " * 2000 + "orvel, 2017, 1.5 lakh km, 2.5 lakh",
        },
        {
            "company": "Orvel",
            "year": 2017,
            "kms_driven": 150_000,
            "price": 250_000,
            "usable": True,
        },
    ),
    (
        {**FREE_TEXT, "name": "Orvel 2012 gives 18 km/l, done 2000 kms, Rs 2015"},
        {"year": 2012, "kms_driven": 2000, "price": 2015},
    ),
]


def test_recovers_only_values_stated_in_the_ad(spark, at_any_size):
    valid_ads = [ad(-1), ad(-2), ad(-3, company="orvel")]
    invalid_ads = [ad(i, **overrides) for i, (overrides, _) in enumerate(REPAIR_CASES)]
    validated_df = cleaning.with_drop_reason(
        make_df(spark, "raw_listings", valid_ads + invalid_ads)
    )
    actual = salvage.recover_fields(
        cleaning.rejected(validated_df), cleaning.kept(validated_df)
    ).orderBy("listing_id")
    for row, (overrides, expected) in zip(records(actual), REPAIR_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected, overrides


def test_each_rejected_ad_is_processed_once(spark, market_dir):
    actual = repairs.salvage_rejected_listings(spark, market_dir).toPandas()
    rejected_ids = run_reference_sql(market_dir, "rejected_listings")[
        "listing_id"
    ].to_pylist()
    assert sorted(actual.listing_id) == sorted(rejected_ids) and actual.usable.any()


@pytest.mark.parametrize("data", ["sf0.01", "sf0.001", "awkward"])
def test_fuel_imputation_against_per_model_mode_baseline(
    spark, samples, market_dir, data
):
    data_dir = market_dir if data == "awkward" else str(samples / data)
    train, test = brute_force.load_train_test(data_dir)
    mode_by_model = train.groupby("model").fuel_type.agg(lambda fuels: fuels.mode()[0])

    actual = repairs.impute_missing_fuel(spark, data_dir).toPandas()
    holdout = actual[actual.role == "test"].merge(test)
    baseline = holdout.model.map(mode_by_model).fillna(train.fuel_type.mode()[0])
    drop_counts = (
        run_reference_sql(data_dir, "drop_audit")
        .to_pandas()
        .set_index("reason")
        .rows_dropped
    )
    assert (len(holdout), len(actual) - len(holdout)) == (
        len(test),
        drop_counts["missing_fuel_type"],
    )
    assert set(actual.predicted_fuel) <= set(train.fuel_type)
    if data == "awkward":
        # Titles in this dataset carry no information about the fuel type.
        assert list(holdout.predicted_fuel) == list(baseline)
    else:
        overridden = holdout[holdout.predicted_fuel != baseline]
        assert (overridden.predicted_fuel == overridden.fuel_type).mean() > 0.9


def test_engine_badge_anywhere_in_title_overrides_per_model_mode(spark):
    schema = "listing_id long, title string, model string, fuel_type string"
    train_rows = [(0, "Orvel Larch GX", "Larch", "Petrol")] * 60
    train_rows += [(0, "Orvel Larch TDX", "Larch", "Diesel")] * 40 + [
        (0, None, "Quill", "CNG")
    ]
    expected = {
        ("Orvel Larch " + "nice " * 2000 + "(tdx)", "Larch"): "Diesel",
        ("Orvel Larch", "Larch"): "Petrol",
        ("Orvel Quill", "Quill"): "CNG",
        (None, None): "Petrol",
    }
    ads = spark.createDataFrame(
        [(i, *car, None) for i, car in enumerate(expected)], schema
    )
    predictions = (
        FuelGuesser.fit(spark.createDataFrame(train_rows, schema))
        .predict(ads)
        .collect()
    )
    assert {
        (row.title, row.model): row.predicted_fuel for row in predictions
    } == expected


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def get_spelling_groups(spark, models):
    listings = spark.createDataFrame(pd.DataFrame({"company": "A", "model": models}))
    return spelling.spelling_groups(listings)


def test_spelling_groups_match_pairwise_comparison(spark):
    rng = random.Random(0)
    models = ["".join(rng.choices("abAcd:🚗", k=rng.randint(4, 6))) for _ in range(900)]
    groups = {model: {model} for model in models}
    for a, b in combinations(groups, 2):
        x, y = a.lower(), b.lower()
        if x == y or (min(len(x), len(y)) >= 5 and one_edit_apart(x, y)):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = {
        model: (min(group, key=lambda name: (-models.count(name), name)), len(group))
        for model, group in groups.items()
    }
    assert max(size for _, size in expected.values()) > 10
    actual = get_spelling_groups(spark, models).collect()
    assert {
        row.model: (row.standard_model, row.spellings) for row in actual
    } == expected


def test_detects_single_edit_anywhere_in_long_name(spark):
    rng, pairs = random.Random(1), []
    for length, pos in [(70, pos) for pos in range(71)] + [
        (1024, 1024),
        (50_000, 49_999),
    ]:
        word = "".join(rng.choices("abcdef", k=length))
        pairs.append((word, word[:pos] + "x" + word[pos + pos % 2 :]))
    edge_cases = ["École", "école", "q" * 40 + "ab", "q" * 40 + "ba"]
    actual = get_spelling_groups(
        spark, [*(word for pair in pairs for word in pair), *edge_cases, "Éx", "éx"]
    )
    sizes = column(actual, "spellings", by="model")
    assert {model for model, size in sizes.items() if size != 2} == {
        *edge_cases[2:],
        "Éx",
        "éx",
    }


def test_titles_are_split_into_maker_model_and_trim(spark, at_any_size):
    rng = random.Random(0)
    makers = [
        "Orvel",
        "Ébrin",
        "Land Skiff",
        "Pell Motors",
        "Dunn Motors",
        "Ashby",
        "Corvo",
    ]
    cars = [("Tiny", "Solo")] * 2 + [("Niche", "Grand Only")] * 2
    for maker in makers:
        names = [f"{maker[0]}{rng.randint(100, 999)}" for _ in range(7)]
        cars += [(maker, name) for name in names[:5]] + [
            (maker, f"Grand {n}") for n in names[5:]
        ]
    cars += [("Land Skiff", "Far Away Runner"), ("Corvo", "Very Long Name Indeed")]
    trims = ["GX", "LX Plus", "1.2 GX", "Sport well kept", "LX", None]
    expected = [(*rng.choice(cars), rng.choice(trims)) for _ in range(3000)]
    expected += [("Ashby", "Grand Hit", "GX")] * 1500
    expected += [
        ("Orvel", None, "GX"),
        ("Orvel", None, None),
        ("ORVEL", "Typo", "LX " * 500 + "end"),
    ]
    texts = [" ".join(filter(None, parts)) for parts in expected]
    texts += [f"Land  Skiff\t{cars[20][1]}, LX", " ", None]
    expected += [(*cars[20], "LX"), (None, None, None), (None, None, None)]

    df = spark.createDataFrame(list(enumerate(texts)), "listing_id long, title string")
    actual = (
        titles.split_titles(df)
        .orderBy("listing_id")
        .select("maker", "full_model", "trim")
    )
    assert actual.collect() == expected


def test_full_model_names_disambiguate_single_word_models(spark, samples):
    actual = repairs.recover_full_model_names(spark, str(samples / "sf0.01")).toPandas()
    multiword_makers = actual[actual.maker.str.contains(" ", na=False)]
    assert {"Maruti", "Land", "Mercedes"} <= set(multiword_makers.company)
    maruti = actual[actual.company == "Maruti"].dropna()
    # The third word is the model only when the title includes the maker's second word.
    has_full_maker = maruti.maker.str.contains(" ")
    well_formed = maruti[has_full_maker & maruti.title.str.match(r"\w+ \w+ \w+( |$)")]
    assert list(well_formed.full_model.str.split().str[0]) == list(well_formed.model)
    assert maruti.full_model[~has_full_maker].isin(well_formed.full_model).mean() > 0.97
    land = actual[actual.company == "Land"]
    assert land.full_model.nunique() > land.model.nunique()
