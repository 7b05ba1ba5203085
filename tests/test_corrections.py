"""Tests for fuzzy matching companies and models to a synthetic catalog, using the first rule with a match."""

import json

import pytest

from forecourt.operators.corrections import match_to_catalog
from forecourt.plans.catalog import correct_misspelt_requests
from tests.helpers import add_tables, column, read_output_table
from tests.made_up import make_request, make_saved_model

CATALOG = {
    "Orvel": ["Larch", "Larch", "Lurch", "GO", "Go", "Zed", "Tansy", "Tansy2", ""],
    "Ébrin": ["Sprig"],
    "Pell": [],
    "": ["Blank"],
}
MATCH_CASES = {
    ("Orvel", "Larch"): ("Orvel", "Larch"),
    ("  oRVEL ", "LARCH"): ("Orvel", "Larch"),
    ("Orvell", "larchh"): ("Orvel", "Larch"),
    ("Orwel", "Lirch"): ("Orvel", None),
    ("Orvel", "Go"): ("Orvel", "Go"),
    ("Orvel", "go"): ("Orvel", None),
    ("Orvel", "tansy"): ("Orvel", "Tansy"),
    ("Orvel", "Larc"): ("Orvel", None),
    ("Orvel", "Lacrh"): ("Orvel", None),
    ("Orvel", "Sprig"): ("Orvel", None),
    ("Orvel", ""): ("Orvel", None),
    ("Orvel", "x" * 5000): ("Orvel", None),
    ("E\N{COMBINING ACUTE ACCENT}BRIN", "Spr🚗g"): ("Ébrin", "Sprig"),
    ("\tPell", None): (None, None),
    ("pell", None): ("Pell", None),
    ("", "Blank"): (None, None),
    (None, "Larch"): (None, None),
}


def test_each_match_rule_requires_unique_candidate(spark, at_any_size):
    catalog = spark.createDataFrame(
        CATALOG.items(), "company string, models array<string>"
    )
    matched_df = match_to_catalog(
        spark.createDataFrame(list(MATCH_CASES), ["company", "model"]), catalog
    )
    rows = matched_df.select(
        "company", "model", "matched_company", "matched_model"
    ).collect()
    assert (
        len(rows) == len(MATCH_CASES)
        and {row[:2]: row[2:] for row in rows} == MATCH_CASES
    )


@pytest.mark.parametrize(
    "edition", [json.dumps(CATALOG), None], ids=["catalog", "none"]
)
def test_corrected_request_is_priced_as_matched_car(spark, tmp_path, edition):
    requests = [
        make_request(1),
        *[make_request(2, company="orvel", model="Larchh")] * 2,
        make_request(3, year=1),
    ]
    catalog_versions = [{"catalog_version": 1, "json_text": edition}]
    add_tables(
        tmp_path,
        valuation_requests=requests,
        catalog_files=catalog_versions,
        **make_saved_model(1)
    )
    quotes = correct_misspelt_requests(spark, str(tmp_path), out_dir=tmp_path)
    exact, typo, invalid = sorted(quotes.collect())

    assert exact.predicted_price == exact.uncorrected_price != typo.uncorrected_price
    assert typo.predicted_price == (exact if edition else typo).uncorrected_price
    assert invalid[3:] == (None, "invalid_year", None)
    input_models = column(
        read_output_table(spark, tmp_path, "corrected_quotes"), "model", by="request_id"
    )
    assert input_models[2] == "Larchh"
