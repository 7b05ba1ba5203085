"""A small car market dataset with edge cases. All names, listings and corrupt files are synthetic.

The data is skewed: one car accounts for a third of the listings and requests, and one listing for
a third of the updates. It also has duplicate rows, nulls in any field, and look-alike spellings.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta

from forecourt.sources.csv_files import LISTING_HEADERS
from forecourt.sources.tables import AD_FIELDS

JULY = datetime(2026, 7, 1, tzinfo=UTC)

# Each entry is (company, title prefix, model, price when new).
CARS = [
    ("Maruti", "Maruti Kobo Sprig", "Sprig", 600_000),
    ("Maruti", "Maruti Kobo Tansy", "Tansy", 900_000),
    ("Orvel", "Orvel Larch", "Larch", 800_000),
    ("Orvel", "Orvel LARCH", "LARCH", 800_000),
    ("Orvel", "Orvel Larc", "Larc", 800_000),
    ("Orvel", "Orvel Lurch", "Lurch", 750_000),
    ("orvel", "Orvel Larch", "Larch", 800_000),
    ("Ébrin", "Ébrin\N{NO-BREAK SPACE}Tansy", "Tansy", 1_500_000),
    ("E\N{COMBINING ACUTE ACCENT}brin", "Ébrin 🚗", "🚗", 1_400_000),
    ("Ébrin", "Ébrin ｘ9", "ｘ9", 1_200_000),
    ("Audi", "Audi Zed", "Zed", 5_000_000),
    ("", "Plain  Quill", "Quill", 400_000),
]
FUELS = ["Petrol"] * 6 + ["Diesel"] * 4 + ["CNG", "cng", "C.N.G.", "Petrol ", "LPG"]
INVALID_VALUES = {
    "name": [
        None,
        "",
        "   ",
        "Solo",
        'Orvel "Larch", 16" rims\nwell kept',
        "Orvel " + "x" * 300,
    ],
    "company": [None, " "],
    "year": [
        None,
        " 2016",
        "2016.0",
        "२०१६",
        "2016\n",
        "02016",
        "1975",
        "9" * 20,
        "sale",
    ],
    "price": [
        None,
        "Ask For Price",
        "ask for price",
        "4.5 Lakh",
        "0",
        "-1",
        " +5,000 ",
        "9" * 20,
    ],
    "kms_driven": [
        None,
        "Petrol",
        "45000kms",
        " 500 kms",
        "12 miles",
        "12,00,000 kms",
        "-5 kms",
    ],
    "fuel_type": [None, ""],
}


def ad(listing_id: int = 1, **changes) -> dict:
    """Build a listing with valid defaults, overridden by `changes`."""
    return {
        "listing_id": listing_id,
        "name": "Orvel Larch GX well kept",
        "company": "Orvel",
        "year": "2015",
        "price": "3,25,000",
        "kms_driven": "28,000 kms",
        "fuel_type": "Petrol",
        **changes,
    }


def update(update_id: int, listing_id: int, offset_hours: int, **changes) -> dict:
    """Build a listing update timestamped `offset_hours` hours after the start of July."""
    metadata = {
        "update_id": update_id,
        "changed_at": JULY + timedelta(hours=offset_hours),
        "withdrawn": False,
    }
    return ad(listing_id, **{**metadata, **changes})


def make_request(request_id: int = 1, **changes) -> dict:
    """Build a valuation request with valid defaults, overridden by `changes`."""
    return {
        "request_id": request_id,
        "requested_at": JULY + timedelta(days=20),
        "company": "Orvel",
        "model": "Larch",
        "year": 2015,
        "kms_driven": 40_000,
        "fuel_type": "Petrol",
        **changes,
    }


def make_saved_model(
    version: int, day: int = 0, fuel_types=("Diesel", "Petrol"), **changes
) -> dict:
    """Build the model and encoding rows for one saved model, using a non-standard feature order."""
    weights = {f"fuel_{fuel}": 0.05 - 0.04 * i for i, fuel in enumerate(fuel_types)}
    weights |= {
        "model_encoded": 8e-7,
        "year": 0.09,
        "kms_driven": -1e-6,
        "company_encoded": 1e-7,
    }
    model = {
        "model_version": version,
        "saved_at": JULY + timedelta(days=day),
        "intercept": -169.0 + 0.03 * version,
        "feature_columns": list(weights),
        "coefficients": list(weights.values()),
        "fuel_types": list(fuel_types),
        "global_mean": 400_000.0 + 1000 * version,
        **changes,
    }
    encoded_values = {
        ("company", "Orvel"): 3e5,
        ("company", "Audi"): 2e6,
        ("model", "Larch"): 2e5,
    }
    encoded_values["model", "Sprig"] = 1e5 * version
    encodings = [
        {
            "model_version": version,
            "encoder": encoder,
            "category": category,
            "encoded": value,
        }
        for (encoder, category), value in encoded_values.items()
    ]
    return {"saved_models": [model], "saved_encodings": encodings}


def to_csv(
    listings: list[dict], line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerows(
        [LISTING_HEADERS, *([row[field] for field in AD_FIELDS] for row in listings)]
    )
    return buffer.getvalue()


def ads(count: int, seed: int = 1, fault_rate: float = 0.04) -> list[dict]:
    """Generate listings whose price depends on model, age, mileage and fuel type."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        is_hot_key = rng.random() < 1 / 3
        company, title, _, base_price = CARS[0] if is_hot_key else rng.choice(CARS)
        year, fuel = (
            (2015, "Petrol")
            if is_hot_key
            else (rng.randint(2005, 2026), rng.choice(FUELS))
        )
        kms = 5000 * rng.randint(0, 40)
        log_price_ratio = (
            -0.09 * (2026 - year)
            - 1e-6 * kms
            + 0.1 * (fuel == "Diesel")
            + rng.gauss(0, 0.2)
        )
        row = {
            "listing_id": 3 * i + 1,
            "name": f"{title} {rng.choice(['GX', 'LX Plus', '1.2 GX'])}",
            "company": company,
            "year": str(year),
            "price": f"{round(base_price * math.exp(log_price_ratio), -3):,.0f}",
            "kms_driven": f"{kms:,} kms",
            "fuel_type": fuel,
            "posted_at": (
                None if i % 50 == 0 else JULY - timedelta(hours=rng.randint(1, 200))
            ),
        }
        for field, invalid_values in INVALID_VALUES.items():
            if rng.random() < fault_rate:
                row[field] = rng.choice(invalid_values)
        if rows and rng.random() < 0.05:
            row = {**rows[-1], "listing_id": row["listing_id"]}
        rows.append(row)
    return rows


def market() -> dict[str, list[dict]]:
    """Generate rows for all nine input tables."""
    rng = random.Random(2)
    # Version 7 is saved before version 5, and the earliest requests predate every saved model.
    versions = [
        make_saved_model(2, 1),
        make_saved_model(5, 12),
        make_saved_model(7, 9, ("CNG", "Petrol")),
    ]
    return {
        "raw_listings": ads(900),
        "listing_updates": _make_updates(rng),
        "valuation_requests": _make_requests(rng),
        "trusted_listings": _make_trusted_listings(rng),
        "listing_files": _numbered(_make_csv_exports()),
        "trusted_files": _numbered(_VENDOR_FILES),
        "catalog_files": [
            {"catalog_version": version, "json_text": text}
            for version, text in enumerate(_CATALOG_VERSIONS)
        ],
        **{
            name: [row for tables in versions for row in tables[name]]
            for name in versions[0]
        },
    }


def _make_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id, listing in enumerate(ads(300, seed=3)):
        listing_id = 4 if update_id % 3 == 0 else rng.randint(1, 150)
        fields = {field: listing[field] for field in AD_FIELDS}
        if rng.random() < 0.4:
            fields["price"] = "2,00,000"
        withdrawn = rng.random() < 0.15
        rows.append(
            update(
                update_id,
                listing_id,
                6 * rng.randint(0, 40),
                withdrawn=withdrawn,
                **fields,
            )
        )
    return _shuffle_with_duplicates(rows, rng)


def _make_requests(rng: random.Random) -> list[dict]:
    edge_cases = {
        "company": [None, "", " ", "Unheard"],
        "model": [None, "", "Unheard"],
        "year": [None, 1989, 1990, 2027],
        "kms_driven": [None, -1, 0, 1_000_000, 2**63 - 1],
        "fuel_type": [None, "", "petrol"],
    }
    rows = []
    for request_id in range(400):
        is_hot_key = request_id % 3 == 0
        company, _, model, _ = CARS[0] if is_hot_key else rng.choice(CARS)
        row = make_request(
            request_id,
            requested_at=JULY + timedelta(minutes=30 * rng.randint(0, 700)),
            company=company,
            model=model,
            year=2015 if is_hot_key else rng.randint(2005, 2026),
            kms_driven=2500 * rng.randint(0, 90),
            fuel_type="Petrol" if is_hot_key else rng.choice(FUELS),
        )
        row |= {
            field: rng.choice(values)
            for field, values in edge_cases.items()
            if rng.random() < 0.05
        }
        rows.append(row)
    return _shuffle_with_duplicates(rows + [rows[3]] * 200, rng)


def _shuffle_with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Return the rows in random order, with 20 duplicated to simulate redelivery."""
    rows = rows + rng.sample(rows, 20)
    return rng.sample(rows, len(rows))


def _make_trusted_listings(rng: random.Random) -> list[dict]:
    def parse_int(text: str | None) -> int | None:
        digits = (text or "").removesuffix(" kms").replace(",", "")
        return (
            int(digits)
            if digits.isascii() and digits.isdigit() and len(digits) < 19
            else None
        )

    return [
        row
        | {field: parse_int(row[field]) for field in ("year", "price", "kms_driven")}
        for row in ads(900)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]


def _make_csv_exports() -> list[str | None]:
    valid_csv = to_csv(
        [{**row, "price": "2,50,000"} for row in ads(60, seed=4, fault_rate=0.1)]
    )
    header = ",".join(LISTING_HEADERS)
    return [
        valid_csv,
        valid_csv,
        "\N{BYTE ORDER MARK}"
        + to_csv(ads(200, seed=5, fault_rate=0), "\r\n", csv.QUOTE_ALL),
        to_csv(ads(80, seed=6, fault_rate=0.2)),
        "\n\nyear,id,Price,name,company,fuel_type,kms_driven,year\n2015,,1,A B,A,NA,5,x\n\n2016\n",
        f'{header}\nA "B" C\\,"A"x,2015,7,8,Pet\rrol',
        f'{header}\n"A B,A,2015,7,8,Petrol\n',
        f"{header}\nA B,A,2015,7,8,Petrol,\n",
        "name,company,price\nA B,A,7\n",
        header,
        "",
        None,
    ]


_VENDOR_FILES = [
    ",Price,company,year,kms_driven\n0,250000,Maruti,2015,5000\n1,-7,NA,+2015,\n",
    'Unnamed: 0,company,year,Price,kms_driven,fuel_type\r\n0,Orvel, 2015,"1,000",x,LPG\r\n',
    "company,year,kms_driven\nOrvel,2015,5\n",
    None,
]

_CATALOG_VERSIONS = [
    '{"Orvel": ["Old"]}',
    "{}",
    json.dumps(
        {
            "Maruti": ["Tansy", "Sprig", "Sprig", ""],
            "Ébrin": [],
            "Audi": ["Gone"],
            "": ["A"],
        }
    ),
    '{"Orvel": ["Larch", "Lur',
    '{"Orvel": ["Larch", 7]}',
    None,
]


def _numbered(texts: list[str | None]) -> list[dict]:
    return [
        {"file_id": file_id, "exported_at": JULY, "csv_text": text}
        for file_id, text in enumerate(texts, start=1)
    ]
