"""Test the CLI end to end on CSV input for five synthetic accounts with hand-computed results."""

import csv
import logging

import pytest

from patronscope.cli import main
from patronscope.operators.encoding import FrequencyMaps
from patronscope.sources.store import Store

FILES = {
    "train": """\
account.id,label
A1,1
A2,0
A3,0
A4,1
A5,0
A6,1,surplus
""",
    "accounts": """\
account.id,shipping.zip.code,billing.zip.code,shipping.city,billing.city,relationship,\
amount.donated.2013,amount.donated.lifetime,no.donations.lifetime,first.donated,Newsletter
A1," 94110-1234",94110,San José,San José,,100,500,3,2005-03-01,true
A2,,94704,,Berkeley,,0,0,0,,false
A3,02138,94110,Cambridge,San Francisco,Board,0,50,1,2005-03-01,
A4,,K1A 0B1,,Ottawa,,0,0,0,,true
""",
    "subscriptions": """\
account.id,season,no.seats
A1,2012-2013,2
A1,2013-2014,2
A1,2013-2014,1
A2,2010-2011,
A4,2014-2015,2
,2013-2014,9
""",
    "zipcodes": """\
Zipcode,ZipCodeType,City,State,LocationType,Lat,Long,Location,Decommisioned,\
TaxReturnFiled,EstimatedPopulation,TotalWages
94110,STANDARD,SAN FRANCISCO,CA,PRIMARY,37.75,-122.41,US-CA-SF,false,100,200,3000
94110,PO BOX,DUPLICATE,CA,PRIMARY,1.0,1.0,US-CA-DUP,true,1,1,1
94704,,BERKELEY,CA,PRIMARY,37.87,-122.26,US-CA-BK,false,,,
02138,STANDARD,CAMBRIDGE,MA,PRIMARY,42.38,-71.13,US-MA-CB,false,10,20,300
""",
    "tickets": """\
account.id,price.level,no.seats,marketing.source,season,location,set,multiple.tickets
A1,4,2,,2012-2013,SF,1,yes
A1,Adult,1,,2013-2014,Berkeley,2,no
A1,9,5,,2014-2015,SF,1,yes
A2,2,,,2013-2014,Family,,YES
A3,,3,,tbd,SF,1,
A4,1,2,,2014-2015,SF,1,no
""",
    "concerts": """\
season,concert.name,set,who,what,location
2012-2013,Opening,1,Ann,Bach,SF
2012-2013,Gala,1,Ann,Handel,SF
2013-2014,Family Day,,Bo,,Family
""",
}

# Expected feature values for accounts A1 to A5.
EXPECTED = {
    "label": [1, 0, 0, 1, 0],
    "newsletter": [1, 0, 0, 1, 0],
    "total_seats": [5, 0, 0, 2, 0],
    "num_seasons": [2, 1, 0, 1, 0],
    "has_subscription_history": [1, 1, 0, 1, 0],
    "has_donated": [1, 0, 1, 0, 0],
    "has_shipping_zip": [1, 0, 1, 0, 0],
    "has_billing_zip": [1, 1, 1, 0, 0],
    "shipping_matches_billing": [1, 0, 0, 0, 0],
    "shipping_lat": [37.75, 0, 42.38, 0, 0],
    "billing_totalwages": [3000, 0, 3000, 0, 0],
    "has_shipping_zip_info": [1, 0, 1, 0, 0],
    "has_billing_zip_info": [1, 0, 1, 0, 0],
    "total_ticket_orders": [2, 1, 1, 0, 0],
    "total_seats_ticket": [3, 0, 3, 0, 0],
    "avg_seats_per_order": [1.5, 0, 3, 0, 0],
    "ticket_season_count": [2, 1, 1, 0, 0],
    "locations_visited": [2, 1, 1, 0, 0],
    "sets_attended": [2, 0, 1, 0, 0],
    "last_ticket_season": [2013, 2013, 0, 0, 0],
    "max_price_level": [4, 2, 0, 0, 0],
    "any_multiple_tickets": [1, 1, 0, 0, 0],
    "share_multiple_tickets": [0.5, 1, 0, 0, 0],
    "has_ticket_history": [1, 1, 1, 0, 0],
    "known_concert_orders": [2, 1, 0, 0, 0],
    "unique_concert_names": [2, 1, 0, 0, 0],
    "unique_performers": [1, 1, 0, 0, 0],
    "unique_programs": [2, 0, 0, 0, 0],
    "share_known_concerts": [2 / 3, 1, 0, 0, 0],
    "has_concert_metadata": [1, 1, 0, 0, 0],
    "first_donated_freq": [0.4, 0.6, 0.4, 0.6, 0.6],
    "last_season_freq": [0.2, 0.2, 0.4, 0.2, 0.4],
    "shipping_zip_clean_freq": [0.2, 0.6, 0.2, 0.6, 0.6],
    "primary_zip_freq": [0.2, 0.2, 0.2, 0, 0],
    "billing_city_freq": [0.4, 0.2, 0.4, 0.4, 0.4],
    "billing_decommisioned_freq": [0.6, 0.6, 0.6, 0.4, 0.4],
}


def read_output_rows(output_dir) -> list[dict]:
    file_lines = (path.read_text().splitlines() for path in output_dir.glob("part-*"))
    rows = (row for lines in file_lines for row in csv.DictReader(lines))
    return sorted(rows, key=lambda row: row["account_id"])


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("feeds")
    args = []
    for feed, text in FILES.items():
        (input_dir / f"{feed}.csv").write_bytes(text.encode("latin-1"))
        args += [f"--{feed}", str(input_dir / f"{feed}.csv")]
    yield args
    logging.getLogger("patronscope").setLevel(logging.NOTSET)


@pytest.fixture(scope="module")
def output(inputs, tmp_path_factory):
    """Build features, overwriting stale files from an interrupted run, and return the output path."""
    output_dir = tmp_path_factory.mktemp("output")
    (output_dir / "features" / "_temporary").mkdir(parents=True)
    (output_dir / "features" / "part-00009.csv").write_text("account_id\nstale\n")
    main(
        [
            "build-features",
            *inputs,
            "--single-line",
            "tickets",
            "--output",
            str(output_dir),
        ]
    )
    return output_dir


def test_features(output):
    rows = read_output_rows(output / "features")
    assert [row["account_id"] for row in rows] == ["A1", "A2", "A3", "A4", "A5"]
    assert list(rows[0])[:2] == ["account_id", "label"] and len(rows[0]) == 59
    assert {name: [float(row[name]) for row in rows] for name in EXPECTED} == EXPECTED


def test_reports_and_frequency_maps_are_persisted(spark, output):
    store = Store(spark, str(output / "build"))
    assert store.read("rejections").collect() == [("train", "too_many_fields", 1)]
    assert store.read("rejected_records").first().record == "A6,1,surplus"
    missing_counts = {
        row[:2]: row.n_missing for row in store.read("input_gaps").collect()
    }
    assert (
        missing_counts["accounts", "first_donated"],
        missing_counts["tickets", "marketing_source"],
    ) == (2, 6)
    shapes_df = (
        store.read("stage_profile").select("stage", "n_rows", "n_columns").distinct()
    )
    assert sorted(row[1:] for row in shapes_df.collect()) == [
        (5, n) for n in (15, 18, 42, 53, 59, 59)
    ]
    assert len(FrequencyMaps.load(store).columns) == 17


def test_evaluation_reads_saved_features(output, caplog):
    args = [
        "evaluate",
        "--features",
        str(output / "features"),
        "--learners",
        "logistic",
    ]
    main(args)
    assert sum(message.startswith("logistic, ") for message in caplog.messages) == 6
    with pytest.raises(ValueError, match="6 folds from 5 rows"):
        main([*args, "--folds", "6"])


def test_exploration(spark, inputs, tmp_path):
    main(["explore", *inputs, "--reports", str(tmp_path)])
    preview = sorted(Store(spark, str(tmp_path)).read("preview").collect())
    assert [row.last_season for row in preview] == [
        "2013-2014",
        "2010-2011",
        "0",
        "2014-2015",
        "0",
    ]


def test_training_and_scoring(inputs, odd_dir, tmp_path):
    common_args = ["--tables", odd_dir, "--model", str(tmp_path / "model")]
    main(["train", *common_args])
    main(["score", *common_args, "--output", str(tmp_path / "scores")])
    scores = read_output_rows(tmp_path / "scores")
    assert len(scores) == 50 and all(
        0 <= float(row["probability"]) <= 1 for row in scores
    )


def test_missing_input_error_includes_option_name(inputs, tmp_path):
    with pytest.raises(SystemExit, match="--concerts"):
        main(["build-features", *inputs[:-2], "--output", str(tmp_path)])
