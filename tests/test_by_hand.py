"""Test history and audit queries on synthetic accounts against hand-computed results."""

from datetime import datetime

import pytest

from patronscope.operators.correlation import correlate
from patronscope.plans import features, histories, quality
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import write_tables

# The first four characters parse as the year 201, so this counts as a past season.
PADDED_SEASON = " 2014-2015"

TRAIN = [("a", 1), ("b", 0), ("ghost", 0)]
ACCOUNTS = [
    (
        "a",
        "94110-1234",
        "10001",
        None,
        None,
        "Board",
        50.0,
        200.0,
        4,
        datetime(2009, 6, 1),
    ),
    ("b", None, " 94110", None, None, "unknown", 0.0, 0.0, 0, None),
    ("A", "K1A", "94110", None, None, None, -5.0, 10.0, None, datetime(2013, 1, 1)),
    ("c", None, "2138", None, None, None, None, None, None, None),
]
# Account, season, package, seats, venue, section, price level, tier, multiple.
SUBSCRIPTIONS = [
    ("a", "2010-2011", "Trio", 2.0, "Hall", "Box", "1", "2", "yes"),
    ("a", "2010-2011", "Trio", 2.0, "Hall", "Box", "1", "2", "yes"),
    ("a", "2012-2013", "full", None, "Hall", None, "1", "4F", " yes"),
    ("a", "2012/13", "Quartet", 1.0, "Hall", "box", "1", " 3", "no"),
    ("a", "2013-2014", None, 4.0, None, "Box", "1", None, "YES"),
    ("a", "2014-2015", "Early", 8.0, "Hall", "Pit", "1", "9", "yes"),
    ("b", PADDED_SEASON, "Trio", 1.0, "Hall", None, "1", "word", None),
    ("b", "tbd", "Duo", 1.0, "Barn", None, "1", None, "y"),
    ("A", "2014-2015", "Trio", 1.0, "Hall", None, "1", "1", "no"),
    (None, "2013-2014", "Trio", 1.0, "Hall", None, "1", "1", "no"),
]
# Account, price level, seats, source, season, venue, set, multiple.
TICKETS = [
    ("a", " 3", 2.0, "web", "2012-2013", "Hall", 1, "YES"),
    ("a", " 3", 2.0, "web", "2012-2013", "Hall", 1, "YES"),
    ("a", "4F", None, "Radio", "2013-2014", None, None, "y"),
    ("a", "1e1", -1.0, "Radio", "2009-2010", "Barn", 2, None),
    ("b", None, 5.0, "web", "2014-2015", "Hall", 1, "no"),
    ("A", "NaN", 1.0, None, "2012-2013", "Hall", 1, "no"),
    ("c", "2", None, "unknown", PADDED_SEASON, "Hall", 1, "no"),
    (None, "4F", 3.0, "web", "2012-2013", "Hall", 1, "no"),
]
# Season, name, set, performers, programme, venue.
CONCERTS = [
    ("2012-2013", "Bach", 1, "Zoe, Ann,,Ann", "Mass", "Hall"),
    ("2012-2013", None, 1, " Ann , Di, Cy", "Mass", "Hall"),
    ("2012-2013", "Byrd", 2, None, None, "Hall"),
    ("2013-2014", "Gala", None, "Di, Bo", "Songs", None),
]
ZIPCODES = [
    (
        2,
        "94110",
        "STANDARD",
        "Late",
        "NV",
        None,
        None,
        None,
        None,
        False,
        1.0,
        1.0,
        1.0,
    ),
    (
        1,
        "94110 ",
        "STANDARD",
        "First",
        "CA",
        None,
        None,
        None,
        None,
        False,
        20.0,
        300.0,
        5000.0,
    ),
    (3, "n/a", None, None, None, None, None, None, None, None, None, None, None),
    (4, "n/a", None, None, None, None, None, None, None, None, None, None, None),
]

_HALL_ROWS = [("a", 2.0), ("a", 2.0), ("A", 1.0), (None, 3.0)]
EXPECTED = {
    histories.ticket_history: [
        (*TICKETS[0], 2012, 3.0, 1),
        (*TICKETS[1], 2012, 3.0, 1),
        (*TICKETS[2], 2013, None, 0),
        (*TICKETS[3], 2009, 10.0, 0),
        (*TICKETS[5], 2012, None, 0),
        (*TICKETS[6], 201, 2.0, 0),
        (*TICKETS[7], 2012, None, 0),
    ],
    histories.labelled_tickets: [
        *(("a", 1, *ticket[1:], 1) for ticket in TICKETS[:4]),
        ("b", 0, *TICKETS[4][1:], 1),
        ("ghost", 0, *[None] * 7, 0),
    ],
    histories.ticket_concert_join: [
        *(
            (key, "2012-2013", 1, "Hall", n, "Bach", "Zoe, Ann,,Ann", 1)
            for key, n in _HALL_ROWS
        ),
        *(
            (key, "2012-2013", 1, "Hall", n, None, " Ann , Di, Cy", 0)
            for key, n in _HALL_ROWS
        ),
        ("a", "2013-2014", None, None, None, "Gala", "Di, Bo", 1),
        ("a", "2009-2010", 2, "Barn", -1.0, None, None, 0),
        ("c", PADDED_SEASON, 1, "Hall", None, None, None, 0),
    ],
    histories.marketing_source_summary: [
        ("web", 4, 12.0, 3.0, 5.0, "2014-2015", 2, 1),
        ("Radio", 2, -1.0, -1.0, -1.0, "2013-2014", 1, 1),
        ("unknown", 1, 0.0, None, None, PADDED_SEASON, 1, 1),
    ],
    histories.marketing_source_features: [
        ("a", 4, 4, 2, "Radio", 0.5),
        ("A", 1, 0, 0, None, 0.0),
        ("c", 1, 1, 1, "unknown", 1.0),
    ],
    histories.ticket_buyer_conversion: [
        (2009, 1, 1, 1.0, 1.0),
        (2012, 1, 1, 1.0, 2.0),
        (201, 1, 0, 0.0, None),
    ],
    histories.subscription_profile: [
        ("a", 5, 3, 2, "Quartet", 3.0, 0.6),
        ("b", 2, 2, 0, "Trio", None, 0.0),
    ],
    histories.subscription_streaks: [
        ("a", 2010, 2013, 3, 2, 2, 2),
        ("b", 201, 201, 1, 1, 1, 0),
    ],
    histories.renewal_by_season: [
        (201, 1, 1, 0, 0, 0, 0.0),
        (2010, 1, 1, 0, 0, 0, 0.0),
        (2012, 1, 0, 0, 1, 1, 1.0),
        (2013, 1, 0, 1, 0, 1, 1.0),
        (2014, 2, 1, 1, 0, 0, 0.0),
    ],
    histories.subscriber_concerts: [("a", 4, 2, 3, 3, 2), ("b", 2, 0, 0, 0, 0)],
    histories.performer_affinity: [
        ("a", 1, "Di", 3),
        ("a", 2, "Ann", 2),
        ("a", 3, "Cy", 2),
        ("A", 1, "Ann", 1),
        ("A", 2, "Cy", 1),
        ("A", 3, "Di", 1),
    ],
    histories.concert_attendance: [
        ("2012-2013", 1, "Hall", 4, 8.0, 2, 1),
        ("2012-2013", 2, "Hall", 0, 0.0, 0, 0),
        ("2013-2014", None, None, 1, 0.0, 1, 1),
    ],
    histories.donor_features: [
        ("a", 50.0, 0.25, 1, 5, 1),
        ("b", 0.0, 0.0, 0, None, 0),
        ("A", 0.0, -0.5, 0, 1, 1),
        ("c", 0.0, 0.0, 0, None, 0),
    ],
    histories.neighbourhood_features: [
        ("a", "94110", 2, 0.0, 0.01, 250.0),
        ("b", "94110", 2, 0.5, 0.01, 250.0),
        ("A", "94110", 2, 0.5, 0.01, 250.0),
        ("c", None, 0, 0.0, 0.0, 0.0),
    ],
    histories.history_by_cutoff: [
        ("a", 2010, 0.0, 0, 0, 1, -1.0, 2009, 1),
        ("a", 2011, 4.0, 1, 1, 1, -1.0, 2009, 0),
        ("a", 2012, 4.0, 1, 0, 1, -1.0, 2009, 1),
        ("a", 2013, 5.0, 3, 1, 3, 3.0, 2012, 1),
        *(("b", year, 2.0, 2, 0, 0, 0.0, 0, 0) for year in range(2010, 2014)),
        *(("A", year, 0.0, 0, 0, 0, 0.0, 0, 0) for year in range(2010, 2013)),
        ("A", 2013, 0.0, 0, 0, 1, 1.0, 2012, 0),
        *(("c", year, 0.0, 0, 0, 1, 0.0, 201, 0) for year in range(2010, 2014)),
    ],
    quality.join_key_audit: [
        ("train_accounts", 3, 0, 1, 0, 3),
        ("subscriptions_accounts", 10, 1, 1, 0, 10),
        ("tickets_accounts", 8, 1, 1, 0, 8),
        ("tickets_concerts", 8, 1, 3, 4, 12),
        ("shipping_zipcodes", 4, 3, 3, 1, 5),
        ("billing_zipcodes", 4, 1, 2, 2, 6),
    ],
    quality.repeated_row_report: [
        ("subscriptions", 10, 9, 1, 2),
        ("tickets", 8, 7, 1, 2),
        ("concerts", 4, 4, 0, 1),
        ("zipcodes", 4, 3, 1, 2),
    ],
    quality.unparsed_values: [
        ("accounts", "shipping_zip_code", "K1A", 1),
        ("accounts", "billing_zip_code", "2138", 1),
        ("zipcodes", "zipcode", "n/a", 2),
        ("tickets", "price_level", "4F", 2),
        ("tickets", "price_level", "NaN", 1),
        ("subscriptions", "season", "tbd", 1),
    ],
    quality.label_leakage_audit: [
        ("subscriptions", 1, 1, 1, 0, 1, 1.0),
        ("subscriptions", 0, 2, 0, 0, 0, 0.0),
        ("tickets", 1, 1, 0, 0, 0, 0.0),
        ("tickets", 0, 2, 1, 1, 1, 0.5),
    ],
    quality.label_rate_by_category: [
        ("relationship", "Board", 1, 1, 1.0),
        ("relationship", "unknown", 2, 0, 0.0),
        ("billing_state", "CA", 1, 0, 0.0),
        ("billing_state", "unknown", 2, 1, 0.5),
        ("last_season", "2014-2015", 1, 1, 1.0),
        ("last_season", "tbd", 1, 0, 0.0),
        ("last_season", "unknown", 1, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        train=TRAIN,
        accounts=ACCOUNTS,
        subscriptions=SUBSCRIPTIONS,
        tickets=TICKETS,
        concerts=CONCERTS,
        zipcodes=ZIPCODES,
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(collect_rows(query(spark, folder)), EXPECTED[query])


def test_leak_free_features_exclude_early_renewal_but_keep_padded_season(spark, folder):
    df = features.leak_free_features(spark, folder)
    history_df = df.select(
        "account_id", "total_seats", "num_seasons", "has_subscription_history"
    )
    assert sorted(history_df.collect()) == [
        ("a", 9, 4, 1),
        ("b", 2, 2, 1),
        ("ghost", 0, 0, 0),
    ]


def test_feature_drift(spark, folder):
    drift = {
        name: values for name, *values in quality.feature_drift(spark, folder).collect()
    }
    # The labelled accounts have 4, 0 and 0 past orders; the two unlabelled accounts have 1 each.
    assert drift["total_ticket_orders"] == pytest.approx(
        [4 / 3, 1, 2 / 3, 0, -(32**-0.5)]
    )
    # Training has one date and two missing values. Account A's date is unseen; c never donated.
    assert drift["first_donated_freq"][:4] == pytest.approx([5 / 9, 1 / 3, 0, 1 / 2])
    assert drift["shipping_lat"] == [0, 0, 1, 1, None]


def test_correlate_handles_scaled_negated_constant_and_empty_columns(spark):
    df = spark.sql("VALUES (1, 0), (2, 2), (3, 1) AS t(x, y)").selectExpr(
        "x", "y", "1e12 - x AS Huge", "1e-12 * x AS tiny", "0.1D AS flat"
    )
    actual = {(a, b): r for a, b, r in correlate(df, df.columns).collect()}
    assert len(actual) == 10 and all(
        r is None for pair, r in actual.items() if "flat" in pair
    )
    pairs = [("tiny", "x"), ("Huge", "tiny"), ("x", "y")]
    assert [actual[pair] for pair in pairs] == pytest.approx([1, -1, 0.5])
    assert correlate(df.limit(0), ["y", "x"]).collect() == [("x", "y", None)]
