"""Concert, performer and programme features for tickets and subscriptions.

Tickets join to concerts on season, set and venue. This key is nullable, so joins are null-safe,
and it is not unique among concerts. Summaries pre-aggregate the concerts by key before joining,
so heavily duplicated keys do not fan out the orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, lit, split, trim

from patronscope.functions.flags import presence_flag
from patronscope.operators.aggregate import row_count, top_n_per_group
from patronscope.operators.columns import with_expressions
from patronscope.operators.joins import left_join, lookup_join
from patronscope.operators.measures import Measures
from patronscope.operators.missing import fill_zero
from patronscope.patrons.seasons import TARGET_YEAR, filter_before_season
from patronscope.patrons.tickets import TICKET_MEASURES, build_ticket_facts
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.workspace import run_concurrently

CONCERT_KEY = ("season", "set_no", "location")
_VENUE_SEASON_KEY = ("season", "location")

# "pairs" counts ticket-concert matches. An unmatched ticket counts as one pair.
CONCERT_MEASURES = Measures(
    sums=["pairs", "named_pairs"],
    distinct=["concert_name", "who", "what"],
    outputs={
        "known_concert_orders": "coalesce(named_pairs, 0)",
        "unique_concert_names": "concert_name",
        "unique_performers": "who",
        "unique_programs": "what",
        "share_known_concerts": "coalesce(named_pairs / pairs, 0)",
        "has_concert_metadata": "IF(named_pairs > 0, 1, 0)",
    },
)

PURCHASE_MEASURES = TICKET_MEASURES + CONCERT_MEASURES

_OFFERED_CONCERT_MEASURES = Measures(
    sums=["venue_seasons", "matched", "sets"],
    distinct=["concert_name", "what"],
    outputs={
        "n_venue_seasons": "venue_seasons",
        "n_matched": "coalesce(matched, 0)",
        "n_sets_offered": "coalesce(sets, 0)",
        "unique_concert_names": "concert_name",
        "unique_programs": "what",
    },
)


def build_concert_facts(concerts: DataFrame) -> DataFrame:
    """Select the input columns for ``CONCERT_MEASURES``, replacing long strings with hashes."""
    return concerts.selectExpr(
        *CONCERT_KEY,
        "1 AS pairs",
        "IF(concert_name IS NULL, 0, 1) AS named_pairs",
        *(f"unhex(sha2({name}, 256)) AS {name}" for name in CONCERT_MEASURES.distinct),
    )


def build_concert_catalog(concerts: DataFrame, measures: Measures) -> DataFrame:
    """Pre-aggregate concerts by season, set and venue using fitted ``CONCERT_MEASURES``."""
    return measures.condense(measures.pack(build_concert_facts(concerts)), CONCERT_KEY)


def join_catalog(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join orders to the packed measures of their concerts."""
    joined = lookup_join(orders, catalog, CONCERT_KEY, null_safe=True)
    return with_expressions(joined, {"pairs": "IF(is_total IS NULL, 1, pairs)"})


def build_order_concert_facts(
    tickets: DataFrame, concerts: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Build the ``CONCERT_MEASURES`` inputs for each past order and distinct matching concert."""
    sums = (F.sum(name).alias(name) for name in CONCERT_MEASURES.sums)
    facts = (
        build_concert_facts(concerts)
        .groupBy(*CONCERT_KEY, *CONCERT_MEASURES.distinct)
        .agg(*sums)
    )
    orders = filter_before_season(tickets, target_year).select(ACCOUNT_ID, *CONCERT_KEY)
    joined = lookup_join(orders, facts, CONCERT_KEY, null_safe=True)
    return with_expressions(joined, {"pairs": "coalesce(pairs, 1)"})


def summarize_concerts(
    tickets: DataFrame, concerts: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Compute the six concert attendance measures for each account with past orders."""
    measures = CONCERT_MEASURES.learn(build_concert_facts(concerts))
    orders = filter_before_season(tickets, target_year)
    return measures.totals(
        join_catalog(orders, build_concert_catalog(concerts, measures)), ACCOUNT_ID
    )


def summarize_purchases(
    tickets: DataFrame, concerts: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Compute the ticket and concert measures together so that orders are shuffled only once."""
    packed, measures = pack_purchases(tickets, concerts, PURCHASE_MEASURES, target_year)
    return measures.totals(packed, ACCOUNT_ID)


def pack_purchases(
    tickets: DataFrame,
    concerts: DataFrame,
    prior: Measures,
    target_year: int = TARGET_YEAR,
) -> tuple[DataFrame, Measures]:
    """Join past orders to their concerts and return the packed rows and the fitted measures.

    ``prior`` is ``PURCHASE_MEASURES`` with any vocabulary fitted on earlier orders.
    """
    orders = build_ticket_facts(tickets, target_year)
    ticket_measures, concert_measures = run_concurrently(
        tickets.sparkSession,
        lambda: TICKET_MEASURES.knowing(prior).learn(tickets),
        lambda: CONCERT_MEASURES.knowing(prior).learn(build_concert_facts(concerts)),
    )
    packed = ticket_measures.pack(
        join_catalog(orders, build_concert_catalog(concerts, concert_measures))
    )
    # The join adds a row per unpacked concert value. Null its ticket sums to avoid double counting.
    masked_sums = {
        name: f"IF(is_total IS FALSE, NULL, {name})" for name in ticket_measures.sums
    }
    return with_expressions(packed, masked_sums), ticket_measures + concert_measures


def join_orders_to_concerts(
    tickets: DataFrame, concerts: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Left join past orders to concerts, returning one row per match or unmatched order."""
    orders = filter_before_season(tickets, target_year).select(
        ACCOUNT_ID, *CONCERT_KEY, "no_seats"
    )
    concert_metadata = concerts.select(*CONCERT_KEY, "concert_name", "who")
    joined = lookup_join(orders, concert_metadata, CONCERT_KEY, null_safe=True)
    return joined.withColumn("has_concert_metadata", presence_flag("concert_name"))


def get_top_performers(
    tickets: DataFrame, concerts: DataFrame, n: int = 3, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Return each account's top ``n`` performers by past order count, breaking ties by name."""
    lineups = (
        concerts.select(*CONCERT_KEY, explode(split("who", ",")).alias("performer"))
        .withColumn("performer", trim("performer"))
        .filter("performer != ''")
        .distinct()
    )
    orders = filter_before_season(tickets, target_year).dropna(subset=ACCOUNT_ID)
    counts = (
        lookup_join(
            orders.select(ACCOUNT_ID, *CONCERT_KEY),
            lineups,
            CONCERT_KEY,
            null_safe=True,
        )
        .filter("performer IS NOT NULL")
        .groupBy(ACCOUNT_ID, "performer")
        .agg(row_count().alias("n_orders"))
    )
    ranked = top_n_per_group(
        counts, [ACCOUNT_ID], [desc("n_orders"), "performer"], n, "position"
    )
    return ranked.select(ACCOUNT_ID, "position", "performer", "n_orders")


def summarize_offered_concerts(
    subscriptions: DataFrame, concerts: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Summarize the concerts offered at the venues and seasons each account subscribed to."""
    facts = build_concert_facts(concerts)
    measures = _OFFERED_CONCERT_MEASURES.learn(facts)
    sets = concerts.select(*CONCERT_KEY).distinct().withColumn("sets", lit(1))
    programmes = measures.pack(facts).unionByName(sets, allowMissingColumns=True)
    placeholders = dict.fromkeys(("venue_seasons", "matched"), "0")
    catalog = measures.condense(
        with_expressions(programmes, placeholders), _VENUE_SEASON_KEY
    )

    subscribed = (
        filter_before_season(subscriptions, target_year)
        .select(ACCOUNT_ID, *_VENUE_SEASON_KEY)
        .distinct()
    )
    joined = with_expressions(
        lookup_join(subscribed, catalog, _VENUE_SEASON_KEY, null_safe=True),
        {
            "venue_seasons": "IF(is_total IS FALSE, 0, 1)",
            "matched": "IF(is_total, 1, 0)",
        },
    )
    return measures.totals(joined, ACCOUNT_ID)


def summarize_attendance(
    concerts: DataFrame, tickets: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Count orders, seats, buyers and buyers subscribed that season, per season, set and venue."""
    purchases = tickets.groupBy(ACCOUNT_ID, *CONCERT_KEY).agg(
        row_count().alias("orders"), F.sum("no_seats").alias("seats")
    )
    subscribed = subscriptions.selectExpr(
        ACCOUNT_ID, "season", "true AS subscribed"
    ).distinct()
    attendance = (
        purchases.join(subscribed, [ACCOUNT_ID, "season"], "left")
        .groupBy(*CONCERT_KEY)
        .agg(
            F.sum("orders").alias("n_orders"),
            F.sum("seats").alias("total_seats"),
            count(ACCOUNT_ID).alias("n_buyers"),
            count("subscribed").alias("n_subscriber_buyers"),
        )
    )
    concert_keys = concerts.select(*CONCERT_KEY).distinct()
    joined = left_join(concert_keys, attendance, CONCERT_KEY, null_safe=True)
    return fill_zero(joined, set(attendance.columns) - set(CONCERT_KEY))
