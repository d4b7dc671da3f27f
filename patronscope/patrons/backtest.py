"""Point-in-time account features for walk-forward backtesting on past seasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from patronscope.operators.aggregate import summarize
from patronscope.patrons.seasons import TARGET_YEAR, YEAR, with_season_year
from patronscope.sources.schemas import ACCOUNT_ID

PAST_YEARS = tuple(range(TARGET_YEAR - 4, TARGET_YEAR))

# In these SQL templates, {year} is the target year and {earlier} filters to the rows before it.
_BEFORE_YEAR_SQL = f"({YEAR} < {{year}}) IS NOT FALSE"
_SUBSCRIPTION_AGGREGATES = {
    "total_seats": "sum(seats) FILTER (WHERE {earlier})",
    "num_seasons": "count(season) FILTER (WHERE {earlier})",
    "subscribed_last_year": f"max(IF({YEAR} = {{year}} - 1, 1, 0))",
    "subscribed": f"max(IF({YEAR} = {{year}}, 1, 0))",
}
_TICKET_AGGREGATES = {
    "total_ticket_orders": "count_if({earlier})",
    "total_seats_ticket": "sum(no_seats) FILTER (WHERE {earlier})",
    "last_ticket_season": f"max({YEAR}) FILTER (WHERE {{earlier}})",
}

OUTCOME = "subscribed"
HISTORY_FEATURES = tuple(
    name for name in (*_SUBSCRIPTION_AGGREGATES, *_TICKET_AGGREGATES) if name != OUTCOME
)


def build_point_in_time_features(
    accounts: DataFrame,
    subscriptions: DataFrame,
    tickets: DataFrame,
    years: Sequence[int] = PAST_YEARS,
) -> DataFrame:
    """Return prior history and the subscription outcome per account and ``target_year``.

    Rows with an unknown season count as prior history. All years are aggregated as columns in
    one pass over each input and are only unpivoted into rows at the end.
    """
    seasons = subscriptions.groupBy(ACCOUNT_ID, "season").agg(
        F.sum("no_seats").alias("seats")
    )
    histories = accounts.select(ACCOUNT_ID)
    for df, aggregates in (
        (seasons, _SUBSCRIPTION_AGGREGATES),
        (tickets, _TICKET_AGGREGATES),
    ):
        measures = {
            f"{name}_{year}": expr(
                sql.format(year=year, earlier=_BEFORE_YEAR_SQL.format(year=year))
            )
            for year in years
            for name, sql in aggregates.items()
        }
        summary = summarize(with_season_year(df), ACCOUNT_ID, **measures)
        histories = histories.join(summary, ACCOUNT_ID, "left")

    def snapshot_sql(year: int) -> str:
        fields = (
            f"coalesce({name}_{year}, 0) AS {name}"
            for name in (*HISTORY_FEATURES, OUTCOME)
        )
        return f"struct({year} AS target_year, {', '.join(fields)})"

    return histories.selectExpr(
        ACCOUNT_ID, f"inline(array({', '.join(map(snapshot_sql, years))}))"
    )
