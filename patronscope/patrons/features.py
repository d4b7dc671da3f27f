"""Build one numeric, null-free feature row per account from the six input tables.

A build runs two independent branches concurrently: one aggregates orders per account, and the
other cleans the accounts and computes category frequencies. Only those two narrow results are
materialized. They are joined first; postal enrichment and encoding widen the rows lazily on read.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from patronscope.functions.flags import presence_flag
from patronscope.operators.columns import find_columns, select_columns
from patronscope.operators.encoding import (
    FrequencyMaps,
    encode_table,
    fit_frequency_maps,
)
from patronscope.operators.joins import summary_join
from patronscope.operators.missing import fill_zero
from patronscope.operators.profile import GapTrail
from patronscope.patrons.accounts import clean_base, get_labelled_accounts
from patronscope.patrons.concerts import CONCERT_MEASURES, summarize_purchases
from patronscope.patrons.postal import add_places, build_place_lookup
from patronscope.patrons.seasons import TARGET_YEAR, filter_before_season
from patronscope.patrons.subscriptions import summarize_subscriptions
from patronscope.patrons.tickets import TICKET_MEASURES
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.tables import PatronTables
from patronscope.workspace import materialize, run_concurrently

_PURCHASE_FEATURES = (
    *TICKET_MEASURES.outputs,
    "has_ticket_history",
    *CONCERT_MEASURES.outputs,
)


def add_purchases(
    accounts: DataFrame, summary: DataFrame, hot_ids: DataFrame | None = None
) -> DataFrame:
    """Join a ticket, concert or combined summary, filling 0 for accounts with no orders."""
    return fill_missing_purchases(summary_join(accounts, summary, ACCOUNT_ID, hot_ids))


def fill_missing_purchases(df: DataFrame) -> DataFrame:
    """Flag ticket history, zero-fill the ticket and concert features, and move them to the end."""
    if "total_ticket_orders" in df.columns:
        df = df.withColumn("has_ticket_history", presence_flag("total_ticket_orders"))
    return fill_zero(_move_purchase_columns_last(df), _PURCHASE_FEATURES)


def _move_purchase_columns_last(df: DataFrame) -> DataFrame:
    purchase_columns = [name for name in _PURCHASE_FEATURES if name in df.columns]
    return select_columns(
        df, find_columns(df, exclude=purchase_columns) + purchase_columns
    )


def drop_early_renewals(
    tables: PatronTables, target_year: int = TARGET_YEAR
) -> PatronTables:
    """Return the input tables without subscriptions for the target season or later."""
    return replace(
        tables, subscriptions=filter_before_season(tables.subscriptions, target_year)
    )


@dataclass(frozen=True)
class FeatureBuild:
    """Intermediate results and lookups used to assemble the feature table."""

    cleaned: GapTrail
    purchases: DataFrame
    places: DataFrame
    maps: FrequencyMaps
    hot_ids: DataFrame | None

    @cached_property
    def features(self) -> DataFrame:
        """The model-ready table: account ID, label (if present) and features."""
        return self._encode(self._complete(self.cleaned.table()))

    def with_gap_trail(self) -> GapTrail:
        """Return the feature table with missing values tracked after each of the six stages."""
        return (
            self.cleaned.then(self._complete)
            .mark("zip_enrichment", exclude=_PURCHASE_FEATURES)
            .mark("with_tickets", exclude=CONCERT_MEASURES.outputs)
            .mark("with_concerts")
            .then(self._encode)
            .mark("model_ready_features")
        )

    def _complete(self, cleaned: DataFrame) -> DataFrame:
        with_purchases = summary_join(cleaned, self.purchases, ACCOUNT_ID, self.hot_ids)
        return fill_missing_purchases(add_places(with_purchases, self.places))

    def _encode(self, enriched: DataFrame) -> DataFrame:
        return encode_table(enriched, ACCOUNT_ID, self.maps)[0]


def build_features(
    base: DataFrame,
    places: Callable[[], DataFrame],
    purchases: Callable[[], DataFrame],
    maps: FrequencyMaps | None = None,
    hot_ids: DataFrame | None = None,
) -> FeatureBuild:
    """Build features for accounts already joined to their attributes and subscription summary.

    The ``places`` and ``purchases`` callables run concurrently. Categorical columns are encoded
    with ``maps`` if given; otherwise the accounts are cleaned while those callables run, and the
    maps are fitted on them.
    """
    spark = base.sparkSession
    cleaned = (
        GapTrail(base).mark("account_base").then(clean_base).mark("clean_accounts")
    )
    if maps:
        return FeatureBuild(
            cleaned, *run_concurrently(spark, purchases, places), maps, hot_ids
        )

    def materialize_and_fit() -> tuple[GapTrail, DataFrame, FrequencyMaps]:
        materialized, lookup = run_concurrently(
            spark, lambda: cleaned.then(materialize, "accounts"), places
        )
        return (
            materialized,
            lookup,
            fit_frequency_maps(add_places(materialized.table(), lookup), ACCOUNT_ID),
        )

    (materialized, lookup, fitted_maps), summary = run_concurrently(
        spark, materialize_and_fit, purchases
    )
    return FeatureBuild(materialized, summary, lookup, fitted_maps, hot_ids)


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds features from ``tables``, reusing one purchase summary across builds.

    Orders from the target season onward are excluded, but subscriptions are not, so early renewals
    leak the label. Use :func:`drop_early_renewals` to prevent this.
    """

    tables: PatronTables
    target_year: int = TARGET_YEAR

    @cached_property
    def purchases(self) -> DataFrame:
        """The materialized ticket and concert measures for each account with past orders."""
        summary = summarize_purchases(
            self.tables.tickets, self.tables.concerts, self.target_year
        )
        return materialize(summary, "purchases")

    @cached_property
    def places(self) -> DataFrame:
        """The materialized postal code lookup table."""
        return materialize(build_place_lookup(self.tables.zipcodes), "places")

    @cached_property
    def subscriptions(self) -> DataFrame:
        """The per-account subscription summary."""
        return summarize_subscriptions(self.tables.subscriptions)

    def fit_maps(self) -> FrequencyMaps:
        """Fit frequency maps on the labelled accounts. No categorical column depends on orders."""
        enriched = add_places(
            clean_base(self._base(get_labelled_accounts(self.tables))), self.places
        )
        return fit_frequency_maps(enriched, ACCOUNT_ID)

    def build(
        self, accounts: DataFrame | None = None, maps: FrequencyMaps | None = None
    ) -> FeatureBuild:
        """Run :func:`build_features` on ``accounts``, defaulting to the labelled accounts."""
        base = self._base(
            get_labelled_accounts(self.tables) if accounts is None else accounts
        )
        return build_features(
            base, lambda: self.places, lambda: self.purchases, maps, self.tables.hot_ids
        )

    def _base(self, accounts: DataFrame) -> DataFrame:
        return summary_join(
            accounts, self.subscriptions, ACCOUNT_ID, self.tables.hot_ids
        )
