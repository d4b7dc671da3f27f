"""Streaming account enrichment and scoring, using the same transformations as the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from patronscope.jobs.scoring import SCORE_COLUMNS
from patronscope.models.saving import load_model
from patronscope.operators.encoding import FrequencyMaps, encode_table
from patronscope.operators.joins import left_join
from patronscope.operators.sizing import get_shuffle_partitions
from patronscope.patrons.accounts import FREE_TEXT_COLUMNS, clean_base
from patronscope.patrons.features import FeatureBuilder, fill_missing_purchases
from patronscope.patrons.postal import add_places, clean_zip_codes, build_place_lookup
from patronscope.patrons.seasons import resolve_target_year
from patronscope.sources.buckets import BucketSpec
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.store import Store
from patronscope.streaming.runner import write_stream_to_store, create_stream_writer
from patronscope.workspace import materialize, create_scratch_dir

SCORES_TABLE = "scores"
_HISTORIES = "histories"

_LOCATION_COLUMNS = (
    ACCOUNT_ID,
    "primary_zip",
    "shipping_matches_billing",
    "shipping_state",
    "billing_state",
    "shipping_totalwages",
    "billing_totalwages",
    "has_shipping_zip_info",
    "has_billing_zip_info",
)


def start_locations_stream(
    accounts: DataFrame, zipcodes: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each account's cleaned ZIP code and shipping and billing locations to ``output_dir``.

    Spark's Parquet file sink logs the files of each micro-batch, so readers see every row
    exactly once.
    """
    place_lookup = materialize(build_place_lookup(zipcodes), "places")
    enriched = add_places(
        clean_zip_codes(accounts).drop(*FREE_TEXT_COLUMNS), place_lookup
    )
    writer = create_stream_writer(
        enriched.select(*_LOCATION_COLUMNS), f"{output_dir}/_checkpoint", every
    )
    return writer.format("parquet").start(output_dir)


def start_scoring_stream(
    accounts: DataFrame,
    builder: FeatureBuilder,
    model_store: Store,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming accounts that are not in ``train`` and append them to the ``scores`` table.

    The model and frequency maps are loaded from ``model_store``, whose target year must match
    the builder's. Before the stream starts, account histories are materialized in one table,
    bucketed by account id. Each micro-batch is shuffled to match those buckets, which avoids
    shuffling the history table.
    """
    model = load_model(model_store)
    frequency_maps = FrequencyMaps.load(model_store)
    place_lookup = builder.places
    resolve_target_year(model_store, builder.target_year)
    labelled = builder.tables.train.select(
        ACCOUNT_ID, lit(True).alias("is_labelled")
    ).distinct()
    histories = labelled.join(builder.subscriptions, ACCOUNT_ID, "full")
    histories = histories.join(builder.purchases, ACCOUNT_ID, "full")
    bucket_spec = BucketSpec([ACCOUNT_ID], get_shuffle_partitions(store.spark))
    scratch_dir = create_scratch_dir(store.spark, _HISTORIES)
    bucket_spec.write(histories, f"{scratch_dir}/{_HISTORIES}")
    histories = bucket_spec.read(
        store.spark, scratch_dir, [_HISTORIES], histories.schema
    )

    def score_batch(batch_df: DataFrame) -> None:
        joined = left_join(
            batch_df, bucket_spec.matching(histories, batch_df), [ACCOUNT_ID]
        )
        unlabelled = joined.filter("is_labelled IS NULL").drop("is_labelled")
        cleaned = fill_missing_purchases(clean_base(unlabelled))
        features, _ = encode_table(
            add_places(cleaned, place_lookup), ACCOUNT_ID, frequency_maps
        )
        store.append(SCORES_TABLE, model.predict(features).select(*SCORE_COLUMNS))

    return write_stream_to_store(store, accounts, score_batch, every)
