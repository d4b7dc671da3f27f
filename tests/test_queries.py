"""Compare queries with their reference SQL and check their physical plans."""

import pytest

from patronscope.plans import (
    encoding,
    encoding_sql,
    features,
    features_sql,
    histories,
    histories_sql,
    loading,
    loading_sql,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    steps,
    steps_sql,
)
from tests.comparing import physical_plan

_MODULES = {
    encoding: encoding_sql,
    features: features_sql,
    histories: histories_sql,
    loading: loading_sql,
    modelling: modelling_sql,
    quality: quality_sql,
    steps: steps_sql,
}
# Queries whose execution plan depends on input size.
SIZE_DEPENDENT = [
    features.model_ready_features,
    features.concert_features,
    encoding.frequency_encode_tickets,
    histories.subscription_profile,
    histories.subscriber_concerts,
    histories.ticket_concert_join,
    histories.performer_affinity,
    histories.neighbourhood_features,
]


def get_query_name(query) -> str:
    return query.__name__


def test_ticket_features_shuffle_once_and_prune_unused_columns(
    spark, small_dir, settings
):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(features.ticket_features(spark, small_dir))
    assert plan.count("partial_sum") and plan.count("Exchange hashpartitioning") == 1
    assert "marketing_source" not in plan
