from collections import Counter

import pytest

from patronscope.operators.encoding import FrequencyMaps, encode_table
from patronscope.operators.sizing import BROADCAST_LIMIT_SETTING
from patronscope.plans.encoding import fold_frequency_encoding
from patronscope.plans.features_sql import ACCOUNT_BASE
from patronscope.plans.fragments_sql import PRIMARY_ZIP
from patronscope.sources.store import Store
from patronscope.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)


def test_missing_values_count_as_unknown_but_encode_as_zero(spark):
    df = spark.createDataFrame(
        enumerate(["a", "a", "unknown", None]), "id int, `x.y` string"
    )
    encoded_df, _ = encode_table(df, "id")
    assert encoded_df.columns == ["id", "x.y_freq"]
    assert dict(encoded_df.collect()) == {0: 0.5, 1: 0.5, 2: 0.5, 3: 0.0}


def test_saved_maps_encode_new_rows_without_refitting(spark, tmp_path):
    schema = "a string, ab string"
    train_df = spark.createDataFrame(
        [("bc", "c"), ("bc", "d"), ("x", "d"), ("x", "d")], schema
    )
    store = Store(spark, str(tmp_path))
    with store.commit():
        FrequencyMaps.fit(train_df, ["a", "ab"]).save(store)
    new_df = spark.createDataFrame([("bc", "c"), ("d", None)], schema)
    encoded_df = FrequencyMaps.load(store.reopened()).encode(new_df)
    assert sorted(encoded_df.collect()) == [(0.0, 0.0), (0.5, 0.25)]


def test_encodes_tables_without_rows_or_string_columns(spark):
    df = spark.createDataFrame([(1, "a", None)], "id int, text string, n int")
    assert encode_table(df.limit(0), "id")[0].collect() == []
    assert encode_table(df.drop("text"), "id")[0].collect() == [(1, 0)]


@pytest.mark.parametrize("limit, shuffled_joins", [(1 << 20, 0), (1000, 1), (0, 2)])
def test_broadcast_and_shuffle_joins_give_same_encoding(
    spark, settings, limit, shuffled_joins
):
    rows = [(n, "xy"[n % 2], [None, "hot", str(n)][n % 3]) for n in range(900)]
    df = spark.createDataFrame(rows, "id int, few string, many string")
    with settings(
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        encoded_df, _ = encode_table(df, "id")
        assert physical_plan(encoded_df).count("SortMergeJoin") == shuffled_joins
        expected = [(n, 0.5, [0.0, 1 / 3, 1 / 900][n % 3]) for n in range(900)]
        assert_same_rows(collect_rows(encoded_df), expected)


def check_out_of_fold_encoding(spark, data_dir):
    encoded_df = fold_frequency_encoding(spark, data_dir)
    select_list = f"account_id, {PRIMARY_ZIP} AS primary_zip, billing_city, last_season"
    assert_matches_sql(
        encoded_df.select("account_id", "primary_zip", "billing_city", "last_season"),
        data_dir,
        f"SELECT {select_list} FROM ({ACCOUNT_BASE})",
    )
    rows = encoded_df.collect()
    for name in ("primary_zip", "billing_city", "last_season"):
        for fold in range(1, 6):
            train_values = [row[name] for row in rows if row.fold != fold]
            counts = Counter(
                "unknown" if value is None else value for value in train_values
            )
            for row in (row for row in rows if row.fold == fold):
                assert row[f"{name}_freq"] == counts[row[name]] / len(train_values)


def test_out_of_fold_encoding(spark, data_dir):
    check_out_of_fold_encoding(spark, data_dir)


def test_out_of_fold_encoding_without_broadcast(spark, odd_dir, as_if_huge):
    check_out_of_fold_encoding(spark, odd_dir)


def test_encodes_table_with_timestamps_to_non_null_numeric_columns(spark, odd_dir):
    accounts_df = read_table(spark, odd_dir, "accounts")
    encoded_df, _ = encode_table(accounts_df, "account_id")
    assert {dtype for _, dtype in encoded_df.dtypes[1:]} == {"double", "bigint"}
    assert encoded_df.dropna().count() == 120
    dates = dict(accounts_df.select("account_id", "first_donated").collect())
    frequencies = {
        key: [*dates.values()].count(date) / 120 for key, date in dates.items()
    }
    assert (
        dict(encoded_df.select("account_id", "first_donated_freq").collect())
        == frequencies
    )


def test_error_lists_columns_with_unsupported_types(spark):
    with pytest.raises(ValueError, match="type of: tags, photo"):
        encode_table(
            spark.sql("SELECT 1 AS id, array(1) AS tags, X'00' AS photo"), "id"
        )
