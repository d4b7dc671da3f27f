"""Test the load, stream and query commands. The worked example covers the three main jobs."""

import pytest

from patronscope.cli import main
from patronscope.plans import features_sql
from patronscope.plans.catalog import named_queries
from patronscope.sources.store import Store
from tests.comparing import assert_matches_sql
from tests.plain_csv import read_files


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *description in lines if description] == list(
        named_queries()
    )
    assert (
        "model_ready_features" in named_queries()
        and "read_table" not in named_queries()
    )


def test_query_prints_or_writes_results_without_overwriting(
    spark, odd_dir, tmp_path, capsys
):
    command = ["query", "zip_dimension", "--tables", odd_dir]
    output = str(tmp_path / "places")
    main(command)
    assert "94110" in capsys.readouterr().out
    main([*command, "--output", output])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main([*command, "--output", output])
    assert_matches_sql(spark.read.parquet(output), odd_dir, features_sql.ZIP_DIMENSION)


def test_load_tickets_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        main(["load", "tickets", "--tables", odd_dir, "--store", str(tmp_path)])
    expected = sum(
        len(file.rows) for file in read_files(odd_dir, "export_files", feed="tickets")
    )
    assert Store(spark, str(tmp_path)).read("tickets").count() == expected


@pytest.mark.parametrize(
    "command, table",
    [
        ("validate lookup_files", "file_report"),
        ("load accounts", "accounts"),
        ("load ticket-summary", "summary"),
        ("load features", "features"),
        ("stream subscription-summary", "summary"),
        ("stream frequency-maps", "value_counts"),
        ("stream ticket-summary", "summary"),
        ("stream concert-summary", "summary"),
        ("stream accounts", "accounts"),
        ("stream feed-quality", "feed_quality"),
    ],
)
def test_command_writes_table_to_store(spark, odd_dir, tmp_path, command, table):
    main([*command.split(), "--tables", odd_dir, "--store", str(tmp_path)])
    assert not Store(spark, str(tmp_path)).read(table).isEmpty()


def test_stream_places_writes_plain_parquet(spark, odd_dir, tmp_path):
    main(["stream", "places", "--tables", odd_dir, "--store", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), odd_dir, features_sql.ACCOUNT_PLACES
    )


def test_stream_scores_requires_saved_model(spark, odd_dir, tmp_path):
    model_args = ["--model", str(tmp_path / "model")]
    store_path = str(tmp_path / "scores")
    command = ["stream", "scores", "--tables", odd_dir, "--store", store_path]
    with pytest.raises(SystemExit, match="--model"):
        main(command)
    main(["train", "--tables", odd_dir, *model_args])
    main([*command, *model_args])
    assert Store(spark, store_path).read("scores").count() == 50


@pytest.mark.parametrize("command", ["load", "stream"])
def test_summary_enforces_stored_target_year_and_job_type(
    spark, odd_dir, tmp_path, command
):
    args = ["ticket-summary", "--tables", odd_dir, "--store", str(tmp_path)]
    main([command, *args, "--target-year", "2012"])
    main([command, *args])
    summary_df = Store(spark, str(tmp_path)).read("summary")
    assert summary_df.selectExpr("max(last_ticket_season)").collect() == [(2011,)]
    with pytest.raises(ValueError, match="target year 2012, not 2014"):
        main([command, *args, "--target-year", "2014"])
    with pytest.raises(ValueError, match="holds a summary that"):
        main(["stream" if command == "load" else "load", *args])
