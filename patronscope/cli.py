"""Load and explore patron records, build features from them, and evaluate and apply models."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import SparkSession

from patronscope.jobs import loading
from patronscope.jobs.evaluation import (
    LEARNERS,
    build_and_evaluate,
    evaluate_feature_file,
)
from patronscope.jobs.exploration import explore
from patronscope.jobs.feature_build import build_feature_file
from patronscope.jobs.feature_refresh import refresh_features, init_feature_table
from patronscope.jobs.feeds import (
    Feeds,
    feeds_from_deliveries,
    feeds_from_paths,
    load_feeds,
)
from patronscope.jobs.reporting import log
from patronscope.jobs.scoring import create_builder_for_model, train_model, write_scores
from patronscope.operators.encoding import get_categorical_columns
from patronscope.operators.folds import DEFAULT_FOLDS, DEFAULT_SEED
from patronscope.patrons.features import FeatureBuilder
from patronscope.patrons.seasons import TARGET_YEAR
from patronscope.plans.catalog import named_queries
from patronscope.session import get_spark_session
from patronscope.sources.schemas import ACCOUNT_ID, DELIVERY_TABLES, FEED_SCHEMAS
from patronscope.sources.store import Store
from patronscope.sources.tables import (
    PatronTables,
    read_deliveries,
    read_table,
    stream_table,
)
from patronscope.streaming import accounts, deliveries, frequencies, summaries

Options = argparse.Namespace

# Maps each streaming target to its source table.
_STREAM_INPUTS = {
    "subscription-summary": "subscriptions",
    "frequency-maps": "subscriptions",
    "ticket-summary": "tickets",
    "concert-summary": "tickets",
    "places": "accounts",
    "scores": "accounts",
    "accounts": "export_files",
    "feed-quality": "export_files",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("patronscope", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=run.__doc__)
        subparser.set_defaults(run=run)
        return subparser

    feeds = argparse.ArgumentParser(add_help=False)
    for feed in FEED_SCHEMAS:
        feeds.add_argument(
            f"--{feed}", metavar="CSV", help=f"file or folder with the {feed} feed"
        )
    feeds.add_argument(
        "--single-line",
        nargs="+",
        choices=FEED_SCHEMAS,
        default=(),
        help="feeds that never quote a line break, to save the pass that checks this",
    )
    feeds.add_argument(
        "--deliveries", metavar="FOLDER", help="tables of delivered files instead"
    )
    inputs = argparse.ArgumentParser(add_help=False, parents=[feeds])
    inputs.add_argument(
        "--tables", metavar="FOLDER", help="the six Parquet tables instead"
    )
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument(
        "--tables", required=True, metavar="FOLDER", help="the Parquet tables"
    )
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store", required=True, metavar="FOLDER", help="where results are kept"
    )
    season = argparse.ArgumentParser(add_help=False)
    season.add_argument("--target-year", type=int, default=TARGET_YEAR)
    stored_season = argparse.ArgumentParser(add_help=False)
    stored_season.add_argument(
        "--target-year",
        type=int,
        help=f"by default the stored one, or else {TARGET_YEAR}",
    )

    add_command("explore", _explore, inputs).add_argument(
        "--reports", required=True, metavar="FOLDER"
    )

    build = add_command("build-features", _build_features, feeds, season)
    build.add_argument("--output", required=True, metavar="FOLDER")

    evaluate = add_command("evaluate", _evaluate)
    evaluate.add_argument("--features", required=True, metavar="CSV")
    evaluate.add_argument(
        "--learners", nargs="+", choices=LEARNERS, default=list(LEARNERS)
    )
    evaluate.add_argument("--folds", type=int, default=DEFAULT_FOLDS)
    evaluate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    evaluate.add_argument(
        "--group-by-id",
        action="store_true",
        help="keep the rows of an account in one fold",
    )

    build_eval = add_command("build-and-evaluate", _build_and_evaluate, feeds, season)
    build_eval.add_argument("--output", required=True, metavar="FOLDER")
    build_eval.add_argument(
        "--learners", nargs="+", choices=LEARNERS, default=list(LEARNERS)
    )

    train = add_command("train", _train, inputs, season)
    train.add_argument("--learner", choices=LEARNERS, default="logistic")
    train.add_argument("--model", required=True, metavar="FOLDER")

    score = add_command("score", _score, inputs, stored_season)
    score.add_argument("--model", required=True, metavar="FOLDER")
    score.add_argument("--output", required=True, metavar="FOLDER")

    add_command("validate", _validate, tables, store).add_argument(
        "table", choices=DELIVERY_TABLES
    )

    load = add_command("load", _load, tables, store, stored_season)
    load.add_argument(
        "target", choices=("tickets", "accounts", "ticket-summary", "features")
    )

    stream = add_command("stream", _stream, tables, store, stored_season)
    stream.add_argument("target", choices=_STREAM_INPUTS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    stream.add_argument("--model", metavar="FOLDER", help="the saved model, for scores")

    add_command("list", _list)

    query = add_command("query", _query, tables)
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result as Parquet"
    )
    return parser


def _resolve_feeds(spark: SparkSession, options: Options) -> Feeds:
    if options.deliveries:
        return feeds_from_deliveries(read_deliveries(spark, options.deliveries))
    paths = {feed: getattr(options, feed) for feed in FEED_SCHEMAS}
    missing_flags = [f"--{feed}" for feed, path in paths.items() if not path]
    if missing_flags:
        raise SystemExit(f"patronscope: missing {', '.join(missing_flags)}")
    return feeds_from_paths(spark, paths, options.single_line)


def _load_inputs(spark: SparkSession, options: Options) -> PatronTables:
    if options.tables:
        return PatronTables.read(spark, options.tables)
    tables, rejected = load_feeds(_resolve_feeds(spark, options))
    log.info("rejected records: %d", rejected.count())
    return tables


def _explore(options: Options) -> None:
    """Report input shapes and null counts, and preview the account histories."""
    spark = get_spark_session(options.local)
    explore(_load_inputs(spark, options), Store(spark, options.reports))


def _build_features(options: Options) -> None:
    """Build the model-ready CSV feature table from the six CSV feeds."""
    spark = get_spark_session(options.local)
    build_feature_file(
        _resolve_feeds(spark, options), options.output, options.target_year
    )


def _evaluate(options: Options) -> None:
    """Cross-validate classifiers on a saved feature file."""
    spark = get_spark_session(options.local)
    learners = {name: LEARNERS[name] for name in options.learners}
    evaluate_feature_file(
        spark,
        options.features,
        learners,
        options.folds,
        options.seed,
        options.group_by_id,
    )


def _build_and_evaluate(options: Options) -> None:
    """Build the feature file from the six CSV feeds and cross-validate classifiers on it."""
    spark = get_spark_session(options.local)
    learners = {name: LEARNERS[name] for name in options.learners}
    build_and_evaluate(
        _resolve_feeds(spark, options), options.output, options.target_year, learners
    )


def _train(options: Options) -> None:
    """Fit a classifier on all labelled accounts and save it."""
    spark = get_spark_session(options.local)
    builder = FeatureBuilder(_load_inputs(spark, options), options.target_year)
    train_model(builder, LEARNERS[options.learner], Store(spark, options.model))


def _score(options: Options) -> None:
    """Score the unlabelled accounts with a saved model and write the scores as CSV."""
    spark = get_spark_session(options.local)
    model_store = Store(spark, options.model)
    builder = create_builder_for_model(
        _load_inputs(spark, options), model_store, options.target_year
    )
    write_scores(builder, model_store, options.output)


def _validate(options: Options) -> None:
    """Count the defects in each delivered file and quarantine its rejected records."""
    spark = get_spark_session(options.local)
    files = read_table(spark, options.tables, options.table)
    loading.validate_files(files, Store(spark, options.store))


def _load(options: Options) -> None:
    """Incrementally load newly delivered files into a stored table. Idempotent."""
    spark = get_spark_session(options.local)
    read_input = partial(read_table, spark, options.tables)
    store = Store(spark, options.store)
    match options.target:
        case "tickets":
            loading.load_ticket_files(read_input("export_files"), store)
        case "accounts":
            loading.init_account_table(read_input("accounts"), store)
            loading.merge_account_files(read_input("export_files"), store)
        case "ticket-summary":
            loading.init_ticket_summary(
                read_input("tickets"), store, options.target_year
            )
            loading.merge_ticket_files(
                read_input("export_files"), store, options.target_year
            )
        case "features":
            init_feature_table(
                PatronTables.read(spark, options.tables), store, options.target_year
            )
            refresh_features(read_input("export_files"), store, options.target_year)


def _stream(options: Options) -> None:
    """Stream new input files into a stored table. Resumes where it left off on restart."""
    if options.target == "scores" and not options.model:
        raise SystemExit("patronscope: missing --model")
    spark = get_spark_session(options.local)
    stream = stream_table(spark, options.tables, _STREAM_INPUTS[options.target])
    read_input = partial(read_table, spark, options.tables)
    store = Store(spark, options.store)
    interval = options.every
    year = options.target_year
    match options.target:
        case "subscription-summary":
            query = summaries.keep_subscription_summary(stream, store, interval)
        case "frequency-maps":
            columns = get_categorical_columns(stream, ACCOUNT_ID)
            query = frequencies.start_frequency_maps_stream(
                stream, columns, store, interval
            )
        case "ticket-summary":
            query = summaries.keep_ticket_summary(stream, store, interval, year)
        case "concert-summary":
            query = summaries.start_concert_summary_stream(
                stream, read_input("concerts"), store, interval, year
            )
        case "places":
            query = accounts.start_locations_stream(
                stream, read_input("zipcodes"), store.folder, interval
            )
        case "scores":
            model_store = Store(spark, options.model)
            builder = create_builder_for_model(
                PatronTables.read(spark, options.tables), model_store, year
            )
            query = accounts.start_scoring_stream(
                stream, builder, model_store, store, interval
            )
        case "accounts":
            query = deliveries.keep_accounts(stream, store, interval)
        case _:
            query = deliveries.keep_feed_quality(stream, store, interval)
    query.awaitTermination()


def _list(options: Options) -> None:
    """List the named queries and what each returns."""
    lines = []
    for module, queries in groupby(named_queries().values(), inspect.getmodule):
        lines.append(module.__doc__)
        lines += (
            f"  {query.__name__:31}{query.__doc__.splitlines()[0]}" for query in queries
        )
    print("\n".join(lines))


def _query(options: Options) -> None:
    """Run a named query, and write its result or show the first rows."""
    result = named_queries()[options.name](
        get_spark_session(options.local), options.tables
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
