"""Load the six CSV feeds as job inputs, from file paths or delivered file contents."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators.aggregate import union_tables
from patronscope.sources.csv_files import scan_csv
from patronscope.sources.deliveries import read_feeds
from patronscope.sources.records import select_accepted, select_rejected
from patronscope.sources.schemas import (
    DEFAULT_ENCODING,
    ENCODINGS,
    FEED_SCHEMAS,
    HEADER_RENAMES,
)
from patronscope.sources.tables import PatronTables
from patronscope.workspace import materialize, run_concurrently

# A loader that parses the feeds into scratch tables. See patronscope.sources.records for the schema.
Feeds = Callable[[], Mapping[str, DataFrame]]


def feeds_from_paths(
    spark: SparkSession, paths: Mapping[str, str], single_line: Collection[str] = ()
) -> Feeds:
    """Return a loader that reads each feed from a CSV file or folder, inferring extra columns.

    List feeds with no quoted line breaks in ``single_line`` to skip multiline detection.
    """

    def parse_feed(feed: str) -> DataFrame:
        records = scan_csv(
            spark,
            paths[feed],
            FEED_SCHEMAS[feed],
            encoding=ENCODINGS.get(feed, DEFAULT_ENCODING),
            multi_line=False if feed in single_line else None,
            renames=HEADER_RENAMES,
        )
        return materialize(records, f"{feed}-records")

    return lambda: dict(
        zip(
            FEED_SCHEMAS,
            run_concurrently(
                spark, *(partial(parse_feed, feed) for feed in FEED_SCHEMAS)
            ),
        )
    )


def feeds_from_deliveries(files: DataFrame) -> Feeds:
    """Return a loader that reads all feeds from a table of delivered files in a single scan."""
    return lambda: {
        feed: records.drop("file_id", "exported_at")
        for feed, records in read_feeds(files, list(FEED_SCHEMAS)).items()
    }


def load_feeds(feeds: Feeds) -> tuple[PatronTables, DataFrame]:
    """Parse each feed once and return the tables of accepted records and the rejected records."""
    parsed = feeds()
    tables = {
        feed: select_accepted(parsed[feed], keep_order=feed == "zipcodes")
        for feed in FEED_SCHEMAS
    }
    rejections = union_tables(
        {feed: select_rejected(parsed[feed]) for feed in FEED_SCHEMAS}, "feed"
    )
    return PatronTables(**tables), rejections
