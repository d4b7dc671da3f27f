"""Feature job that builds a model-ready CSV table from the six raw CSV feeds."""

from pyspark.sql import DataFrame

from patronscope.jobs.feeds import Feeds, load_feeds
from patronscope.jobs.reporting import log, report
from patronscope.operators.profile import build_null_report
from patronscope.patrons.features import FeatureBuilder
from patronscope.patrons.seasons import TARGET_YEAR
from patronscope.sources.csv_files import write_csv
from patronscope.sources.schemas import SOURCE_ORDER
from patronscope.sources.store import Store
from patronscope.workspace import materialize, run_concurrently, scratch_scope


@scratch_scope()
def build_feature_file(
    feeds: Feeds, output_folder: str, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Write the features to ``<output_folder>/features``, then read them back and return them.

    The store at ``<output_folder>/build`` holds the fitted ``frequency_maps``, the
    ``rejected_records`` and three reports: ``rejections`` per feed, ``input_gaps`` and
    ``stage_profile``. A rerun replaces previous or partial output. The table is materialized
    once for both the CSV and the profile, and all scratch tables are released at the end.
    """
    tables, rejected = load_feeds(feeds)
    spark = tables.train.sparkSession
    build = FeatureBuilder(tables, target_year).build()
    null_tracker = build.with_gap_trail().then(materialize, "features")
    inputs = {
        name: table.drop(SOURCE_ORDER) for name, table in tables.by_name().items()
    }
    path = f"{output_folder}/features"
    store = Store(spark, f"{output_folder}/build")

    def report_rejections() -> None:
        records = store.replace("rejected_records", rejected)
        report(store, "rejections", records.groupBy("feed", "reason").count())

    with store.commit():
        features, *_ = run_concurrently(
            spark,
            lambda: write_csv(null_tracker.table(), path),
            lambda: build.maps.save(store),
            lambda: report(store, "input_gaps", build_null_report(inputs)),
            lambda: report(store, "stage_profile", null_tracker.report()),
            report_rejections,
        )
    log.info("wrote the model-ready features to %s", path)
    return features
