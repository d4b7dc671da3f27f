"""Train and persist a model, then use the saved model to score unlabelled accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patronscope.models.learner import PREDICTION, PROBABILITY, Learner
from patronscope.models.matrix import FeatureMatrix
from patronscope.models.saving import Model, load_model, save_model
from patronscope.operators.aggregate import top_n_per_group
from patronscope.operators.encoding import FrequencyMaps
from patronscope.patrons.accounts import get_unlabelled_accounts
from patronscope.patrons.features import FeatureBuilder
from patronscope.patrons.postal import add_billing_state
from patronscope.patrons.seasons import TARGET_YEAR_PROPERTY, resolve_target_year
from patronscope.sources.csv_files import write_csv
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.store import Store
from patronscope.sources.tables import PatronTables

SCORE_COLUMNS = (ACCOUNT_ID, PROBABILITY, PREDICTION)


def train_model(builder: FeatureBuilder, learner: Learner, store: Store) -> Model:
    """Fit on all labelled accounts; save model, frequency maps and target year in one commit."""
    build = builder.build()
    model = learner.fit(
        FeatureMatrix.assemble(build.features, ACCOUNT_ID).materialized()
    )
    with store.commit():
        build.maps.save(store)
        save_model(store, model)
        store.properties[TARGET_YEAR_PROPERTY] = builder.target_year
    return model


def create_builder_for_model(
    tables: PatronTables, store: Store, target_year: int | None = None
) -> FeatureBuilder:
    """Create a builder with the saved model's target year; raise if ``target_year`` differs."""
    return FeatureBuilder(tables, resolve_target_year(store, target_year))


def score_unlabelled(builder: FeatureBuilder, store: Store) -> DataFrame:
    """Return the saved model's probability and prediction for every account not in ``train``."""
    model = load_model(store)
    resolve_target_year(store, builder.target_year)
    build = builder.build(
        get_unlabelled_accounts(builder.tables), FrequencyMaps.load(store)
    )
    return model.predict(build.features).select(*SCORE_COLUMNS)


def write_scores(builder: FeatureBuilder, store: Store, output_dir: str) -> DataFrame:
    """Overwrite the CSV output with :func:`score_unlabelled` and return the written scores."""
    return write_csv(score_unlabelled(builder, store), output_dir)


def get_top_prospects(
    scores: DataFrame, tables: PatronTables, n: int = 20
) -> DataFrame:
    """Return the ``n`` most likely subscribers per billing state, breaking ties by account id."""
    states = add_billing_state(tables.accounts, tables.zipcodes).select(
        ACCOUNT_ID, "billing_state"
    )
    order = [desc(PROBABILITY), ACCOUNT_ID]
    ranked = top_n_per_group(
        scores.join(states, ACCOUNT_ID), ["billing_state"], order, n, "position"
    )
    return ranked.select("billing_state", "position", ACCOUNT_ID, PROBABILITY)
