"""Save and load fitted models, which are committed to a store with their frequency maps."""

from patronscope.models.boosting import BoostedModel
from patronscope.models.logistic import LogisticModel
from patronscope.sources.store import Store

Model = LogisticModel | BoostedModel

_MODEL_PROPERTY = "model"
_MODEL_CLASSES = {cls.__name__: cls for cls in (LogisticModel, BoostedModel)}


def save_model(store: Store, model: Model) -> None:
    """Save the model and its feature order as part of the open commit on ``store``."""
    store.properties[_MODEL_PROPERTY] = {
        "kind": type(model).__name__,
        "state": model.to_json(),
    }


def load_model(store: Store) -> Model:
    """Load the most recently saved model from ``store``."""
    if _MODEL_PROPERTY not in store.properties:
        raise FileNotFoundError(f"{store.folder} holds no model")
    payload = store.properties[_MODEL_PROPERTY]
    return _MODEL_CLASSES[payload["kind"]].from_json(payload["state"])
