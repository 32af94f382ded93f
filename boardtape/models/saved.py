"""Save and load fitted Spark ML models in a warehouse."""

from uuid import uuid4

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from boardtape.sources.scratch import new_scratch_path
from boardtape.sources.warehouse import Warehouse


def save_model[Model: MLWritable](
    warehouse: Warehouse, name: str, model: Model
) -> Model:
    """Save the model to a new directory as the current version of ``name``, and return a reloaded copy.

    Use that copy for scoring: a freshly fitted model references its training summary, and through it the
    Spark session, which is shipped to every task and cannot always be serialised.
    """
    with warehouse.step():
        warehouse.marks[name] = model_dir = f"models/{name}/{uuid4().hex}"
        model.save(f"{warehouse.root}/{model_dir}")
    return load_model(warehouse, name, type(model))


def load_model[Model: MLReadable](
    warehouse: Warehouse, name: str, model_class: type[Model]
) -> Model:
    """Load the latest model saved under ``name``."""
    return model_class.load(f"{warehouse.root}/{warehouse.marks[name]}")


def detach_model[Model: MLWritable](spark: SparkSession, model: Model) -> Model:
    """Return a copy that is safe for scoring, as ``save_model`` does, using only scratch storage."""
    model.save(path := new_scratch_path(spark, "model"))
    return type(model).load(path)
