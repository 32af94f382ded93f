"""Jobs that fit and store linear models of the target, and check stored models for staleness."""

from pyspark.sql import DataFrame

from boardtape.jobs.daily_table import get_current_daily_rows
from boardtape.models import baseline, tuning
from boardtape.models.least_squares import LinearModel
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import (
    BASELINE_MODEL,
    DAILY_SOURCES,
    MODEL_CANDIDATES,
    TUNED_MODEL,
    Table,
)


def fit_and_store_baseline(warehouse: Warehouse) -> DataFrame:
    """Fit the baseline model on the daily table, and return its stored coefficients."""
    with warehouse.step():
        return _store(
            warehouse,
            BASELINE_MODEL,
            baseline.fit_baseline(get_current_daily_rows(warehouse)),
        )


def tune_and_store_model(warehouse: Warehouse, examples: DataFrame) -> LinearModel:
    """Tune a model on the warehouse's ``examples``, and store the best model and the candidate results."""
    with warehouse.step():
        tuning_result = tuning.tune_model(examples)
        warehouse.replace(
            MODEL_CANDIDATES,
            MODEL_CANDIDATES.frame(warehouse.spark, tuning_result.candidates),
        )
        _store(warehouse, TUNED_MODEL, tuning_result.model)
    return tuning_result.model


def load_model_if_current(warehouse: Warehouse, table: Table) -> LinearModel | None:
    """Return the model stored in ``table``, or None unless it was fitted on the current source versions."""
    source_version = warehouse.marks.get(f"{table.name}_sources")
    if source_version and source_version == warehouse.version(*DAILY_SOURCES):
        return LinearModel.from_frame(warehouse.read(table))
    return None


def _store(warehouse: Warehouse, table: Table, model: LinearModel) -> DataFrame:
    warehouse.marks[f"{table.name}_sources"] = warehouse.version(*DAILY_SOURCES)
    return warehouse.replace(table, model.to_frame(warehouse.spark))
