"""Score new rows with the models saved by the training queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.flow.backlog import get_raw_arrivals
from dockclock.models.late_loads import LateRiskModel
from dockclock.models.load_seconds import RunTimeModel
from dockclock.models.schedules import ScheduleModel, build_cadence_features
from dockclock.sources.store import Store

# The input log for each model.
SCORED_LOGS = {
    "late_loads": "file_inventory",
    "load_seconds": "load_log",
    "schedules": "job_log",
}


def score(
    model_name: str, log_df: DataFrame, store: Store, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score log rows, finished or not, with a model saved under ``models/``."""
    model_store = store.section(f"models/{model_name}/model")
    match model_name:
        case "late_loads":
            return LateRiskModel.load(model_store).score(
                get_raw_arrivals(log_df, rules).drop("name")
            )
        case "load_seconds":
            return RunTimeModel.load(model_store).score(log_df)
        case "schedules":
            return (
                ScheduleModel.load(model_store)
                .score(build_cadence_features(log_df))
                .drop("features")
            )
    raise ValueError(f"{model_name!r} is none of the models {', '.join(SCORED_LOGS)}")
