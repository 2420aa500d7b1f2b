"""Plans that train models on complaints before a cutoff date and score the later ones."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martflow.models.forecasts import (
    Forecaster,
    ForecastModel,
    OverdueRisk,
    ResolutionTime,
)
from martflow.plans.inputs import PlanInputs
from martflow.session import create_workspace

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2026, 6, 1)


def overdue_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of closing late for complaints created on or after ``cutoff``."""
    return _fit_and_predict(PlanInputs(spark, data_dir), OverdueRisk(), cutoff)


def resolution_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the resolution time in minutes for complaints created on or after ``cutoff``."""
    return _fit_and_predict(PlanInputs(spark, data_dir), ResolutionTime(), cutoff)


def _fit_and_predict(
    inputs: PlanInputs, forecaster: Forecaster, cutoff: date
) -> DataFrame:
    """Fit and save a model, predict with the reloaded copy, and save its error metrics."""
    complaints = inputs.complaints()
    model_dir = create_workspace(inputs.spark)
    forecaster.fit(complaints, cutoff).save(model_dir)
    predictions = forecaster.predict(complaints, ForecastModel.load(model_dir), cutoff)
    metrics = forecaster.errors(predictions).first().asDict()
    model_dir.write_note("errors.json", metrics)
    log.info("%s, saved in %s: %s", type(forecaster).__name__, model_dir.path, metrics)
    return predictions.drop("baseline")
