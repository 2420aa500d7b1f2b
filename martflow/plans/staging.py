"""Plans that return the typed staging views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.models import staging
from martflow.plans.inputs import PlanInputs
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE, TRIPS


def stage_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed complaints, deriving the complaint date and trimming the borough."""
    return staging.stage_complaints(PlanInputs(spark, data_dir).landed(COMPLAINTS))


def stage_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed noise complaints, parsing their payloads into typed columns."""
    return staging.stage_noise(PlanInputs(spark, data_dir).landed(NOISE))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed taxi trips, parsing timestamps and amounts leniently."""
    return staging.stage_trips(PlanInputs(spark, data_dir).landed(TRIPS))


def stage_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed crashes, normalizing boroughs and leaving unreported casualty counts null."""
    return staging.stage_crashes(PlanInputs(spark, data_dir).landed(CRASHES))
