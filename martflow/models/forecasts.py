"""Forecast the outcomes of new complaints from historical ones.

Both models start from a per-type estimate and apply additive corrections for borough and day of
the week. Fitting uses only aggregations, and sums use decimals so that the result is independent
of row order. The baseline for comparison is the uncorrected mean or median of the complaint type.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.files import Folder
from martflow.functions.clock import timestamp_literal
from martflow.models.daily import resolution_minutes
from martflow.models.staging import normalize_borough
from martflow.operators.percentiles import percentiles_from_histogram
from martflow.session import checkpointed

# Low-cardinality features: six boroughs and seven weekdays.
_CORRECTION_FEATURES = ("borough", "weekday")
_EXACT_DECIMAL_TYPE = "decimal(28,9)"
_BY_TYPE_SCHEMA = "complaint_type string, score double, baseline double"


@dataclass(frozen=True)
class ForecastModel:
    """A fitted forecast model.

    Attributes:
        by_type: The ``score`` and ``baseline`` of every complaint type seen in training.
        overall: Fallback values for a null or unseen type; both None if the training set was empty.
        corrections: The additive score adjustment for each level of each correction feature.
    """

    by_type: DataFrame
    overall: dict[str, float | None]
    corrections: dict[str, dict[str, float]]

    def save(self, folder: Folder) -> None:
        self.by_type.write.parquet((folder / "by_type").path)
        folder.write_note(
            "model.json", {"overall": self.overall, "corrections": self.corrections}
        )

    @classmethod
    def load(cls, folder: Folder) -> ForecastModel:
        by_type = folder.spark.read.schema(_BY_TYPE_SCHEMA).parquet(
            (folder / "by_type").path
        )
        return cls(by_type, **folder.read_note("model.json"))

    def scored(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` and ``baseline`` columns."""
        exprs = {
            name: F.coalesce(name, F.lit(value)) for name, value in self.overall.items()
        }
        for feature, effects in self.corrections.items():
            cases = [
                F.when(F.col(feature) == level, effect)
                for level, effect in effects.items()
            ]
            exprs["score"] += F.coalesce(*cases, F.lit(0.0))
        return df.join(self.by_type, "complaint_type", "left").withColumns(exprs)


class Forecaster(ABC):
    """Base class for fitting a model to staged complaints and generating predictions.

    Attributes:
        actual: The name of the label column.
        predicted: The name of the prediction column.
        prior: Regularization strength: the sample weight at which a level's correction is halved.
    """

    actual: str
    predicted: str
    prior: float

    def fit(self, staged: DataFrame, cutoff: date) -> ForecastModel:
        """Fit a model on the complaints created before ``cutoff`` that have a valid label."""
        before_cutoff = F.col("created_at") < timestamp_literal(cutoff)
        return self._fit(
            self._examples(_with_features(staged)).where(before_cutoff & self._usable())
        )

    def predict(
        self, staged: DataFrame, model: ForecastModel, start_date: date
    ) -> DataFrame:
        """Return the label, prediction and ``baseline`` of complaints created since ``start_date``."""
        in_range = F.col("created_at") >= timestamp_literal(start_date)
        scored = model.scored(self._examples(_with_features(staged)).where(in_range))
        prediction = self._from_score(F.col("score")).alias(self.predicted)
        return scored.select("unique_key", self.actual, prediction, "baseline")

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the mean model and baseline errors over rows with a valid label."""
        return predictions.where(self._usable()).agg(
            F.count("*").alias("rows_evaluated"),
            F.avg(self._error(F.col(self.predicted))).alias("model_error"),
            F.avg(self._error(F.col("baseline"))).alias("baseline_error"),
        )

    def _usable(self) -> Column:
        return F.col(self.actual) >= 0

    def _corrected(
        self, model: ForecastModel, stats: DataFrame, mean: Column, slope: Column
    ) -> ForecastModel:
        """Fit each feature's correction to the remaining residuals with one damped Newton step.

        ``mean`` is the expected target given a feature group's score, and ``slope`` its derivative.
        """
        residual = F.sum(
            (F.col("total") - F.col("count") * mean).cast(_EXACT_DECIMAL_TYPE)
        ).cast("double")
        hessian = F.sum((F.col("count") * slope).cast(_EXACT_DECIMAL_TYPE)).cast(
            "double"
        )
        for feature in _CORRECTION_FEATURES:
            steps = (
                model.scored(stats)
                .groupBy(feature)
                .agg(residual / (hessian + self.prior))
            )
            effects = {feature: dict(steps.collect())}
            model = replace(model, corrections=model.corrections | effects)
        return model

    @abstractmethod
    def _examples(self, complaints: DataFrame) -> DataFrame:
        """Select the complaints this forecast applies to and add the label column."""

    @abstractmethod
    def _fit(self, training: DataFrame) -> ForecastModel: ...

    @abstractmethod
    def _from_score(self, score: Column) -> Column: ...

    @abstractmethod
    def _error(self, prediction: Column) -> Column: ...


class OverdueRisk(Forecaster):
    """Predicts the probability that a complaint closes after its due time. Scores are log-odds."""

    actual = "is_overdue"
    predicted = "risk"
    prior = 10

    def _examples(self, complaints: DataFrame) -> DataFrame:
        is_overdue = (F.col("closed_at") > F.col("due_at")).cast("int")
        return complaints.where(F.col("due_at").isNotNull()).withColumn(
            self.actual, is_overdue
        )

    def _fit(self, training: DataFrame) -> ForecastModel:
        stats = _aggregate_by_features(training, F.col(self.actual))
        # Smooth with two pseudo-observations at the overall rate to keep rare types away from 0 and 1.
        rate = _shrink_to_overall(F.col("usual"), F.col("overall"), 2)
        log_odds = F.log((rate + 1e-9) / (1 - rate + 1e-9))
        risk = self._from_score(F.col("score"))
        return self._corrected(
            _build_base_model(_means_by_type(stats), log_odds),
            stats,
            risk,
            risk * (1 - risk),
        )

    def _from_score(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-score))

    def _error(self, prediction: Column) -> Column:
        return (prediction - F.col(self.actual)) ** 2


class ResolutionTime(Forecaster):
    """Predicts the minutes until a complaint closes. Scores and errors use ln(1 + minutes)."""

    actual = "resolution_minutes"
    predicted = "predicted_minutes"
    prior = 40

    def _examples(self, complaints: DataFrame) -> DataFrame:
        return complaints.withColumn(self.actual, resolution_minutes())

    def _fit(self, training: DataFrame) -> ForecastModel:
        # Corrections are fitted against each type's mean and then applied to its median, which is
        # the better estimator under absolute error.
        stats = _aggregate_by_features(training, F.log1p(self.actual))
        mean_model = _build_base_model(_means_by_type(stats), F.col("usual"))
        corrections = self._corrected(
            mean_model, stats, F.col("score"), F.lit(1)
        ).corrections
        base_score = _shrink_to_overall(F.log1p("usual"), F.log1p("overall"), 1)
        return replace(
            _build_base_model(_medians_by_type(training, self.actual), base_score),
            corrections=corrections,
        )

    def _from_score(self, score: Column) -> Column:
        return F.when(score < 0, 0.0).otherwise(F.expm1(score))

    def _error(self, prediction: Column) -> Column:
        return F.abs(F.log1p(prediction) - F.log1p(self.actual))


def _with_features(staged: DataFrame) -> DataFrame:
    borough = normalize_borough(F.col("borough"))
    return staged.withColumns(
        {"borough": borough, "weekday": F.dayname("complaint_date")}
    )


def _aggregate_by_features(training: DataFrame, target: Column) -> DataFrame:
    """Compute and checkpoint the row ``count`` and target ``total`` per feature combination."""
    aggregates = [
        F.count("*").alias("count"),
        F.sum(target.cast(_EXACT_DECIMAL_TYPE)).alias("total"),
    ]
    return checkpointed(
        training.groupBy("complaint_type", *_CORRECTION_FEATURES).agg(*aggregates)
    )


def _means_by_type(stats: DataFrame) -> DataFrame:
    """Compute the target mean as ``usual`` per type, plus a global row flagged ``is_overall``."""
    return stats.rollup("complaint_type").agg(
        (F.grouping_id() > 0).alias("is_overall"),
        F.sum("count").alias("count"),
        (F.sum("total").cast("double") / F.sum("count")).alias("usual"),
    )


def _medians_by_type(training: DataFrame, value_col: str) -> DataFrame:
    """Compute exact medians, with the same output columns as ``_means_by_type``."""
    grouped = training.groupingSets(
        [[value_col, "complaint_type"], [value_col]], value_col, "complaint_type"
    )
    histogram = grouped.agg(
        (F.grouping_id() > 0).alias("is_overall"), F.count("*").alias("count")
    )
    keys = ["complaint_type", "is_overall"]
    return percentiles_from_histogram(
        histogram, keys, value_col, "count", {"usual": 0.5}, ["count"]
    )


def _shrink_to_overall(estimate: Column, overall: Column, prior_weight: int) -> Column:
    return (estimate * F.col("count") + overall * prior_weight) / (
        F.col("count") + prior_weight
    )


def _build_base_model(type_stats: DataFrame, score: Column) -> ForecastModel:
    """Build an uncorrected model. ``score`` may reference ``usual``, ``count`` and ``overall``."""
    stats = checkpointed(type_stats)
    overall = stats.where("is_overall").select("usual").scalar()
    scored = stats.withColumn("overall", overall).select(
        "is_overall",
        "complaint_type",
        score.alias("score"),
        F.col("usual").alias("baseline"),
    )
    fallback = scored.where("is_overall").select("score", "baseline").first()
    return ForecastModel(
        by_type=scored.where(F.col("complaint_type").isNotNull()).drop("is_overall"),
        overall=fallback.asDict() if fallback else {"score": None, "baseline": None},
        corrections={},
    )
