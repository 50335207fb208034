"""Predict each entrant's podium probability from features known at the start of the race."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.scoring import PODIUM_PLACES, finished_within
from gridlake.operators.joins import join_groups, with_group_totals
from gridlake.sources.feeds import CAR_KEY
from gridlake.storage import materialize

# Form is the log-odds of past podiums, smoothed with a prior of one podium and four misses.
PRIOR_PODIUMS = 1
PRIOR_MISSES = 4

_FEATURES = (
    "ln(start)",
    "start / field_size",
    "ln(field_size)",
    f"double(start <= {PODIUM_PLACES})",
    "double(grid IS NULL)",
    "driver_id_form",
    "constructor_id_form",
)


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for predicted probabilities. An undefined metric is None."""

    area_under_roc: float | None
    mean_squared_error: float | None


def predict_podium_probabilities(
    results: DataFrame, last_training_year: int
) -> DataFrame:
    """Fit a logistic regression on seasons through `last_training_year` and score later entries.

    `results` has one row per car, with its `race_year`. Form features use earlier seasons only.
    """
    examples = materialize(_build_examples(results))
    train_df = examples.filter(f"race_year <= {last_training_year}")
    test_df = examples.filter(f"race_year > {last_training_year}")
    podium_count, entry_count = train_df.selectExpr(
        "count_if(podium)", "count(*)"
    ).first()
    if 0 < podium_count < entry_count:
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
            _with_features_and_label(train_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
        test_df = model.transform(_with_features_and_label(test_df))
    else:
        probability = F.lit(
            (podium_count + PRIOR_PODIUMS)
            / (entry_count + PRIOR_PODIUMS + PRIOR_MISSES)
        )
    return test_df.select(*CAR_KEY, "podium", probability.alias("probability"))


def quality(predictions: DataFrame) -> ClassificationMetrics:
    """Compute the ROC AUC and mean squared error of predictions against their `podium` labels."""
    class_count, mse = predictions.selectExpr(
        "count(DISTINCT podium)", "avg(pow(probability - double(podium), 2))"
    ).first()
    if class_count < 2:
        return ClassificationMetrics(None, mse)
    labelled = predictions.selectExpr(
        "probability AS rawPrediction", "double(podium) AS label"
    )
    return ClassificationMetrics(
        BinaryClassificationEvaluator(numBins=0).evaluate(labelled), mse
    )


def _build_examples(results: DataFrame) -> DataFrame:
    podium = finished_within(PODIUM_PLACES).alias("podium")
    entries = materialize(
        results.select(*CAR_KEY, "constructor_id", "race_year", "grid", podium)
    )
    df = with_group_totals(entries, ["race_id"], F.expr("count(*) AS field_size"))
    for entity_col in ("driver_id", "constructor_id"):
        df = join_groups(df, _form(entries, entity_col), [entity_col, "race_year"])
    df = df.withColumn("start", F.expr("IF(grid >= 1, grid, field_size + 1)"))
    return df.selectExpr(
        *CAR_KEY, "race_year", "podium", f"array({', '.join(_FEATURES)}) AS inputs"
    )


def _form(entries: DataFrame, entity_col: str) -> DataFrame:
    season_totals = entries.groupBy(entity_col, "race_year").agg(
        F.expr("count_if(podium) AS podiums"), F.expr("count_if(NOT podium) AS misses")
    )
    window = Window.partitionBy(entity_col).orderBy("race_year")
    podiums, misses = (
        F.sum(name).over(window) - F.col(name) for name in ("podiums", "misses")
    )
    log_odds = F.ln((podiums + PRIOR_PODIUMS) / (misses + PRIOR_MISSES))
    return season_totals.select(
        entity_col, "race_year", log_odds.alias(f"{entity_col}_form")
    )


def _with_features_and_label(examples: DataFrame) -> DataFrame:
    return examples.withColumns(
        {
            "features": array_to_vector(F.col("inputs")),
            "label": F.expr("double(podium)"),
        }
    )
