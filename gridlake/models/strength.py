"""Driver and team strength estimates, adjusted for opponents and car performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake import storage
from gridlake.functions.scoring import SCORED_PLACES, finished_within, position_score
from gridlake.operators.joins import with_group_totals
from gridlake.operators.ordered import with_rank_counts, max_group_rows
from gridlake.operators.ridge import fit_additive_effects
from gridlake.operators.summaries import union_all, union_labelled
from gridlake.sources.feeds import CAR_KEY

# Elo parameters: initial rating, K-factor (maximum gain per race), and rating gap for 10:1 odds.
INITIAL_RATING = 1500
POINTS_PER_RACE = 16
RATING_SCALE = 400

EFFECT_PENALTY = 10
EFFECT_TOLERANCE = 0.009

_RATINGS_SCHEMA = "race_year INT, driver_id BIGINT, races BIGINT, rating DOUBLE"


def season_ratings(results: DataFrame) -> DataFrame:
    """Rate each driver after each season they raced in, using Elo updates against each race's field.

    Each season depends on the previous season's ratings, so seasons run sequentially, each as one
    distributed job over its own partition of the results.
    """
    spark = results.sparkSession
    entries = results.select(*CAR_KEY, "race_year", "position_order").dropna()
    finishes = with_rank_counts(entries, ["race_id"], ["position_order"])
    finishes = finishes.withColumn(
        "rivals", F.expr("rivals_before + rivals_tied + rivals_after")
    )
    finishes = storage.materialize(
        finishes.filter("rivals > 0").selectExpr(
            *CAR_KEY,
            "rivals",
            "(rivals_after + rivals_tied / 2) / rivals AS actual",
            "race_year",
        ),
        partition_by="race_year",
    )
    rating_history = [spark.createDataFrame([], _RATINGS_SCHEMA).limit(0)]
    for season, max_rivals in sorted(
        finishes.groupBy("race_year").max("rivals").collect()
    ):
        is_skewed = max_rivals >= max_group_rows(spark)
        updated = _update_season_ratings(
            finishes.filter(f"race_year = {season}"), rating_history[-1], is_skewed
        )
        rating_history.append(
            storage.materialize(updated).withColumn("race_year", F.lit(season))
        )
    return union_all(rating_history).filter("races > 0")


def driver_and_team_effects(results: DataFrame) -> DataFrame:
    """Fit additive driver and constructor effects on finishing score, relative to the mean."""
    score = F.when(finished_within(SCORED_PLACES), position_score()).otherwise(0)
    driver_effects, team_effects = fit_additive_effects(
        results.withColumn("score", score),
        first="driver_id",
        second="constructor_id",
        response="score",
        penalty=EFFECT_PENALTY,
        tolerance=EFFECT_TOLERANCE,
    )
    effects = union_labelled(
        {"driver": driver_effects, "constructor": team_effects}, "kind"
    )
    return effects.withColumnRenamed("level", "entity_id")


def _update_season_ratings(
    finishes: DataFrame, ratings: DataFrame, is_skewed: bool
) -> DataFrame:
    """Return every driver's end-of-season rating and number of `races` in that season."""
    rated = finishes.join(ratings.select("driver_id", "rating"), "driver_id", "left")
    rated = rated.withColumn("rating", F.expr(f"coalesce(rating, {INITIAL_RATING})"))
    if is_skewed:
        with_totals = with_group_totals(
            rated, ["race_id"], F.expr("sum(rating) AS field_total")
        )
    else:
        race_window = Window.partitionBy("race_id")
        with_totals = rated.withColumn("field_total", F.sum("rating").over(race_window))
    expected = f"1 / (1 + pow(10, ((field_total - rating) / rivals - rating) / {RATING_SCALE}))"
    residuals = with_totals.selectExpr(
        "driver_id", "rating", f"actual - {expected} AS surprise"
    )
    return (
        residuals.union(ratings.selectExpr("driver_id", "rating", "NULL"))
        .groupBy("driver_id")
        .agg(
            F.expr("count(surprise) AS races"),
            F.expr(
                f"max(rating) + {POINTS_PER_RACE} * coalesce(sum(surprise), 0) AS rating"
            ),
        )
    )
