"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic classifier uses content features and another uses metadata features. In each round,
both score all unlabelled documents, and each one's high-confidence predictions become pseudo-labels
for the other. Held-out labels calibrate the classifiers and set their weights in the final score.

Text is read once. Co-training runs over a materialized feature table of about 700 bytes per
document, and models are fitted only on bounded samples of it.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.views import VIEWS, extract_features, unpack_vectors
from gridlake.storage import materialize, staged

CALIBRATION_SHARE = 4
L2_PENALTIES = {"content": 0.01, "metadata": 1.0}


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 10_000,
    exchanges: int = 3,
    pseudo_label_ratio: float = 0.2,
    confidence: float = 0.95,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each `doc_id` with its `content_score`, `metadata_score`, `score` and `keep`.

    `labels` provides a `quality` of 0 or 1 for some `doc_id`s. At most `max_labels` are sampled by
    hash, and every fourth label per class is held out for calibration. In each of the `exchanges`
    co-training rounds, each view pseudo-labels a sample of the documents it predicts with at least
    `confidence`: about `pseudo_label_ratio` times the number of true labels per class. Scores are
    probabilities of good quality, and `keep` is true when `score` is at least `min_score`.

    Null or blank text scores 0. Null labels and labels with no matching document are ignored, and
    conflicting labels resolve to 0. Unless both classes have examples, no model is trained and all
    non-blank text scores 0.5. Every row is scored in full, including duplicates and null IDs.
    """
    features = materialize(extract_features(docs))
    non_blank = features.filter("NOT blank").drop("blank")
    with staged(_sample_labels(labels, non_blank, max_labels)) as label_sample:
        labelled = non_blank.join(F.broadcast(label_sample), "doc_id").dropDuplicates(
            ["doc_id"]
        )
        labelled_table = labelled.toArrow().sort_by(
            [("label", "ascending"), ("doc_id", "ascending")]
        )
        if len(labelled_table["label"].unique()) == 2:
            unlabelled = non_blank.join(
                F.broadcast(label_sample), "doc_id", "left_anti"
            )
            models, ensemble_weights = co_train(
                labelled_table, unlabelled, exchanges, pseudo_label_ratio, confidence
            )
            view_log_odds = {view: _log_odds(view, models[view]) for view in VIEWS}
        else:
            view_log_odds, ensemble_weights = dict.fromkeys(
                VIEWS, F.lit(0.0)
            ), np.zeros(len(VIEWS) + 1)

    def to_probability(log_odds: Column) -> Column:
        return F.when(F.col("blank"), 0.0).otherwise(1 / (1 + F.exp(-log_odds)))

    ensemble_log_odds = sum(
        (F.col(view) * float(w) for view, w in zip(VIEWS, ensemble_weights)),
        float(ensemble_weights[-1]),
    )
    return features.withColumns(view_log_odds).select(
        "doc_id",
        *[to_probability(F.col(view)).alias(f"{view}_score") for view in VIEWS],
        to_probability(ensemble_log_odds).alias("score"),
        (to_probability(ensemble_log_odds) >= min_score).alias("keep"),
    )


def co_train(
    labelled: pa.Table,
    unlabelled: DataFrame,
    exchanges: int,
    pseudo_label_ratio: float,
    confidence: float,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return each view's calibrated weights and the ensemble weights that combine their log odds.

    `labelled` must contain both feature views and a `label` column, and be sorted by label.
    """
    labels = labelled["label"].to_numpy()
    rank_in_class = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = rank_in_class % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    vectors = {view: unpack_vectors(labelled[view]) for view in VIEWS}
    train_tables = {
        view: [labelled.filter(~is_holdout).select([view, "label"])] for view in VIEWS
    }

    def fit_view(view: str) -> np.ndarray:
        train = pa.concat_tables(train_tables[view], promote_options="default")
        weights = fit_logistic(
            unpack_vectors(train[view]), train["label"].to_numpy(), L2_PENALTIES[view]
        )
        margins = _predict_log_odds(weights, vectors[view][is_holdout])[:, None]
        slope, intercept = fit_logistic(
            margins, labels[is_holdout], 1.0, prior=np.array([1.0, 0.0])
        )
        return np.append(slope * weights[:-1], slope * weights[-1] + intercept)

    models = {view: fit_view(view) for view in VIEWS}
    class_quotas = (
        np.ceil(pseudo_label_ratio * np.bincount(labels)).astype(int).tolist()
    )
    for round_index in range(exchanges):
        pseudo_labels = _sample_pseudo_labels(
            unlabelled, models, confidence, class_quotas, seed=round_index
        )
        for view in VIEWS:
            other_view_labels = pseudo_labels.filter(pc.field("teacher") != view)
            train_tables[view].append(other_view_labels.select([view, "label"]))
        models = {view: fit_view(view) for view in VIEWS}

    holdout_log_odds = np.column_stack(
        [_predict_log_odds(models[view], vectors[view][is_holdout]) for view in VIEWS]
    )
    return models, fit_logistic(
        holdout_log_odds, labels[is_holdout], 1.0, prior=np.array([0.5, 0.5, 0.0])
    )


def fit_logistic(
    vectors: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression by Newton's method and return its weights, intercept last.

    L2 regularization shrinks the weights towards `prior`, which defaults to zero.
    """
    design = np.column_stack([vectors, np.ones(len(vectors))])
    prior = np.zeros(design.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
        return log_losses.sum() + l2_penalty / 2 * np.square(weights - prior).sum()

    weights = prior
    while True:
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probabilities - labels) + l2_penalty * (weights - prior)
        scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(len(prior)), gradient
        )
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if not prev_loss - new_loss > 1e-4:
            return weights


def _predict_log_odds(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors @ weights[:-1] + weights[-1]


def _log_odds(view: str, weights: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def log_odds_udf(packed_vectors: pa.Array) -> pa.Array:
        return pa.array(_predict_log_odds(weights, unpack_vectors(packed_vectors)))

    return log_odds_udf(view)


def _sample_labels(
    labels: DataFrame, features: DataFrame, max_labels: int
) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS label").filter(
        "label IN (0, 1)"
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(F.expr("min(label) AS label"))
    matched = deduplicated.join(features, "doc_id", "left_semi")
    return matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, np.ndarray],
    confidence: float,
    class_quotas: list[int],
    seed: int,
) -> pa.Table:
    """Score unlabelled documents and sample confident predictions, stratified by view and class."""
    stack_args = ", ".join(f"'{view}', {view}_odds" for view in VIEWS)
    high_confidence = (
        unlabelled.withColumns(
            {f"{view}_odds": _log_odds(view, models[view]) for view in VIEWS}
        )
        .selectExpr(
            "doc_id",
            *VIEWS,
            f"stack({len(VIEWS)}, {stack_args}) AS (teacher, log_odds)",
        )
        .filter(F.abs("log_odds") >= float(np.log(confidence / (1 - confidence))))
        .selectExpr("doc_id", *VIEWS, "teacher", "int(log_odds > 0) AS label")
    )
    sample_rate = F.lit(0.0)
    for teacher, label, row_count in (
        high_confidence.groupBy("teacher", "label").count().collect()
    ):
        in_stratum = (F.col("teacher") == teacher) & (F.col("label") == label)
        sample_rate = F.when(in_stratum, class_quotas[label] / row_count).otherwise(
            sample_rate
        )
    sample_key = F.pmod(
        F.xxhash64("doc_id", "content", F.lit(seed)), F.lit(1 << 40)
    ) / (1 << 40)
    sampled = high_confidence.withColumn("draw", sample_key).filter(
        F.col("draw") < sample_rate
    )
    return (
        sampled.orderBy("draw", "teacher")
        .limit(2 * len(VIEWS) * sum(class_quotas))
        .toArrow()
    )
