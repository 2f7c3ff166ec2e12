"""Split and metric jobs over applicants and labelled shapes, with fixed stand-in scores.

The stand-in scores (one minus an external score, an annuity estimate from the credit amount,
a head count from the shape area) need no fitted model, so the metrics themselves can be
checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import metrics, sampling
from featurelab.sources.tables import load_table


def _train(spark, data_dir):
    return load_table(spark, data_dir, "application_train")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds of training applicants, balanced within each default class."""
    train = _train(spark, data_dir).select("sk_id_curr", "target")
    return sampling.balanced_folds(train, "sk_id_curr", 5, stratify="target").select("sk_id_curr", "fold")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 30% hold-out of training applicants by id hash."""
    train = _train(spark, data_dir).select("sk_id_curr")
    return sampling.train_test_split(train, "sk_id_curr", 0.3, seed=42)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and negated log loss of p = 1 - ext_source_3."""
    df = (_train(spark, data_dir).where(F.col("ext_source_3").isNotNull())
          .select("target", (1 - F.col("ext_source_3")).alias("p")))
    scored = df.withColumn("prediction", F.when(F.col("p") > 0.6, 1).otherwise(0))
    return metrics.classification_report(scored, "target", "prediction", "p")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negated RMSE, MAE and MSLE of the annuity estimate 0.05 x credit."""
    df = (_train(spark, data_dir).dropna(subset=["amt_annuity", "amt_credit"])
          .select("amt_annuity", (0.05 * F.col("amt_credit")).alias("p")))
    return metrics.regression_report(df, "amt_annuity", "p")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of 1 - ext_source_2 for default, ties counting half."""
    df = (_train(spark, data_dir).where(F.col("ext_source_2").isNotNull())
          .select("target", (1 - F.col("ext_source_2")).alias("score")))
    return metrics.roc_auc(df, "target", "score")


def _note_heads(spark, data_dir):
    shapes = load_table(spark, data_dir, "shape_labels").where(F.col("task") == "notes")
    predicted = F.when(F.col("area") >= 0, F.least(F.lit(4), F.floor("area").cast("int")).cast("string"))
    return shapes.select(F.col("labels").alias("actual"), predicted.alias("predicted"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note-head label confusion of the area stand-in, with per-actual error rates."""
    return metrics.confusion_matrix(_note_heads(spark, data_dir), "actual", "predicted")


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of note-head shapes predicted correctly per label and overall."""
    return metrics.per_class_accuracy(_note_heads(spark, data_dir), "actual", "predicted")


def residual_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """prediction - target residuals of the annuity estimate, as a new numeric feature."""
    df = _train(spark, data_dir).select("sk_id_curr", "amt_annuity", (0.05 * F.col("amt_credit")).alias("p"))
    return metrics.add_residuals(df, "amt_annuity", "p").select("sk_id_curr", "residuals")


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard and soft votes of three stand-in members p_k = 1 - ext_source_k (0.5 when missing)."""
    df = _train(spark, data_dir)
    probs = [F.coalesce(1 - F.col(f"ext_source_{k}"), F.lit(0.5)).alias(f"p{k}") for k in (1, 2, 3)]
    voted = metrics.voting(df.select("sk_id_curr", *probs), ["p1", "p2", "p3"])
    return voted.select("sk_id_curr", "hard", "soft", "soft_prediction")


# Reference SQL (DuckDB dialect); tests compare the jobs above with these.

CLASSIFICATION_METRICS_SQL = """
WITH s AS (SELECT target AS y, 1 - ext_source_3 AS p, CAST(1 - ext_source_3 > 0.6 AS INT) AS yhat
           FROM application_train WHERE ext_source_3 IS NOT NULL),
c AS (SELECT count(*) n, count(*) FILTER (WHERE y = yhat) ok, count(*) FILTER (WHERE y = 1 AND yhat = 1) tp,
             count(*) FILTER (WHERE y = 0 AND yhat = 1) fp, count(*) FILTER (WHERE y = 1 AND yhat = 0) fn,
             avg(CASE WHEN y = 1 THEN ln(least(greatest(p, 1e-15), 1 - 1e-15))
                      ELSE ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END) AS nll FROM s),
m AS (SELECT n, ok / n AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS "precision",
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall, nll FROM c)
SELECT CAST(n AS BIGINT) AS n, accuracy, "precision", recall,
       CASE WHEN "precision" + recall > 0 THEN 2 * "precision" * recall / ("precision" + recall) ELSE 0 END AS f1,
       nll AS neg_log_loss
FROM m
"""

REGRESSION_METRICS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n, -sqrt(avg(pow(0.05 * amt_credit - amt_annuity, 2))) AS neg_rmse,
       -avg(abs(0.05 * amt_credit - amt_annuity)) AS neg_mae,
       -avg(pow(ln(1 + 0.05 * amt_credit) - ln(1 + amt_annuity), 2)) AS neg_msle
FROM application_train WHERE amt_annuity IS NOT NULL AND amt_credit IS NOT NULL
"""

ROC_AUC_SQL = """
WITH s AS (SELECT target AS y, 1 - ext_source_2 AS s FROM application_train WHERE ext_source_2 IS NOT NULL),
pos AS (SELECT s FROM s WHERE y = 1), neg AS (SELECT s FROM s WHERE y <> 1),
pairs AS (SELECT sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0 END) AS w FROM pos, neg)
SELECT CAST((SELECT count(*) FROM pos) AS BIGINT) AS positives, CAST((SELECT count(*) FROM neg) AS BIGINT) AS negatives,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN (SELECT w FROM pairs) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
"""

_NOTE_HEADS = """
WITH h AS (SELECT labels AS actual,
                  CASE WHEN area >= 0 THEN CAST(least(4, CAST(floor(area) AS INT)) AS VARCHAR) END AS predicted
           FROM shape_labels WHERE task = 'notes')
"""

CONFUSION_MATRIX_SQL = _NOTE_HEADS + """,
l AS (SELECT actual AS v FROM h UNION SELECT predicted FROM h),
c AS (SELECT actual, predicted, count(*) AS n FROM h GROUP BY 1, 2),
g AS (SELECT a.v AS actual, p.v AS predicted, coalesce(c.n, 0) AS n
      FROM l a CROSS JOIN l p LEFT JOIN c ON c.actual IS NOT DISTINCT FROM a.v AND c.predicted IS NOT DISTINCT FROM p.v),
t AS (SELECT actual, sum(n) AS total FROM g GROUP BY 1)
SELECT g.actual, g.predicted, CAST(g.n AS BIGINT) AS "count",
       CASE WHEN g.actual = g.predicted THEN 0.0 WHEN t.total > 0 THEN g.n / t.total END AS error_rate
FROM g JOIN t ON g.actual IS NOT DISTINCT FROM t.actual
"""

PER_CLASS_ACCURACY_SQL = _NOTE_HEADS + """
SELECT actual, CAST(count(*) AS BIGINT) AS "rows",
       100.0 * avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS percent FROM h GROUP BY 1
UNION ALL
SELECT 'all', CAST(count(*) AS BIGINT), 100.0 * avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) FROM h
"""

RESIDUAL_FEATURE_SQL = """
SELECT sk_id_curr, 0.05 * amt_credit - amt_annuity AS residuals FROM application_train
"""

VOTING_ENSEMBLE_SQL = """
WITH p AS (SELECT sk_id_curr, coalesce(1 - ext_source_1, 0.5) p1, coalesce(1 - ext_source_2, 0.5) p2,
                  coalesce(1 - ext_source_3, 0.5) p3 FROM application_train)
SELECT sk_id_curr,
       CAST(CASE WHEN CAST(p1 > 0.5 AS INT) + CAST(p2 > 0.5 AS INT) + CAST(p3 > 0.5 AS INT) >= 2 THEN 1 ELSE 0 END AS INT)
         AS hard,
       (p1 + p2 + p3) / 3 AS soft, CAST(CASE WHEN (p1 + p2 + p3) / 3 > 0.5 THEN 1 ELSE 0 END AS INT) AS soft_prediction
FROM p
"""
