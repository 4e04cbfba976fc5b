"""Evaluation reports over scored hold-out customers (``model_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnstar import spec
from churnstar.operators import metrics
from churnstar.sources.tables import read_table


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores").select(
        "model_name", "customerID", "label", "probability")


def confusion_matrix(spark: SparkSession, folder: str,
                     threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    return metrics.confusion_matrix(scores(spark, folder), threshold)


def classification_report(spark: SparkSession, folder: str,
                          threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    return metrics.classification_report(scores(spark, folder), threshold)


def binary_metrics_at_threshold(spark: SparkSession, folder: str,
                                threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    return metrics.binary_metrics(scores(spark, folder), threshold)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_sweep(scores(spark, folder))


def choose_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.choose_threshold(metrics.threshold_sweep(scores(spark, folder)))


def apply_threshold(spark: SparkSession, folder: str,
                    threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    return metrics.apply_threshold(scores(spark, folder), threshold).select(
        "model_name", "customerID", "probability", "churn", "verdict", "probability_text")


def model_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.model_comparison(scores(spark, folder))


# Reference SQL at threshold 0.25: what each report returns over model_scores.

_COUNTS = """counts AS (
  SELECT model_name,
    count_if(label = 1 AND probability >= 0.25) AS tp, count_if(label <> 1 AND probability >= 0.25) AS fp,
    count_if(label = 1 AND probability < 0.25) AS fn, count_if(label <> 1 AND probability < 0.25) AS tn
  FROM model_scores GROUP BY model_name)"""


def _div(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / NULLIF({b}, 0), 0.0)"


CONFUSION_MATRIX_SQL = f"""WITH {_COUNTS}
SELECT model_name, 0 AS actual, 0 AS predicted, tn AS row_count FROM counts UNION ALL
SELECT model_name, 0, 1, fp FROM counts UNION ALL
SELECT model_name, 1, 0, fn FROM counts UNION ALL
SELECT model_name, 1, 1, tp FROM counts"""

BINARY_METRICS_AT_THRESHOLD_SQL = f"""WITH {_COUNTS},
m AS (SELECT model_name, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall
      FROM counts)
SELECT model_name, precision, recall, {_div('2 * precision * recall', 'precision + recall')} AS f1
FROM m"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_COUNTS},
c AS (SELECT model_name, tp, fp, fn, tn, tp + fp + fn + tn AS total,
        {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
        {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1 FROM counts),
d AS (SELECT *, {_div('2 * p0 * r0', 'p0 + r0')} AS f0, {_div('2 * p1 * r1', 'p1 + r1')} AS f1,
        tn + fp AS s0, tp + fn AS s1 FROM c)
SELECT model_name, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM d
UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM d
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, {_div('tp + tn', 'total')}, total FROM d
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM d
UNION ALL SELECT model_name, 'weighted avg',
  (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total, (f0 * s0 + f1 * s1) / total, total
FROM d"""

THRESHOLD_SWEEP_SQL = """WITH t AS (SELECT i / 100 AS threshold FROM range(1, 90) r(i)),
c AS (
  SELECT s.model_name, t.threshold,
    count_if(s.label = 1 AND s.probability >= t.threshold) AS tp,
    count_if(s.label <> 1 AND s.probability >= t.threshold) AS fp,
    count_if(s.label = 1) AS positives
  FROM model_scores s, t GROUP BY s.model_name, t.threshold),
m AS (SELECT model_name, threshold,
        coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0.0) AS precision,
        coalesce(CAST(tp AS DOUBLE) / NULLIF(positives, 0), 0.0) AS recall FROM c)
SELECT model_name, threshold, precision, recall,
       coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0.0) AS f1
FROM m"""

CHOOSE_THRESHOLD_SQL = f"""WITH sweep AS ({THRESHOLD_SWEEP_SQL})
SELECT model_name, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) AS rn
  FROM sweep) WHERE rn = 1"""

APPLY_THRESHOLD_SQL = """
SELECT model_name, customerID, probability, probability >= 0.25 AS churn,
       CASE WHEN probability >= 0.25 THEN 'Churn' ELSE 'Stay' END AS verdict,
       printf('%.2f', probability) AS probability_text
FROM model_scores"""

MODEL_COMPARISON_REPORT_SQL = f"""WITH {_COUNTS},
h AS (SELECT model_name, probability, count_if(label = 1) AS pos, count_if(label <> 1) AS neg
      FROM model_scores GROUP BY model_name, probability),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY probability
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before FROM h),
a AS (SELECT model_name,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (neg_before + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
      FROM r GROUP BY model_name),
acc AS (SELECT model_name, avg(CAST(CAST(probability > 0.5 AS INTEGER) = label AS INTEGER)) AS accuracy_default
        FROM model_scores GROUP BY model_name),
m AS (SELECT model_name, {_div('tp', 'tp + fp')} AS precision_25, {_div('tp', 'tp + fn')} AS recall_25
      FROM counts)
SELECT a.model_name, auc, accuracy_default, precision_25, recall_25,
       {_div('2 * precision_25 * recall_25', 'precision_25 + recall_25')} AS f1_25,
       CAST(rank() OVER (ORDER BY auc DESC NULLS LAST) AS INTEGER) AS rank
FROM a JOIN acc USING (model_name) JOIN m USING (model_name)"""
