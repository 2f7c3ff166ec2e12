"""Streaming versions of the beam-statistics, balance-rollup and label-ingest jobs.

Each job watches the files of one table in a landing folder (``<table>.parquet`` and any later
``<table>-*.parquet``), runs until everything that has arrived is processed, and returns the
result table. Rerunning with the same checkpoint folder processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.session import output_dir
from featurelab.sources.tables import load_table
from featurelab.streaming import jobs


def arriving_files(data_dir: str, table: str) -> str:
    """Glob of a table's files: the first file ``<table>.parquet`` and later ``<table>-*.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}[.-]*parquet"


def run_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run beam statistics maintained from a stream of hit files."""
    base = output_dir(spark, "run_statistics_stream")
    jobs.stream_run_statistics(spark, arriving_files(data_dir, "particle_hits"), f"{base}/stats", f"{base}/checkpoint")
    return jobs.read_run_statistics(spark, load_table(spark, data_dir, "particle_runs"), f"{base}/stats")


def bureau_balance_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-credit month range, arrears and closure, upserted as balance rows stream in."""
    base = output_dir(spark, "bureau_balance_stream")
    jobs.stream_balance_rollup(spark, arriving_files(data_dir, "bureau_balance"), f"{base}/rollup", f"{base}/checkpoint")
    return jobs.read_balance_rollup(spark, f"{base}/rollup")


def shape_label_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled shapes appended to the training table when their label is valid for the task."""
    base = output_dir(spark, "shape_label_ingest")
    jobs.stream_label_ingest(spark, arriving_files(data_dir, "shape_labels"), f"{base}/tables", f"{base}/checkpoint")
    return jobs.read_training_labels(spark, f"{base}/tables")


BUREAU_BALANCE_STREAM_ROLLUP_SQL = """
SELECT sk_id_bureau, CAST(count(*) AS BIGINT) AS "rows", min(months_balance) AS earliest_month,
       max(months_balance) AS latest_month,
       max(CASE WHEN status IN ('0', '1', '2', '3', '4', '5') THEN CAST(status AS INT) END) AS worst_arrears,
       bool_or(status = 'C') AS closed
FROM bureau_balance GROUP BY 1
"""

SHAPE_LABEL_INGEST_SQL = """
SELECT * FROM shape_labels
WHERE (task = 'notes' AND labels IN ('0', '1', '2', '3', '4'))
   OR (task = 'accidentals' AND labels IN ('s', 'f', 'n', 'm', 'b', 't', 'd', 'r', 'z'))
   OR (task IN ('cleaning', 'filling') AND labels IN ('y', 'n'))
"""

RUN_STATISTICS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT run_id, particle_id, t, g FROM particle_hits),
s AS (SELECT run_id, count(*) AS hits, stddev_samp(t) * 1e15 AS time_std, avg(g) AS g_mean,
             stddev_samp(g) AS g_sd FROM d GROUP BY 1)
SELECT r.run_id, r.charge, r.gun_amp, r.gun_phase, r.linac_amp, r.linac_phase, CAST(coalesce(s.hits, 0) AS BIGINT) AS hits,
       s.time_std, s.g_mean, CASE WHEN s.g_mean <> 0 THEN s.g_sd / s.g_mean * 100 END AS g_std
FROM particle_runs r LEFT JOIN s USING (run_id)
"""
