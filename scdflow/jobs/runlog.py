"""Jobs over the run log, with the SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scdflow.operators import runlog as R
from scdflow.sources import load_table


def _log(spark, d):
    return load_table(spark, d, "job_log")


def reject_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged stage runs that rejected rows."""
    return R.reject_alert(_log(spark, tables_dir))


REJECT_ALERT_SQL = """
SELECT job_name, batch_id, start_time, input_count, rejected_count,
       CASE WHEN input_count <> 0 THEN rejected_count / input_count END AS reject_share
FROM (SELECT DISTINCT * FROM job_log) WHERE rejected_count > 0
"""


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, durations and rows handled per stage and status."""
    return R.run_duration_stats(_log(spark, tables_dir))


_SECS = "(epoch_us(end_time) - epoch_us(start_time)) / 1000000.0"
RUN_DURATION_STATS_SQL = f"""
SELECT job_name, status, count(*) AS runs, sum(epoch_us(end_time) - epoch_us(start_time))::DOUBLE / 1e6 AS total_seconds,
       sum(epoch_us(end_time) - epoch_us(start_time))::DOUBLE / (count(*) * 1e6::DOUBLE) AS avg_seconds, max({_SECS}) AS max_seconds,
       sum(input_count)::BIGINT AS input_rows, sum(accepted_count)::BIGINT AS accepted_rows,
       sum(rejected_count)::BIGINT AS rejected_rows
FROM (SELECT DISTINCT * FROM job_log) GROUP BY job_name, status
"""


def stale_stage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose later stages went on after the bronze stage failed."""
    return R.stale_stage_runs(_log(spark, tables_dir))


STALE_STAGE_RUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_log)
SELECT f.batch_id, f.start_time AS failed_at, count(*) AS later_stages
FROM d f JOIN d s ON s.batch_id = f.batch_id AND s.job_name <> 'customer_bronze'
  AND s.status = 'SUCCESS' AND s.start_time >= f.end_time
WHERE f.job_name = 'customer_bronze' AND f.status = 'FAILED'
GROUP BY f.batch_id, f.start_time
"""


def duplicate_batch_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ids used by more than one run of a stage."""
    return R.duplicate_batch_ids(_log(spark, tables_dir))


DUPLICATE_BATCH_IDS_SQL = """
SELECT batch_id, job_name, count(*) AS rows, min(start_time) AS first_start, max(start_time) AS last_start
FROM (SELECT DISTINCT * FROM job_log) GROUP BY batch_id, job_name HAVING count(*) > 1
"""


def audit_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log rows that break the rules their counts and times must keep."""
    return R.audit_consistency_check(_log(spark, tables_dir))


AUDIT_CONSISTENCY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_log)
SELECT job_name, batch_id, start_time, 'END_BEFORE_START' AS rule FROM d WHERE end_time < start_time
UNION ALL SELECT job_name, batch_id, start_time, 'NEGATIVE_COUNT' FROM d
  WHERE input_count < 0 OR accepted_count < 0 OR rejected_count < 0
UNION ALL SELECT job_name, batch_id, start_time, 'BRONZE_MISMATCH' FROM d
  WHERE job_name = 'customer_bronze' AND status = 'SUCCESS' AND (accepted_count <> input_count OR rejected_count <> 0)
UNION ALL SELECT job_name, batch_id, start_time, 'HUB_OVERFLOW' FROM d
  WHERE job_name = 'customer_hub' AND accepted_count + rejected_count > input_count
UNION ALL SELECT job_name, batch_id, start_time, 'MART_OVERFLOW' FROM d
  WHERE job_name = 'customer_mart' AND accepted_count > input_count
UNION ALL SELECT job_name, batch_id, start_time, 'FAILED_WITH_COUNTS' FROM d
  WHERE status = 'FAILED' AND (input_count <> 0 OR accepted_count <> 0 OR rejected_count <> 0)
"""


def batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: stages run, time span, failures and completeness."""
    return R.batch_outcomes(_log(spark, tables_dir))


BATCH_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_log),
j AS (SELECT batch_id, job_name, min(start_time) AS first_start FROM d GROUP BY batch_id, job_name)
SELECT b.batch_id, s.stages, b.started, b.ended, b.any_failed, b.complete
FROM (SELECT batch_id, min(start_time) AS started, max(end_time) AS ended,
             bool_or(status = 'FAILED') AS any_failed,
             count(DISTINCT job_name) FILTER (WHERE status = 'SUCCESS' AND job_name IN
               ('customer_bronze', 'customer_hub', 'customer_scd2', 'customer_mart')) = 4 AS complete
      FROM d GROUP BY batch_id) b
JOIN (SELECT batch_id, list(job_name ORDER BY first_start, job_name) AS stages FROM j GROUP BY batch_id) s
  ON s.batch_id = b.batch_id
"""
