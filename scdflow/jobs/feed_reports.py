"""Jobs profiling the landing feed, with the SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.jobs.params import TOP_FEED_KEYS_K
from scdflow.jobs.sql import CLEANSED_FEED, UNIQUE_FEED, cleansed, folder_date, strict_date
from scdflow.operators import profiling as P
from scdflow.sources import load_table


def _landing(spark, d):
    return load_table(spark, d, "customer_landing")


def cleanse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row cleansed and marked with why it would be rejected."""
    return P.cleanse_feed(_landing(spark, tables_dir))


CLEANSE_FEED_SQL = CLEANSED_FEED


def unique_business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted row per key and how many rows it replaces."""
    return P.unique_business_key(_landing(spark, tables_dir))


UNIQUE_BUSINESS_KEY_SQL = UNIQUE_FEED


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed rows with their number of copies."""
    return P.dedup_rows(_landing(spark, tables_dir))


DEDUP_ROWS_SQL = "SELECT *, count(*) AS copies FROM customer_landing GROUP BY ALL"


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows dated before the file that delivered them."""
    return P.late_arrivals(_landing(spark, tables_dir))


LATE_ARRIVALS_SQL = f"""
SELECT customer_id, file_name, ld AS load_date, fd AS file_date, CAST(fd - ld AS INTEGER) AS lag_days
FROM (SELECT customer_id, file_name, {strict_date("trim(load_date, ' ')")} AS ld,
             {folder_date()} AS fd FROM customer_landing)
WHERE ld < fd
"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that arrived more than a day after their file date."""
    return P.late_files(_landing(spark, tables_dir))


LATE_FILES_SQL = f"""
SELECT file_name, fd AS file_date, arrived_at,
       (epoch_us(arrived_at) - epoch_us(CAST(fd AS TIMESTAMP))) / 3600000000.0 AS delay_hours, rows
FROM (SELECT file_name, {folder_date()} AS fd, min(arrived_at) AS arrived_at, count(*) AS rows
      FROM customer_landing GROUP BY file_name)
WHERE epoch_us(arrived_at) > epoch_us(CAST(fd + INTERVAL 1 DAY AS TIMESTAMP))
"""


def feed_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose feed volume departs sharply from the preceding four weeks."""
    return P.feed_volume_anomalies(_landing(spark, tables_dir))


FEED_VOLUME_ANOMALIES_SQL = f"""
WITH v AS (SELECT {folder_date()} AS file_date, count(*) AS rows FROM customer_landing
           WHERE {folder_date()} IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE) AS file_date FROM v),
x AS (SELECT d.file_date, CAST(coalesce(v.rows, 0) AS BIGINT) AS rows FROM d LEFT JOIN v USING (file_date)),
s AS (SELECT file_date, rows,
             avg(rows) OVER w AS mean_prev, stddev_pop(rows) OVER w AS std_prev,
             row_number() OVER (ORDER BY file_date) - 1 AS earlier
      FROM x WINDOW w AS (ORDER BY file_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT file_date, rows, mean_prev, std_prev, abs(rows - mean_prev) > 3 * std_prev AS is_anomaly
FROM s WHERE earlier >= 7
"""


def top_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw keys holding the most feed rows."""
    return P.top_feed_keys(_landing(spark, tables_dir), TOP_FEED_KEYS_K)


TOP_FEED_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_id NULLS LAST) AS INTEGER) AS rank,
       customer_id, rows, rows / (SELECT count(*) FROM customer_landing) AS share
FROM (SELECT customer_id, count(*) AS rows FROM customer_landing GROUP BY customer_id)
ORDER BY rows DESC, customer_id NULLS LAST LIMIT {TOP_FEED_KEYS_K}
"""

_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "load_date")
_UNPIVOT = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM customer_landing"
                              for c in _COLUMNS)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, blanks, padding, distinct values, longest value and non-ASCII values per column."""
    return P.column_profile(_landing(spark, tables_dir))


COLUMN_PROFILE_SQL = f"""
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(value, ' ') = '') AS blanks,
       count(*) FILTER (WHERE value <> trim(value, ' ')) AS padded,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE regexp_matches(value, '[^\\x00-\\x7F]')) AS non_ascii
FROM ({_UNPIVOT}) GROUP BY column_name
"""


def residual_whitespace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace left after trimming spaces, per column and kind."""
    return P.residual_whitespace(_landing(spark, tables_dir))


RESIDUAL_WHITESPACE_REPORT_SQL = f"""
WITH u AS ({_UNPIVOT}),
k AS (SELECT column_name, value, 'TAB' AS kind FROM u WHERE strpos(value, chr(9)) > 0
      UNION ALL SELECT column_name, value, 'NBSP' FROM u WHERE strpos(value, chr(160)) > 0
      UNION ALL SELECT column_name, value, 'LINE_BREAK' FROM u
        WHERE strpos(value, chr(10)) > 0 OR strpos(value, chr(13)) > 0
      UNION ALL SELECT column_name, value, 'OTHER_SPACE' FROM u
        WHERE regexp_matches(value, '[\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]'))
SELECT column_name, kind, count(*) AS rows, min(value) AS example FROM k GROUP BY column_name, kind
"""


def key_variant_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys written in several ways that stand for one number."""
    return P.key_variant_collisions(_landing(spark, tables_dir))


_T = "trim(customer_id, ' ')"
KEY_VARIANT_COLLISIONS_SQL = f"""
SELECT normal_key, list_sort(list(DISTINCT customer_id)) AS variants, count(*) AS rows
FROM (SELECT customer_id,
             CASE WHEN regexp_full_match({_T}, '[0-9]+')
                  THEN CASE WHEN ltrim({_T}, '0') = '' THEN '0' ELSE ltrim({_T}, '0') END
                  ELSE {_T} END AS normal_key
      FROM customer_landing WHERE customer_id IS NOT NULL)
GROUP BY normal_key HAVING count(DISTINCT customer_id) >= 2
"""


def invalid_email_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed emails that break the shape the mart's domain split relies on."""
    return P.invalid_email_report(_landing(spark, tables_dir))


INVALID_EMAIL_REPORT_SQL = """
WITH e AS (SELECT trim(email, ' ') AS e FROM customer_landing
           WHERE email IS NOT NULL AND trim(email, ' ') <> ''),
i AS (SELECT e, 'NO_AT' AS issue FROM e WHERE strpos(e, '@') = 0
      UNION ALL SELECT e, 'MULTI_AT' FROM e WHERE length(e) - length(replace(e, '@', '')) > 1
      UNION ALL SELECT e, 'EMPTY_LOCAL' FROM e WHERE starts_with(e, '@')
      UNION ALL SELECT e, 'EMPTY_DOMAIN' FROM e WHERE ends_with(e, '@'))
SELECT issue, count(*) AS rows, count(DISTINCT e) AS distinct_emails FROM i GROUP BY issue
"""


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: exact repeats and rows shared with other files."""
    return P.duplicate_rows_report(_landing(spark, tables_dir))


DUPLICATE_ROWS_REPORT_SQL = """
WITH t AS (SELECT file_name, customer_id, first_name, last_name, email, phone, load_date, count(*) AS n
           FROM customer_landing GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY customer_id, first_name, last_name, email, phone, load_date) AS files
      FROM t)
SELECT file_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE files > 1) AS shared_rows
FROM s GROUP BY file_name
"""


def conflicting_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys one landing file gives several versions of."""
    return P.conflicting_feed_keys(_landing(spark, tables_dir))


CONFLICTING_FEED_KEYS_SQL = f"""
SELECT file_name, customer_id, count(*) AS variants, sum(n)::BIGINT AS rows
FROM (SELECT file_name, customer_id, first_name, last_name, email, phone, count(*) AS n
      FROM ({CLEANSED_FEED}) WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY file_name, customer_id HAVING count(*) > 1
"""


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per file date and reason under the safe rules."""
    return P.reject_summary(_landing(spark, tables_dir))


REJECT_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, first_name, last_name, email, phone, load_date,
                  file_name, reject_reason FROM ({CLEANSED_FEED})),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC NULLS LAST,
             file_name DESC, first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST,
             phone NULLS LAST) AS rn
      FROM c WHERE reject_reason IS NULL),
j AS (SELECT file_name, reject_reason FROM c WHERE reject_reason IS NOT NULL
      UNION ALL SELECT file_name, 'DUPLICATE_KEY' FROM r WHERE rn > 1)
SELECT {folder_date()} AS file_date, reject_reason, count(*) AS rows FROM j GROUP BY 1, 2
"""


def reject_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each landing file's rows that fail the row-level checks."""
    return P.reject_rate_by_file(_landing(spark, tables_dir))


REJECT_RATE_BY_FILE_SQL = f"""
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) / count(*) AS reject_rate
FROM ({CLEANSED_FEED}) GROUP BY file_name
"""
