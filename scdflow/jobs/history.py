"""Jobs over the stored customer history, with the SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.jobs.params import DIFF_FROM, DIFF_TO, SNAPSHOT_DATE, TOP_CHANGED_K
from scdflow.jobs.sql import UNIQUE_FEED, email_domain, strict_date
from scdflow.operators import history as H
from scdflow.operators.mart import build_mart
from scdflow.operators.profiling import unique_business_key
from scdflow.operators.temporal import point_in_interval_join
from scdflow.functions import strict_iso_date
from scdflow.sources import load_table


def _hist(spark, d):
    return load_table(spark, d, "customer_history")


def point_in_time_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions valid on the snapshot date."""
    return H.point_in_time(_hist(spark, tables_dir), SNAPSHOT_DATE)


POINT_IN_TIME_SNAPSHOT_SQL = f"""
SELECT * FROM customer_history
WHERE effective_date <= DATE '{SNAPSHOT_DATE}' AND DATE '{SNAPSHOT_DATE}' < expiry_date
"""


def current_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current version per customer."""
    return H.current_per_key(_hist(spark, tables_dir))


CURRENT_PER_KEY_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC,
         load_timestamp DESC, first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST,
         phone NULLS LAST, load_date NULLS LAST, source_file NULLS LAST, batch_id NULLS LAST,
         expiry_date NULLS LAST, is_current NULLS LAST) AS r
  FROM customer_history WHERE is_current = 'Y' AND customer_id IS NOT NULL)
WHERE r = 1
"""


def change_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions opened and closed per day."""
    return H.change_counts_by_day(_hist(spark, tables_dir))


CHANGE_COUNTS_BY_DAY_SQL = """
SELECT day, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed FROM (
  SELECT effective_date AS day, 1 AS o, 0 AS c FROM customer_history
  UNION ALL SELECT expiry_date, 0, 1 FROM customer_history WHERE is_current = 'N')
GROUP BY day
"""


def top_changed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers with the most versions."""
    return H.top_changed(_hist(spark, tables_dir), TOP_CHANGED_K)


TOP_CHANGED_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY versions DESC, customer_id) AS INTEGER) AS rank,
       customer_id, versions, first_effective, last_effective
FROM (SELECT customer_id, count(*) AS versions, min(effective_date) AS first_effective,
             max(effective_date) AS last_effective
      FROM customer_history WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY versions DESC, customer_id LIMIT {TOP_CHANGED_K}
"""

_SEQ_ORDER = """effective_date, expiry_date, load_timestamp, first_name NULLS LAST,
  last_name NULLS LAST, email NULLS LAST, phone NULLS LAST, load_date NULLS LAST,
  source_file NULLS LAST, batch_id NULLS LAST, is_current NULLS LAST"""


def column_change_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, which tracked columns changed between consecutive versions."""
    return H.column_change_breakdown(_hist(spark, tables_dir))


COLUMN_CHANGE_BREAKDOWN_SQL = f"""
WITH s AS (
  SELECT effective_date, first_name, last_name, email, phone,
         lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl, lag(email) OVER w AS pe,
         lag(phone) OVER w AS pp, row_number() OVER w AS r
  FROM customer_history WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY {_SEQ_ORDER}))
SELECT strftime(effective_date, '%Y-%m') AS month, count(*) AS pairs,
       count(*) FILTER (WHERE first_name IS DISTINCT FROM pf) AS first_name_changes,
       count(*) FILTER (WHERE last_name IS DISTINCT FROM pl) AS last_name_changes,
       count(*) FILTER (WHERE email IS DISTINCT FROM pe) AS email_changes,
       count(*) FILTER (WHERE phone IS DISTINCT FROM pp) AS phone_changes
FROM s WHERE r > 1 GROUP BY 1
"""


def collapse_redundant_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back versions with equal tracked values merged into one."""
    return H.collapse_redundant_versions(_hist(spark, tables_dir))


COLLAPSE_REDUNDANT_VERSIONS_SQL = """
WITH s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN first_name IS NOT DISTINCT FROM lag(first_name) OVER w
               AND last_name IS NOT DISTINCT FROM lag(last_name) OVER w
               AND email IS NOT DISTINCT FROM lag(email) OVER w
               AND phone IS NOT DISTINCT FROM lag(phone) OVER w
               AND lag(expiry_date) OVER w = effective_date THEN 0 ELSE 1 END AS st
  FROM customer_history WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, expiry_date,
               first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST, phone NULLS LAST,
               load_date NULLS LAST, source_file NULLS LAST, load_timestamp NULLS LAST,
               batch_id NULLS LAST, is_current NULLS LAST)),
g AS (SELECT *, sum(st) OVER (PARTITION BY customer_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS grp
      FROM s),
m AS (SELECT *, last_value(expiry_date) OVER gw AS last_exp, last_value(is_current) OVER gw AS last_cur,
             row_number() OVER (PARTITION BY customer_id, grp ORDER BY pos) AS r
      FROM g WINDOW gw AS (PARTITION BY customer_id, grp ORDER BY pos
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT customer_id, first_name, last_name, email, phone, load_date, source_file, load_timestamp,
       batch_id, effective_date, last_exp AS expiry_date, last_cur AS is_current
FROM m WHERE r = 1
UNION ALL SELECT * FROM customer_history WHERE customer_id IS NULL
"""


def history_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps, gaps, empty or inverted intervals, flag mismatches, open-row anomalies."""
    return H.integrity_report(_hist(spark, tables_dir))


HISTORY_INTEGRITY_REPORT_SQL = """
WITH s AS (
  SELECT *, max(expiry_date) OVER (PARTITION BY customer_id ORDER BY effective_date, expiry_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM customer_history WHERE customer_id IS NOT NULL),
k AS (SELECT customer_id, count(*) FILTER (WHERE is_current = 'Y') AS o, count(*) AS n
      FROM customer_history WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, 'OVERLAP' AS finding, effective_date, CAST(1 AS BIGINT) AS rows FROM s WHERE effective_date < reach
UNION ALL SELECT customer_id, 'GAP', effective_date, 1 FROM s WHERE effective_date > reach
UNION ALL SELECT customer_id, 'EMPTY', effective_date, 1 FROM s WHERE effective_date = expiry_date
UNION ALL SELECT customer_id, 'INVERTED', effective_date, 1 FROM s WHERE expiry_date < effective_date
UNION ALL SELECT customer_id, 'FLAG_MISMATCH', effective_date, 1 FROM s
  WHERE (is_current = 'Y' AND expiry_date <> DATE '9999-12-31') OR (is_current = 'N' AND expiry_date = DATE '9999-12-31')
UNION ALL SELECT customer_id, 'MULTI_OPEN', NULL, o FROM k WHERE o > 1
UNION ALL SELECT customer_id, 'NO_OPEN', NULL, n FROM k WHERE o = 0
UNION ALL SELECT NULL, 'NULL_KEY', NULL, count(*) FROM customer_history WHERE customer_id IS NULL HAVING count(*) > 0
"""


def active_customers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a valid version on every day of the history."""
    return H.active_by_day(_hist(spark, tables_dir))


ACTIVE_CUSTOMERS_BY_DAY_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY)) AS DATE) AS day
           FROM customer_history)
SELECT d.day, count(DISTINCT h.customer_id) AS active_customers
FROM d LEFT JOIN customer_history h
  ON h.customer_id IS NOT NULL AND h.effective_date <= d.day AND d.day < h.expiry_date
GROUP BY d.day
"""


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers added, removed, changed or unchanged between two dates."""
    return H.snapshot_diff(_hist(spark, tables_dir), DIFF_FROM, DIFF_TO)


SNAPSHOT_DIFF_SQL = f"""
WITH v AS (
  SELECT customer_id, first_name, last_name, email, phone,
         (effective_date <= DATE '{DIFF_FROM}' AND DATE '{DIFF_FROM}' < expiry_date) AS v1,
         (effective_date <= DATE '{DIFF_TO}' AND DATE '{DIFF_TO}' < expiry_date) AS v2
  FROM customer_history WHERE customer_id IS NOT NULL),
k AS (SELECT customer_id, count(*) FILTER (WHERE v1) AS b, count(*) FILTER (WHERE v2) AS a
      FROM v GROUP BY customer_id HAVING count(*) FILTER (WHERE v1 OR v2) > 0),
x AS (SELECT DISTINCT customer_id FROM (
        (SELECT customer_id, first_name, last_name, email, phone FROM v WHERE v1
         EXCEPT SELECT customer_id, first_name, last_name, email, phone FROM v WHERE v2)
        UNION ALL
        (SELECT customer_id, first_name, last_name, email, phone FROM v WHERE v2
         EXCEPT SELECT customer_id, first_name, last_name, email, phone FROM v WHERE v1)))
SELECT k.customer_id,
       CASE WHEN b = 0 THEN 'ADDED' WHEN a = 0 THEN 'REMOVED'
            WHEN x.customer_id IS NOT NULL THEN 'CHANGED' ELSE 'SAME' END AS change_type,
       b AS rows_before, a AS rows_after
FROM k LEFT JOIN x ON x.customer_id = k.customer_id
"""


def domain_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers per email domain, as the mart shows them."""
    mart = build_mart(_hist(spark, tables_dir))
    per_key = mart.groupBy("email_domain", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("email_domain").agg(F.sum("n").cast("long").alias("rows"),
                                               F.count("customer_id").alias("customers"))


DOMAIN_DISTRIBUTION_SQL = f"""
SELECT {email_domain()} AS email_domain, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM customer_history WHERE is_current = 'Y' GROUP BY 1
"""


def feed_asof_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated feed row with the history version valid on its business date."""
    landing = load_table(spark, tables_dir, "customer_landing")
    points = (landing.select("customer_id", "file_name", strict_iso_date("load_date").alias("load_date"),
                             "phone", "email")
              .filter(F.col("customer_id").isNotNull() & F.col("load_date").isNotNull()))
    versions = _hist(spark, tables_dir).select(
        "customer_id", "effective_date", "expiry_date",
        F.col("phone").alias("hist_phone"), F.col("email").alias("hist_email"))
    j = point_in_interval_join(points, versions, "customer_id", "load_date")
    return j.select(
        "customer_id", "file_name", "load_date", "phone", "email",
        F.col("effective_date").alias("hist_effective_date"),
        F.col("expiry_date").alias("hist_expiry_date"), "hist_phone", "hist_email",
        F.when(F.col("effective_date").isNotNull(),
               ~F.col("phone").eqNullSafe(F.col("hist_phone"))).alias("phone_changed"))


FEED_ASOF_LOOKUP_SQL = f"""
WITH p AS (SELECT customer_id, file_name, {strict_date('load_date')} AS ld, phone, email
           FROM customer_landing)
SELECT p.customer_id, p.file_name, p.ld AS load_date, p.phone, p.email,
       h.effective_date AS hist_effective_date, h.expiry_date AS hist_expiry_date,
       h.phone AS hist_phone, h.email AS hist_email,
       CASE WHEN h.customer_id IS NOT NULL THEN p.phone IS DISTINCT FROM h.phone END AS phone_changed
FROM p LEFT JOIN customer_history h
  ON h.customer_id = p.customer_id AND h.effective_date <= p.ld AND p.ld < h.expiry_date
WHERE p.customer_id IS NOT NULL AND p.ld IS NOT NULL
"""


def feed_change_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of a safe merge: how each feed key would be treated."""
    feed = unique_business_key(load_table(spark, tables_dir, "customer_landing"))
    return H.classify_feed(feed, _hist(spark, tables_dir))


FEED_CHANGE_CLASSIFICATION_SQL = f"""
WITH u AS ({UNIQUE_FEED}),
h AS (SELECT customer_id, count(*) FILTER (WHERE is_current = 'Y') AS y
      FROM customer_history WHERE customer_id IS NOT NULL GROUP BY customer_id),
d AS (SELECT u.customer_id,
             bool_or(u.first_name IS DISTINCT FROM c.first_name) AS f,
             bool_or(u.last_name IS DISTINCT FROM c.last_name) AS l,
             bool_or(u.email IS DISTINCT FROM c.email) AS e,
             bool_or(u.phone IS DISTINCT FROM c.phone) AS p
      FROM u JOIN customer_history c ON c.customer_id = u.customer_id AND c.is_current = 'Y'
      GROUP BY u.customer_id)
SELECT u.customer_id,
       CASE WHEN h.y IS NULL THEN 'NEW' WHEN h.y = 0 THEN 'REOPEN'
            WHEN d.f OR d.l OR d.e OR d.p THEN 'CHANGED' ELSE 'UNCHANGED' END AS change_class,
       CASE WHEN h.y > 0 AND (d.f OR d.l OR d.e OR d.p)
            THEN list_filter([CASE WHEN d.f THEN 'first_name' END, CASE WHEN d.l THEN 'last_name' END,
                              CASE WHEN d.e THEN 'email' END, CASE WHEN d.p THEN 'phone' END],
                             lambda x: x IS NOT NULL)
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM u LEFT JOIN h ON h.customer_id = u.customer_id LEFT JOIN d ON d.customer_id = u.customer_id
"""


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each starting month are still active in every later month."""
    return H.cohorts(_hist(spark, tables_dir))


CUSTOMER_COHORTS_SQL = """
WITH h AS (SELECT * FROM customer_history WHERE customer_id IS NOT NULL),
started AS (SELECT customer_id, date_trunc('month', min(effective_date)) AS cohort FROM h GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(cohort) FROM started), (SELECT max(effective_date) FROM h), INTERVAL 1 MONTH)) AS m),
sizes AS (SELECT cohort, count(*) AS n FROM started GROUP BY 1),
active AS (SELECT cohort, m, count(DISTINCT customer_id) AS n FROM h JOIN started USING (customer_id)
           JOIN months ON effective_date <= last_day(m) AND last_day(m) < expiry_date GROUP BY 1, 2)
SELECT strftime(s.cohort, '%Y-%m') AS cohort, strftime(m, '%Y-%m') AS month, s.n AS cohort_size, coalesce(a.n, 0) AS active,
       coalesce(a.n, 0) / s.n AS active_share
FROM sizes s JOIN months ON m >= s.cohort LEFT JOIN active a USING (cohort, m)
"""
