"""Reusable pieces of the reference SQL (DuckDB dialect) that states what the jobs return."""

# a date written exactly yyyy-MM-dd, as a date; NULL otherwise
def strict_date(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({expr} AS DATE) END)")


# date of the yyyy-MM-dd folder in a landing file path
def folder_date(expr: str = "file_name") -> str:
    return f"TRY_CAST(regexp_extract({expr}, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE)"


def cleansed(c: str) -> str:
    return f"NULLIF(trim({c}, ' '), '')"


# every feed row cleansed, with the reason it would be rejected
CLEANSED_FEED = f"""
SELECT {cleansed('customer_id')} AS customer_id, {cleansed('first_name')} AS first_name,
       {cleansed('last_name')} AS last_name, {cleansed('email')} AS email,
       {cleansed('phone')} AS phone, {cleansed('load_date')} AS load_date,
       file_name, arrived_at,
       CASE WHEN {cleansed('first_name')} IS NULL THEN 'NAME_MISSING'
            WHEN {cleansed('email')} IS NULL THEN 'EMAIL_MISSING'
            WHEN {cleansed('customer_id')} IS NULL THEN 'KEY_MISSING' END AS reject_reason
FROM customer_landing
"""

# the latest accepted feed row per key, with the count of the key's other accepted rows
UNIQUE_FEED = f"""
SELECT customer_id, first_name, last_name, email, phone, load_date, file_name, n - 1 AS duplicates
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC NULLS LAST,
             file_name DESC, first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST,
             phone NULLS LAST) AS r,
             count(*) OVER (PARTITION BY customer_id) AS n
      FROM ({CLEANSED_FEED}) WHERE reject_reason IS NULL)
WHERE r = 1
"""


def email_domain(expr: str = "email") -> str:
    return f"(CASE WHEN strpos({expr}, '@') > 0 THEN string_split({expr}, '@')[2] END)"
