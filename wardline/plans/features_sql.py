"""DuckDB reference queries for ``features``."""

from wardline.plans.common_sql import FEATURES

FEATURE_TABLE = f"WITH {FEATURES} SELECT * FROM features"

PUBLISHED_SCHEMA = f"""
SELECT column_name, (row_number() OVER ())::INT AS position,
       replace(lower(column_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM patient) AS row_count
FROM (DESCRIBE {FEATURE_TABLE})
"""

FEATURE_HEAD = f"""
WITH {FEATURES}
SELECT (row_number() OVER (ORDER BY patientunitstayid))::INT AS position, * FROM features QUALIFY position <= 50
"""

FEATURE_PROFILE = f"""
WITH {FEATURES}, numbers AS (
    SELECT COLUMNS(* EXCLUDE (patientunitstayid, gender, actualicumortality))::DOUBLE,
           length(gender)::DOUBLE AS gender, length(actualicumortality)::DOUBLE AS actualicumortality
    FROM features
), cells AS (
    SELECT *, CASE WHEN column_name NOT IN ('gender', 'actualicumortality') THEN cell END AS measured
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cell) AS filled_count, count(*) - count(cell) AS null_count,
       min(measured) AS min_value, max(measured) AS max_value, avg(measured) AS mean_value
FROM cells GROUP BY 1
"""

LEAK_FREE_RECORDS = f"WITH {FEATURES} SELECT * EXCLUDE (actualicumortality, actualiculos, expired) FROM features"
