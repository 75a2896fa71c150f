"""DuckDB SQL equivalents of the ``tables`` recipes."""

from wardline.plans.common_sql import (
    ACTUAL_LABEL,
    FEATURES,
    MEASURES,
    STAYS,
    VITAL_STATS,
    contains_keyword,
    number,
    round_two_places,
)


def _shape(table: str) -> str:
    column_count_sql = f"(SELECT count(*) FROM (DESCRIBE {table}))"
    return f"count(*) AS row_count, {column_count_sql} AS column_count, count(*) = 0 AS is_empty FROM {table}"


TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_shape(name)}"
    for name in ("patient", "apache_result", "apache_vars", "labs", "vitals")
)
VITALS_SHAPE = f"SELECT {_shape('vitals')}"
LAB_COLUMNS = """
SELECT column_name, (row_number() OVER ())::INT AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
           AS data_type,
       (SELECT count(*) FROM labs) AS row_count
FROM (DESCRIBE labs)
"""
FIRST_PATIENTS = """
SELECT (row_number() OVER (ORDER BY patientunitstayid))::INT AS position, * FROM patient QUALIFY position <= 50
"""
FIRST_REQUESTED_STAYS = """
SELECT DISTINCT patientunitstayid FROM (FROM prediction_requests ORDER BY requested_at, request_id LIMIT 50)
WHERE patientunitstayid NOT NULL
"""
MONITORED_STAYS = (
    "SELECT DISTINCT patientunitstayid FROM vitals WHERE patientunitstayid NOT NULL"
)
SELECTED_VITALS = "SELECT patientunitstayid, temperature, heartrate FROM vitals"
NUMERIC_VITALS = f"SELECT vitalid, {', '.join(f'{number(name)} AS {name}' for name in MEASURES)} FROM vitals"
FIRST_RESULTS = "FROM apache_result QUALIFY resultid = min(resultid) OVER (PARTITION BY patientunitstayid)"
UNIQUE_REQUESTS = "SELECT DISTINCT * FROM prediction_requests"
FLAGGED_RESULTS = f"""
SELECT resultid, actualicumortality, {contains_keyword("actualicumortality", "expired")} AS expired FROM apache_result
"""
ADMISSIONS = f"WITH {STAYS} SELECT * EXCLUDE (expired) FROM stays"
BLINDED_ADMISSIONS = f"WITH {STAYS} SELECT * EXCLUDE (actualicumortality, actualiculos, expired) FROM stays"
STAY_LABELS = (
    f"WITH {STAYS} SELECT patientunitstayid, {ACTUAL_LABEL} AS actual FROM stays"
)
REQUEST_LABELS = f"""
WITH {STAYS}
SELECT request_id, patientunitstayid, {ACTUAL_LABEL} AS actual
FROM prediction_requests LEFT JOIN stays USING (patientunitstayid)
"""
LABS_PER_ID = "SELECT patientunitstayid, count(*) AS lab_count FROM labs WHERE patientunitstayid NOT NULL GROUP BY 1"
LABS_PER_PATIENT = f"FROM patient LEFT JOIN ({LABS_PER_ID}) USING (patientunitstayid)"
CRITICAL_LAB_FLAGS = (
    f"WITH {FEATURES} SELECT patientunitstayid, COLUMNS('^has_') FROM features"
)
VITALS_STATS = f"SELECT patientunitstayid, {VITAL_STATS} FROM vitals WHERE patientunitstayid NOT NULL GROUP BY 1"
TEMPERATURE_REPORT = f"""
SELECT patientunitstayid, {round_two_places("avg(degrees)")} AS temperature_mean,
       {round_two_places("max(degrees)")} AS temperature_max
FROM (SELECT *, {number("temperature")} AS degrees FROM vitals)
WHERE patientunitstayid NOT NULL AND temperature NOT NULL GROUP BY 1
"""
