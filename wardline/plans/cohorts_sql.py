"""DuckDB reference queries for ``cohorts``."""

from wardline.plans.common_sql import ACTUAL_LABEL, FEATURES, STAYS

COHORT_LOOKUP = f"WITH {FEATURES} SELECT * FROM features SEMI JOIN prediction_requests USING (patientunitstayid)"

FIRST_STAY_IDS = """
SELECT patientunitstayid, min(resultid) AS first_resultid
FROM (SELECT * FROM apache_result ORDER BY resultid LIMIT 50)
WHERE patientunitstayid NOT NULL GROUP BY 1
"""

COHORT_MANIFEST = """
SELECT cohort_id, list_sort(list_distinct(list(patient.patientunitstayid))) AS patient_ids,
       count(DISTINCT patient.patientunitstayid) AS patient_count,
       ['patient.csv', 'lab.csv', 'vitalPeriodic.csv', 'apachePatientResult.csv', 'apacheApsVar.csv']
           AS files_extracted
FROM prediction_requests LEFT JOIN patient USING (patientunitstayid) GROUP BY 1
"""

_COLUMN_COUNTS = {
    "patient": 5,
    "apache_result": 4,
    "apache_vars": 1,
    "labs": 6,
    "vitals": 7,
}

COHORT_EXTRACT_COUNTS = """
WITH cohort AS (SELECT * FROM patient SEMI JOIN prediction_requests USING (patientunitstayid))
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, {column_count}::BIGINT AS column_count,
           count(DISTINCT patientunitstayid) AS stay_count
    FROM {name} SEMI JOIN cohort USING (patientunitstayid)
    """ for name, column_count in _COLUMN_COUNTS.items()
)

BALANCED_COHORT_SAMPLE = f"""
WITH {STAYS}, eligible AS (SELECT * FROM stays WHERE actualicumortality NOT NULL)
SELECT patientunitstayid, {ACTUAL_LABEL} AS actual,
       row_number() OVER (PARTITION BY expired ORDER BY sha256('42:' || patientunitstayid), patientunitstayid)
           AS position
FROM eligible
QUALIFY position <= (SELECT least(count(*) FILTER (expired), count(*) FILTER (NOT expired)) FROM eligible)
"""
