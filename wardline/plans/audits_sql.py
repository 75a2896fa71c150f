"""DuckDB SQL reference queries for ``audits``."""

from wardline.plans.common_sql import FEATURES, finite_or_null, contains_keyword

_ROW_ID_COLUMNS = {
    "apache_result": "resultid",
    "apache_vars": "patientunitstayid",
    "labs": "labid",
    "vitals": "vitalid",
}
_TABLES = ("patient", *_ROW_ID_COLUMNS)

ONE_RESULT_PER_STAY = """
SELECT patientunitstayid, resultid, actualicumortality, actualiculos, count(*) OVER stay AS copies
FROM apache_result WINDOW stay AS (PARTITION BY patientunitstayid) QUALIFY resultid = min(resultid) OVER stay
"""

RESULT_CONFLICTS = f"""
SELECT patientunitstayid, count(*) AS copies,
       count(DISTINCT (nullif(actualicumortality, ''), {finite_or_null("actualiculos")})) AS versions,
       min(resultid) AS first_resultid,
       count(DISTINCT {contains_keyword("actualicumortality", "expired")}) = 2 AS label_conflict
FROM apache_result WHERE patientunitstayid NOT NULL GROUP BY 1 HAVING versions > 1
"""

ALL_STAY_IDS = f"""
SELECT patientunitstayid, {", ".join(f"bool_or(source = '{name}') AS in_{name}" for name in _TABLES)}
FROM ({" UNION ALL ".join(f"SELECT patientunitstayid, '{name}' AS source FROM {name}" for name in _TABLES)})
WHERE patientunitstayid NOT NULL GROUP BY 1
"""

INPUT_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT {row_id}) AS repeated_rows,
           count(*) - count(patientunitstayid) AS null_key_rows,
           count(patientunitstayid) FILTER (patient.patientunitstayid IS NULL) AS orphan_rows,
           count(DISTINCT patientunitstayid) FILTER (patient.patientunitstayid IS NULL) AS orphan_stays,
           (SELECT count(*) FROM patient ANTI JOIN {name} USING (patientunitstayid)) AS stays_without_rows,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count(patientunitstayid) AS n FROM {name} GROUP BY patientunitstayid))
               AS max_rows_per_stay
    FROM {name} LEFT JOIN patient USING (patientunitstayid)
    """ for name, row_id in _ROW_ID_COLUMNS.items())

IMPLAUSIBLE_FEATURES = f"""
WITH {FEATURES}, ranges(feature, lowest, highest) AS (
    VALUES ('age', 0, 120), ('admissionheight', 100, 250), ('admissionweight', 25, 300),
           ('heartrate_mean', 20, 200), ('heartrate_max', 20, 250), ('systemicsystolic_mean', 30, 250),
           ('systemicsystolic_max', 30, 300), ('temperature_mean', 30, 44), ('temperature_max', 30, 44)
), cells AS (
    FROM (SELECT patientunitstayid, COLUMNS('^(age|admission.*|.*_mean|.*_max)$')::DOUBLE FROM features)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (patientunitstayid))))
)
SELECT patientunitstayid, feature, value,
       CASE WHEN feature = 'admissionheight' AND value BETWEEN 1 AND 2.5 THEN 'metres'
            WHEN feature = 'admissionheight' AND value * 2.54 BETWEEN 100 AND 250 THEN 'inches'
            WHEN feature LIKE 'temperature%' AND value BETWEEN 86 AND 111.2 THEN 'fahrenheit' END AS likely_unit,
       CASE likely_unit WHEN 'metres' THEN value * 100 WHEN 'inches' THEN value * 2.54
                        WHEN 'fahrenheit' THEN (value - 32) * 5 / 9 END AS converted
FROM cells JOIN ranges USING (feature) WHERE value NOT BETWEEN lowest AND highest
"""
