"""DuckDB SQL reference queries for ``timed_features``."""

from wardline.plans.common_sql import LAB_COLUMNS, LAB_FLAGS, VITAL_COLUMNS, VITAL_STATS

POINT_IN_TIME_FEATURES = f"""
WITH requests AS (SELECT DISTINCT * FROM prediction_requests)
SELECT request_id, patientunitstayid, {LAB_COLUMNS}, {VITAL_COLUMNS}
FROM requests
LEFT JOIN (
    SELECT request_id, count(*) AS lab_count, {LAB_FLAGS}
    FROM requests JOIN labs USING (patientunitstayid) WHERE received_at <= requested_at GROUP BY 1
) USING (request_id)
LEFT JOIN (
    SELECT request_id, {VITAL_STATS}
    FROM requests JOIN vitals USING (patientunitstayid) WHERE received_at <= requested_at GROUP BY 1
) USING (request_id)
"""

FIRST_DAY_FEATURES = f"""
WITH starts AS (
    SELECT patientunitstayid, min(observed_at) AS first_observed_at
    FROM (FROM labs UNION ALL BY NAME FROM vitals) GROUP BY 1
)
SELECT patientunitstayid, first_observed_at, {LAB_COLUMNS}, {VITAL_COLUMNS}
FROM patient
LEFT JOIN starts USING (patientunitstayid)
LEFT JOIN (
    SELECT patientunitstayid, count(*) AS lab_count, {LAB_FLAGS} FROM labs JOIN starts USING (patientunitstayid)
    WHERE observed_at < first_observed_at + INTERVAL 24 HOURS GROUP BY 1
) USING (patientunitstayid)
LEFT JOIN (
    SELECT patientunitstayid, {VITAL_STATS} FROM vitals JOIN starts USING (patientunitstayid)
    WHERE observed_at < first_observed_at + INTERVAL 24 HOURS GROUP BY 1
) USING (patientunitstayid)
"""
