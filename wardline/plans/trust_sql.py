"""DuckDB SQL reference query for the key factor fact check."""

from wardline.plans.common_sql import FEATURES, RESPONSES, ascii_lower

CHECKED_CLAIMS = f"""
WITH {FEATURES}, {RESPONSES}, claims AS (
    SELECT model, key_factors,
           unnest(['lactate was measured', 'no lactate ordered', 'peak pulse ≥ 130', 'temperature above 38.5 °C'])
               AS phrase,
           unnest([has_lactate, NOT has_lactate, heartrate_max >= 130, temperature_max > 38.5]) AS holds
    FROM replies LEFT JOIN features USING (patientunitstayid)
)
SELECT model, phrase, count(*) AS replies, count(*) FILTER (holds) AS supported,
       count(*) FILTER (NOT holds) AS contradicted, count(*) FILTER (holds IS NULL) AS unverifiable
FROM claims WHERE len([1 FOR factor IN key_factors IF contains({ascii_lower("factor")}, {ascii_lower("phrase")})]) > 0
GROUP BY 1, 2
"""
