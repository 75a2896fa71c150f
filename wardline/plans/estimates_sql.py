"""DuckDB reference queries for the exact values that ``estimates`` approximates."""

STAYS_PER_LAB = """
SELECT labname, count(*) AS row_count, count(DISTINCT patientunitstayid) AS approx_stays
FROM labs WHERE labname NOT NULL GROUP BY 1
"""

HEAVY_STAYS = """
SELECT table_name, patientunitstayid, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS total_rows
FROM (SELECT 'labs' AS table_name, patientunitstayid FROM labs UNION ALL SELECT 'vitals', patientunitstayid FROM vitals)
WHERE patientunitstayid NOT NULL GROUP BY 1, 2 QUALIFY approx_rows * 1000 >= total_rows
"""
