"""DuckDB SQL reference queries for ``measurements``."""

from wardline.plans.common_sql import (
    KEYWORDS,
    MEASURES,
    STAYS,
    ascii_lower,
    number,
    round_two_places,
)

_KEYWORDS = f"(SELECT unnest({list(KEYWORDS)}) AS keyword)"
_ROUNDED_STATS = ", ".join(
    f"{round_two_places(f'{function}({number(name)})')} AS {name}_{statistic}"
    for name in MEASURES
    for statistic, function in (("mean", "avg"), ("max", "max"))
)

VITALS_STATS_ROUNDED = f"SELECT patientunitstayid, {_ROUNDED_STATS} FROM vitals WHERE patientunitstayid NOT NULL GROUP BY 1"

EARLY_MORNING_DRAWS = """
SELECT labid, patientunitstayid, labname, observed_at FROM labs WHERE hour(observed_at) BETWEEN 4 AND 6
"""

CRITICAL_LAB_ROWS = f"""
SELECT labid, keyword, patientunitstayid, labname
FROM labs JOIN {_KEYWORDS} ON contains({ascii_lower("labname")}, keyword)
"""

CRITICAL_LAB_VALUES = f"""
SELECT patientunitstayid, labname, count(*) AS results, min(labresult) AS min_result, max(labresult) AS max_result,
       last(labresult ORDER BY observed_at NULLS FIRST, labid) AS last_result
FROM (SELECT DISTINCT * FROM labs)
WHERE patientunitstayid NOT NULL AND isfinite(labresult)
  AND regexp_matches({ascii_lower("labname")}, '{"|".join(KEYWORDS)}')
GROUP BY 1, 2
"""

MORTALITY_BY_LAB_FLAG = f"""
WITH {STAYS}, tests AS (SELECT DISTINCT keyword, patientunitstayid, true AS found FROM ({CRITICAL_LAB_ROWS}))
SELECT keyword, found NOT NULL AS tested, count(*) AS stays, count(*) FILTER (expired) AS deaths,
       avg(expired::INT) AS mortality, median(actualiculos) AS median_days
FROM (SELECT *, unnest({list(KEYWORDS)}) AS keyword FROM stays) LEFT JOIN tests USING (keyword, patientunitstayid)
GROUP BY 1, 2
"""
