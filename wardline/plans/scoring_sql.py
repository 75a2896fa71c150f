"""DuckDB SQL reference queries for ``scoring``."""

from wardline.plans.common_sql import ACTUAL_LABEL, RESPONSES, STAYS, ascii_lower

SCORED = f"""{RESPONSES}, {STAYS}, scored AS (
    SELECT *, {ACTUAL_LABEL} AS actual, predicted IS NOT DISTINCT FROM actual AS correct
    FROM replies LEFT JOIN stays USING (patientunitstayid)
)"""

RESPONSE_SCORING = f"WITH {SCORED} SELECT reply_id, model, patientunitstayid, predicted, actual, correct FROM scored"

SCORE_CONFUSION = f"""
WITH {SCORED}
SELECT model, actual, predicted, count(*) AS replies,
       count(*) / sum(count(*)) OVER (PARTITION BY model, actual) AS share
FROM scored GROUP BY 1, 2, 3
"""

MODEL_ACCURACY = f"""
WITH {SCORED}
SELECT model, count(*) AS answers, count(*) FILTER (actual = 'UNKNOWN') AS unknown_truth,
       avg(correct::INT) FILTER (actual != 'UNKNOWN') AS accuracy,
       avg(correct::INT) FILTER (actual = 'EXPIRED') AS sensitivity,
       avg(correct::INT) FILTER (actual = 'SURVIVED') AS specificity
FROM (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY request_id, model ORDER BY replied_at DESC, reply_id DESC) = 1
)
GROUP BY 1
"""

ACCURACY_BY_SUBGROUP = f"""
WITH {SCORED}
SELECT model,
       CASE {ascii_lower("trim(gender, ' ')")} WHEN 'female' THEN 'female' WHEN 'male' THEN 'male' ELSE 'other' END
           AS gender_group,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 80 THEN '80_plus' WHEN age >= 65 THEN '65_to_79'
            WHEN age >= 45 THEN '45_to_64' ELSE 'under_45' END AS age_band,
       count(*) AS replies, avg(correct::INT) AS accuracy, any_value(of_model) AS overall_accuracy
FROM (SELECT *, avg(correct::INT) OVER (PARTITION BY model) AS of_model FROM scored WHERE actual != 'UNKNOWN')
GROUP BY 1, 2, 3
"""
