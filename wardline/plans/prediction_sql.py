"""DuckDB SQL reference queries for ``prediction`` with the offline rule-based model."""

from wardline.plans.common_sql import ACTUAL_LABEL, FEATURES, field, number
from wardline.plans.payloads_sql import REQUESTED_RECORDS

RISK_FACTORS = """list_filter([
    CASE WHEN age >= 75 THEN 'age' END, CASE WHEN has_lactate THEN 'has_lactate' END,
    CASE WHEN heartrate_max >= 130 THEN 'heartrate_max' END
], lambda sign: sign NOT NULL)"""
PREDICTION_RULE = (
    f"CASE WHEN len({RISK_FACTORS}) >= 2 THEN 'EXPIRED' ELSE 'SURVIVED' END"
)

SCORED_REQUESTS = f"""
WITH {FEATURES}
SELECT request_id, patientunitstayid, CASE WHEN expired IS NULL THEN 'UNKNOWN' ELSE {PREDICTION_RULE} END AS predicted,
       {ACTUAL_LABEL} AS actual, predicted = actual AS correct, coalesce(array_to_string({RISK_FACTORS}, ', '), '') AS key_factors
FROM (SELECT DISTINCT * FROM prediction_requests) LEFT JOIN features USING (patientunitstayid)
"""


def _field_as_text(name: str) -> str:
    return f"({field('record', name)} ->> '$')"


SCORED_PAYLOADS = f"""
WITH {REQUESTED_RECORDS}
SELECT payload_id, CASE WHEN record IS NULL THEN 'UNKNOWN' ELSE {PREDICTION_RULE} END AS predicted,
       actual, predicted = actual AS correct
FROM (
    SELECT *, {number(_field_as_text("age"))} AS age, lower({_field_as_text("has_lactate")}) = 'true' AS has_lactate,
           {number(_field_as_text("heartrate_max"))} AS heartrate_max
    FROM asked
)
"""
