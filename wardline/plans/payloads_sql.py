"""DuckDB SQL reference queries for ``payloads``."""

from wardline.plans.common_sql import (
    KEYWORDS,
    MEASURES,
    PAYLOADS,
    contains_keyword,
    typed_field,
)

_FIELDS = {
    "patientunitstayid": "BIGINT",
    "age": "BIGINT",
    "gender": "VARCHAR",
    "admissionheight": "DOUBLE",
    "admissionweight": "DOUBLE",
    "actualicumortality": "VARCHAR",
    "actualiculos": "DOUBLE",
    "lab_count": "BIGINT",
    **{f"has_{keyword}": "BOOLEAN" for keyword in KEYWORDS},
    **{
        f"{name}_{statistic}": "DOUBLE"
        for name in MEASURES
        for statistic in ("mean", "max")
    },
    "expired": "BOOLEAN",
}

PAYLOAD_RECORDS = f"""
WITH {PAYLOADS}
SELECT payload_id, position, {", ".join(f"{typed_field('record', *field_spec)} AS {field_spec[0]}" for field_spec in _FIELDS.items())}
FROM records
"""

PAYLOAD_CLASSIFICATION = rf"""
WITH {PAYLOADS}
SELECT payload_id,
       CASE WHEN held NOT NULL THEN 'records'
            WHEN regexp_replace(coalesce(payload, ''), '[ \t\r\n]', '', 'g') IN ('', '[]') THEN 'empty'
            WHEN regexp_matches(payload, '^[ \t\r\n]*Error') THEN 'error' ELSE 'invalid' END AS kind,
       coalesce(len(held), 0) AS record_count, length(payload) AS payload_length,
       left(payload, 150) || '...' AS preview,
       kind IN ('error', 'invalid') AND regexp_matches(payload, 'actualicumortality|actualiculos|expired') AS leak_risk
FROM payloads
"""

REQUESTED_RECORDS = f"""{PAYLOADS}, found AS (
    SELECT payload_id,
           arg_min(record, position) FILTER ({typed_field("record", "patientunitstayid", "DOUBLE")} = patient_id)
               AS record,
           flatten(list(json_keys(record))) AS names
    FROM records GROUP BY 1
), asked AS (
    SELECT payload_id, patient_id, record,
           CASE WHEN record IS NULL THEN 'none' WHEN 'actualicumortality' IN names THEN 'mortality'
                WHEN 'expired' IN names THEN 'flag' ELSE 'none' END AS basis,
           CASE WHEN basis = 'none' THEN 'UNKNOWN'
                WHEN basis = 'mortality'
                    AND {contains_keyword(typed_field("record", "actualicumortality", "VARCHAR"), "expired")} THEN 'EXPIRED'
                WHEN basis = 'flag' AND {typed_field("record", "expired", "BOOLEAN")} THEN 'EXPIRED'
                ELSE 'SURVIVED' END AS actual
    FROM payloads LEFT JOIN found USING (payload_id)
)"""

PAYLOAD_OUTCOME_LABEL = (
    f"WITH {REQUESTED_RECORDS} SELECT payload_id, patient_id, actual, basis FROM asked"
)
