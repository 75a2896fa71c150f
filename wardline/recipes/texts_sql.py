"""DuckDB SQL equivalents of the ``texts`` recipes."""

from wardline.plans.common_sql import PAYLOADS, RESPONSES, typed_field
from wardline.plans.payloads_sql import PAYLOAD_CLASSIFICATION

_ALL_RESPONSE_ROWS = (
    "(SELECT reply_id FROM model_replies) JOIN replies USING (reply_id)"
)

DEMOGRAPHICS_JSON = """
SELECT patientunitstayid, to_json(struct_pack(patientunitstayid, age, gender))::VARCHAR AS record FROM patient
"""
DEMOGRAPHICS_CSV = r"""
SELECT patientunitstayid,
       concat('patientunitstayid,age,gender', chr(10), patientunitstayid, ',', age, ',',
              CASE WHEN regexp_matches(gender, '[",\r\n]') THEN '"' || replace(gender, '"', '""') || '"'
                   ELSE gender END, chr(10)) AS record
FROM patient
"""
TITLE_PROMPTS = """
SELECT id, concat('Suggest a title for this brief:', chr(10), text, chr(10), 'Reply as {"id": ', id, ', "title": ""}')
               AS prompt
FROM topic_briefs
"""
NOTE_PREVIEWS = "SELECT id, length(text) AS length, left(text, 150) || '...' AS preview FROM case_notes"
EMPTY_RESPONSES = (
    f"SELECT payload_id, kind = 'empty' AS is_empty FROM ({PAYLOAD_CLASSIFICATION})"
)
RETURNED_STAYS = f"""
WITH {PAYLOADS}
SELECT payload_id, payloads.patient_id, position,
       {typed_field("record", "patientunitstayid", "BIGINT")} AS patientunitstayid
FROM payloads LEFT JOIN records USING (payload_id)
"""
RESPONSE_OBJECTS = f"WITH {RESPONSES} SELECT reply_id, nullif(found, '') AS object_text, parsed FROM {_ALL_RESPONSE_ROWS}"
RESPONSE_PREDICTIONS = f"WITH {RESPONSES} SELECT reply_id, predicted, key_factors FROM {_ALL_RESPONSE_ROWS}"
RESPONSE_REASONS = f"""
SELECT reply_id, coalesce(array_to_string(key_factors, ', '), '') AS reasons FROM ({RESPONSE_PREDICTIONS})
"""
