"""DuckDB SQL reference queries for ``replies``."""

from wardline.plans.common_sql import RESPONSES, ascii_lower, field, typed_field

RESPONSE_FIELDS = f"""
WITH {RESPONSES}
SELECT reply_id, parsed, predicted, key_factors, coalesce(array_to_string(key_factors, ', '), '') AS factors_text,
       left(reply, 150) || '...' AS preview
FROM replies
"""

RESPONSE_FORMAT_AUDIT = rf"""
WITH {RESPONSES}
SELECT model,
       CASE WHEN regexp_full_match(coalesce(reply, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN found = '' THEN 'no_match'
            WHEN NOT parsed THEN 'invalid_json'
            WHEN (({field("object", "patient_id")} ->> '$') = patientunitstayid::VARCHAR) IS NOT true THEN 'wrong_id'
            WHEN {typed_field("object", "prediction", "VARCHAR")} IS NULL THEN 'no_label'
            WHEN NOT usable THEN 'bad_label' ELSE 'ok' END AS verdict,
       count(*) AS replies, min(reply_id) AS first_reply_id
FROM replies GROUP BY 1, 2
"""

KEY_FACTOR_RANKING = f"""
WITH {RESPONSES}, cited AS (
    SELECT DISTINCT reply_id, predicted, {ascii_lower("trim(unnest(key_factors), ' ')")} AS factor
    FROM replies WHERE usable
)
SELECT predicted, (row_number() OVER (PARTITION BY predicted ORDER BY count(*) DESC, factor))::INT AS position,
       factor, count(*) AS replies
FROM cited WHERE factor != '' GROUP BY predicted, factor QUALIFY position <= 20
"""

_VOTES = f"""{RESPONSES}, votes AS (
    SELECT request_id, model, last(predicted ORDER BY replied_at, reply_id) FILTER (usable) AS vote
    FROM replies GROUP BY 1, 2
)"""

MODEL_MAJORITY_VOTE = f"""
WITH {_VOTES}
SELECT request_id, count(*) FILTER (vote = 'EXPIRED') AS expired_votes,
       count(*) FILTER (vote = 'SURVIVED') AS survived_votes,
       CASE sign(expired_votes - survived_votes) WHEN 1 THEN 'EXPIRED' WHEN -1 THEN 'SURVIVED' ELSE 'UNKNOWN' END
           AS predicted
FROM votes GROUP BY 1
"""

MODEL_AGREEMENT = f"""
WITH {_VOTES}
SELECT a.model AS model_a, b.model AS model_b, count(*) AS requests,
       count(*) FILTER (a.vote = 'EXPIRED' AND b.vote = 'EXPIRED') AS both_expired,
       count(*) FILTER (a.vote = 'SURVIVED' AND b.vote = 'SURVIVED') AS both_survived,
       count(*) FILTER (a.vote = 'EXPIRED' AND b.vote = 'SURVIVED') AS only_a_expired,
       count(*) FILTER (a.vote = 'SURVIVED' AND b.vote = 'EXPIRED') AS only_b_expired,
       avg((a.vote = b.vote)::INT) AS agreement
FROM votes AS a JOIN votes AS b USING (request_id)
WHERE a.model < b.model AND a.vote NOT NULL AND b.vote NOT NULL GROUP BY 1, 2
"""

UNANSWERED_REQUESTS = f"""
WITH {RESPONSES}
SELECT request_id, requests.patientunitstayid, bool_or(patient.patientunitstayid NOT NULL) AS known_stay,
       count(DISTINCT reply_id) AS attempts, max(replied_at) AS last_replied_at
FROM prediction_requests AS requests
LEFT JOIN patient ON patient.patientunitstayid = requests.patientunitstayid
LEFT JOIN replies USING (request_id)
GROUP BY 1, 2 HAVING bool_or(usable) IS NOT true
"""

REPLAYED_RETRIES = f"""
WITH {RESPONSES}, numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY request_id, model ORDER BY replied_at, reply_id))::INT AS rounds
    FROM replies QUALIFY rounds <= 3
)
SELECT request_id, model, rounds, reply_id, CASE WHEN usable THEN predicted ELSE 'UNKNOWN' END AS predicted
FROM numbered WINDOW question AS (PARTITION BY request_id, model)
QUALIFY rounds = coalesce(min(rounds) FILTER (usable) OVER question, max(rounds) OVER question)
"""
