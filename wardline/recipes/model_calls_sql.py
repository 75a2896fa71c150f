"""DuckDB SQL reference queries for ``model_calls`` with the offline models."""

from wardline.plans.blog_sql import BLOG_MEDIA
from wardline.plans.common_sql import ACTUAL_LABEL, FEATURES, offline_text
from wardline.plans.nutrition_sql import NUTRITION_PLANS
from wardline.plans.prediction_sql import PREDICTION_RULE, RISK_FACTORS
from wardline.plans.scoring_sql import SCORED

_TEXT_WITHOUT_CLIENT = r"regexp_replace(text, '(?im)^[ \t]*client:[^\n]*', '', 'g')"

ASSESSMENTS = f"SELECT id, assessment FROM ({NUTRITION_PLANS})"
ILLUSTRATIONS = """
SELECT id, CASE WHEN length(prompt) <= 4000 THEN unhex(sha256(prompt)) END AS image
FROM (SELECT id, 'Draw this.' || chr(10) || chr(10) || text AS prompt FROM topic_briefs)
"""
SPOKEN_BRIEFS = "SELECT id, CASE WHEN length(text) <= 8000 THEN encode(text) END AS audio FROM topic_briefs"
ASSESSMENTS_WITHOUT_CLIENT = f"""
SELECT id, text, {offline_text("Assess this case.", _TEXT_WITHOUT_CLIENT)} AS assessment FROM case_notes
"""
ASSESSMENTS_AND_PLANS = f"SELECT id, assessment, meal_plan FROM ({NUTRITION_PLANS})"
BLOG_BRANCHES = f"""
SELECT id, blog, description, unhex(image_hex) AS image, CASE WHEN audio_bytes NOT NULL THEN encode(blog) END AS audio
FROM ({BLOG_MEDIA})
"""
NUTRITION_OUTPUTS = f"FROM ({ASSESSMENTS_AND_PLANS}) UNPIVOT (output FOR stage IN (assessment, meal_plan))"
STAY_PREDICTIONS = f"""
WITH {FEATURES} SELECT patientunitstayid, {PREDICTION_RULE} AS predicted, {RISK_FACTORS} AS key_factors FROM features
"""
SCORED_RESPONSE_LOG = f"""
WITH {SCORED}
SELECT reply_id, patientunitstayid, predicted, actual, correct,
       coalesce(array_to_string(key_factors, ', '), '') AS key_factors
FROM (SELECT reply_id FROM model_replies) JOIN scored USING (reply_id)
"""
SCORE_SUMMARY = f"""
WITH {FEATURES}, scored AS (SELECT {ACTUAL_LABEL} AS actual, {PREDICTION_RULE} AS predicted FROM features)
SELECT actual, predicted, count(*) AS answers, (SELECT avg((actual = predicted)::INT) FROM scored) AS accuracy
FROM scored GROUP BY 1, 2
"""
