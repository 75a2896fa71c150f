"""DuckDB SQL reference queries for ``nutrition`` with the offline models."""

from wardline.plans.common_sql import ascii_lower, offline_text

NUTRITION_PLANS = f"""
SELECT id, {offline_text("Assess this case.", "text")} AS assessment,
       {offline_text("Plan three days of meals.", "assessment")} AS meal_plan,
       CASE WHEN text IS NULL THEN NULL WHEN assessment IS NULL THEN 'assessment'
            WHEN meal_plan IS NULL THEN 'meal_plan' END AS failed_stage
FROM case_notes
"""

SHARED_ASSESSMENTS = f"""
SELECT id, CASE WHEN text NOT NULL THEN min(id) OVER (PARTITION BY text) END AS first_id,
       {offline_text("Assess this case.", "text")} AS assessment, text NOT NULL AND assessment IS NULL AS failed
FROM case_notes
"""

_COLUMNS = (
    "client",
    "weight",
    "health",
    "current_diet",
    "activity",
    "allergies",
    "goals",
    "preferences",
    "budget",
)
_TRIM_CHARS = "' ' || chr(9) || chr(13)"
_VALUES = ", ".join(
    f"nullif(arg_min(content, place) FILTER (label = '{name.replace('_', ' ')}'), '') AS {name}"
    for name in _COLUMNS
)

CASE_NOTE_FIELDS = f"""
WITH lines AS (
    SELECT id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT id, string_split(text, chr(10)) AS parts FROM case_notes)
), labelled AS (
    SELECT id, place, {ascii_lower(f"trim(split_part(line, ':', 1), {_TRIM_CHARS})")} AS label,
           trim(substr(line, strpos(line, ':') + 1), {_TRIM_CHARS}) AS content
    FROM lines WHERE contains(line, ':')
)
SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in _COLUMNS)} AS missing_count
FROM (SELECT id, {_VALUES} FROM case_notes LEFT JOIN labelled USING (id) GROUP BY 1)
"""
