"""DuckDB reference query for the example flow."""


def _echo_sql(settings: str, *parts: str) -> str:
    prompt = " || chr(10) || chr(10) || ".join(parts)
    return f"CASE WHEN length({prompt}) <= 8000 THEN '{settings}|' || {prompt} END"


CASE_REVIEW = f"""
WITH made AS (
    SELECT id, text, {_echo_sql("Assessor|2000", "'List the needs.'", "text")} AS assess,
           {_echo_sql("Planner|", "'Plan meals.'", "assess")} AS plan, {_echo_sql("Editor|200", "plan")} AS summary,
           {_echo_sql("Reviewer|1000", "'Check {plan}.'", "assess", "plan")} AS review
    FROM case_notes
)
SELECT id, task, CASE WHEN output NOT NULL THEN 'ok' WHEN input NOT NULL THEN 'failed' ELSE 'skipped' END AS status,
       output
FROM (
    SELECT id, 'assess' AS task, text AS input, assess AS output FROM made
    UNION ALL SELECT id, 'plan', assess, plan FROM made
    UNION ALL SELECT id, 'summary', plan, summary FROM made
    UNION ALL SELECT id, 'review', plan, review FROM made
)
"""
