"""DuckDB reference query for the study cohort in ``filtering``."""

from wardline.plans.common_sql import FEATURES

STUDY_COHORT = f"""
WITH {FEATURES}
SELECT * FROM features
WHERE age >= 59 AND heartrate_max > 100.5 AND has_glucose AND lab_count <= 500
  AND (gender LIKE 'Female%' OR gender LIKE 'Male%')
"""
