"""DuckDB SQL reference queries for ``screens``."""

from wardline.plans.common_sql import STAYS, contains_keyword
from wardline.recipes.tables_sql import ADMISSIONS

FEMALE_PATIENTS = f"{ADMISSIONS} WHERE gender = 'Female'"
NOT_MARKED_ALIVE = f"{ADMISSIONS} WHERE actualicumortality != 'ALIVE'"
LONG_STAYS = f"{ADMISSIONS} WHERE actualiculos > 7"
HEIGHTS_IN_OTHER_UNITS = f"{ADMISSIONS} WHERE admissionheight < 100"
OLDEST_PATIENTS = f"{ADMISSIONS} WHERE age >= 80"
YOUNGEST_PATIENTS = f"{ADMISSIONS} WHERE age <= 40"
AT_OR_ABOVE_MEAN_AGE = f"{ADMISSIONS} WHERE age >= 62"
OVER_BED_WEIGHT_LIMIT = f"{ADMISSIONS} WHERE admissionweight > 112.5"
DEATHS = f"WITH {STAYS} SELECT * FROM stays WHERE expired"
SATURATED_HEART_RATES = "FROM vitals WHERE heartrate = '300'"
DEATHS_BY_REGEX = f"{ADMISSIONS} WHERE regexp_matches(actualicumortality, '^ *(EXPIRED|[Ee]xpired|DECEASED)')"
ROUND_AGES = f"{ADMISSIONS} WHERE age IN (40, 50, 60, 70, 80)"
LACTATE_TESTS = f"FROM labs WHERE {contains_keyword('labname', 'lactate')}"
