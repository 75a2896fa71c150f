"""SQL fragments shared by the DuckDB reference queries.

They are written from the job specifications and import nothing from the jobs themselves, so that a
bug in one implementation is not repeated in the other.
"""

KEYWORDS = ("wbc", "creatinine", "lactate", "bilirubin", "glucose")
MEASURES = ("heartrate", "systemicsystolic", "temperature")


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def contains_keyword(expr: str, keyword: str) -> str:
    return f"coalesce(contains({ascii_lower(expr)}, '{keyword}'), false)"


def round_two_places(expr: str) -> str:
    """Return SQL that rounds to two places, using DECIMAL so that ties round away from zero."""
    return f"round(({expr})::DECIMAL(28, 10), 2)::DECIMAL(18, 2)::DOUBLE"


def strict_json(expr: str) -> str:
    """Return SQL that parses strict JSON, or yields null. DuckDB alone accepts trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({expr}, '"(\\.|[^"\\])*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"TRY_CAST(CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr} END AS JSON)"


def field(record: str, name: str) -> str:
    """Return SQL that extracts a field from a JSON object, using the last value if the key is duplicated."""
    position = f"list_position(list_reverse(json_keys({record})), '{name}')"
    return f"list_reverse(json_extract({record}, '$.*'))[{position}]"


def typed_field(record: str, name: str, dtype: str) -> str:
    value = field(record, name)
    json_types = {
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
    }
    cast_expr = f"CASE WHEN json_type({value}) IN ({json_types[dtype]}) THEN TRY_CAST({value} ->> '$' AS {dtype}) END"
    return finite_or_null(cast_expr) if dtype == "DOUBLE" else cast_expr


def offline_text(instruction: str, expr: str) -> str:
    """Return SQL that reproduces the offline text model's response, or yields null where the call would fail."""
    prompt = f"('{instruction}' || chr(10) || chr(10) || {expr})"
    words = rf"regexp_extract_all({prompt}, '[^ \t\r\n]+')"
    return f"CASE WHEN length({prompt}) <= 8000 THEN array_to_string(list_reverse({words}), ' ') END"


LAB_FLAGS = ", ".join(
    f"bool_or({contains_keyword('labname', word)}) AS has_{word}" for word in KEYWORDS
)
LAB_COLUMNS = "lab_count, " + ", ".join(
    f"coalesce(has_{word}, false) AS has_{word}" for word in KEYWORDS
)
VITAL_STATS = ", ".join(
    f"{round_two_places(f'avg({number(name)})')} AS {name}_mean, max({number(name)}) AS {name}_max"
    for name in MEASURES
)
VITAL_COLUMNS = ", ".join(f"{name}_mean, {name}_max" for name in MEASURES)

STAYS = f"""stays AS (
    SELECT patientunitstayid, age, nullif(gender, '') AS gender,
           {finite_or_null("admissionheight")} AS admissionheight, {finite_or_null("admissionweight")} AS admissionweight,
           nullif(actualicumortality, '') AS actualicumortality, {finite_or_null("actualiculos")} AS actualiculos,
           {contains_keyword("actualicumortality", "expired")} AS expired
    FROM patient LEFT JOIN (
        SELECT * FROM apache_result
        QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY resultid) = 1
    ) USING (patientunitstayid)
)"""

FEATURES = f"""{STAYS}, features AS (
    SELECT stays.* EXCLUDE (expired), {LAB_COLUMNS}, {VITAL_COLUMNS}, expired
    FROM stays
    LEFT JOIN (SELECT patientunitstayid, count(*) AS lab_count, {LAB_FLAGS} FROM labs GROUP BY 1)
        USING (patientunitstayid)
    LEFT JOIN (SELECT patientunitstayid, {VITAL_STATS} FROM vitals GROUP BY 1) USING (patientunitstayid)
)"""

ACTUAL_LABEL = "CASE WHEN expired THEN 'EXPIRED' WHEN NOT expired THEN 'SURVIVED' ELSE 'UNKNOWN' END"

RESPONSES = rf"""reply_objects AS (
    SELECT *, {strict_json("found")} AS object
    FROM (SELECT DISTINCT *, regexp_extract(reply, '\{{[^{{}}]*"patient_id"[^{{}}]*\}}') AS found FROM model_replies)
), replies AS (
    SELECT *, object IS NOT NULL AS parsed,
           CASE WHEN list_contains(json_keys(object), 'prediction')
                THEN {typed_field("object", "prediction", "VARCHAR")} ELSE 'UNKNOWN' END AS predicted,
           coalesce(predicted IN ('EXPIRED', 'SURVIVED'), false) AS usable,
           coalesce([item ->> '$' FOR item IN json_extract({field("object", "key_factors")}, '$[*]')
                     IF json_type(item) = 'VARCHAR'], []) AS key_factors
    FROM reply_objects
)"""

PAYLOADS = f"""listed AS (
    SELECT *, CASE json_type(document) WHEN 'OBJECT' THEN [document]
                                       WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT *, {strict_json("payload")} AS document FROM record_payloads)
), payloads AS (
    SELECT payload_id, patient_id, payload,
           CASE WHEN len(items) > 0 AND len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
                THEN items END AS held
    FROM listed
), records AS (
    SELECT payload_id, patient_id, generate_subscripts(held, 1)::INT AS position, unnest(held) AS record
    FROM payloads
)"""
