"""Names and schemas of the tables that the jobs read and publish."""

from collections.abc import Mapping

STAY_ID = "patientunitstayid"
MORTALITY = "actualicumortality"
LENGTH_OF_STAY = "actualiculos"
EXPIRED_FLAG = "expired"

# Columns that reveal a stay's outcome. Exclude them from all model inputs to prevent target leakage.
OUTCOME_COLUMNS = (MORTALITY, LENGTH_OF_STAY, EXPIRED_FLAG)

# Outcome labels that models are prompted to return.
EXPIRED = "EXPIRED"
SURVIVED = "SURVIVED"
UNKNOWN = "UNKNOWN"

# Lab test keywords to flag and vital sign columns to aggregate.
CRITICAL_LABS = ("wbc", "creatinine", "lactate", "bilirubin", "glucose")
VITAL_SIGNS = ("heartrate", "systemicsystolic", "temperature")

# Plausible (minimum, typical, maximum) values for each measurement. Out-of-range values
# indicate a wrong unit or a loose sensor.
PLAUSIBLE_RANGES = {
    "age": (0, 65, 120),
    "admissionheight": (100, 170, 250),
    "admissionweight": (25, 80, 300),
    "heartrate_mean": (20, 85, 200),
    "heartrate_max": (20, 105, 250),
    "systemicsystolic_mean": (30, 120, 250),
    "systemicsystolic_max": (30, 145, 300),
    "temperature_mean": (30, 37, 44),
    "temperature_max": (30, 38, 44),
}

CLINICAL_TABLES = ("patient", "apache_result", "apache_vars", "labs", "vitals")

# CSV export file names, in manifest order.
EXPORT_FILES = {
    "patient": "patient.csv",
    "labs": "lab.csv",
    "vitals": "vitalPeriodic.csv",
    "apache_result": "apachePatientResult.csv",
    "apache_vars": "apacheApsVar.csv",
}

Schema = Mapping[str, str]

SCHEMAS: Mapping[str, Schema] = {
    "patient": {
        STAY_ID: "bigint",
        "age": "bigint",
        "gender": "string",
        "admissionheight": "double",
        "admissionweight": "double",
    },
    "apache_result": {
        "resultid": "bigint",
        STAY_ID: "bigint",
        MORTALITY: "string",
        LENGTH_OF_STAY: "double",
    },
    "apache_vars": {STAY_ID: "bigint"},
    "labs": {
        "labid": "bigint",
        STAY_ID: "bigint",
        "labname": "string",
        "labresult": "double",
        "observed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "vitals": {
        "vitalid": "bigint",
        STAY_ID: "bigint",
        **dict.fromkeys(VITAL_SIGNS, "string"),
        "observed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "filter_requests": {
        "filter_id": "bigint",
        "arg_column": "string",
        "arg_operator": "string",
        "arg_value": "string",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "cohort_id": "bigint",
        STAY_ID: "bigint",
        "requested_at": "timestamp_ntz",
    },
    "model_replies": {
        "reply_id": "bigint",
        "request_id": "bigint",
        STAY_ID: "bigint",
        "model": "string",
        "reply": "string",
        "replied_at": "timestamp_ntz",
    },
    "record_payloads": {
        "payload_id": "bigint",
        "patient_id": "bigint",
        "payload": "string",
    },
    "case_notes": {"id": "bigint", "text": "string"},
    "topic_briefs": {"id": "bigint", "text": "string"},
}

# Schema of a published stay record. Record services at other sites return the same fields.
FEATURE_SCHEMA: Schema = {
    **SCHEMAS["patient"],
    MORTALITY: "string",
    LENGTH_OF_STAY: "double",
    "lab_count": "bigint",
    **{f"has_{keyword}": "boolean" for keyword in CRITICAL_LABS},
    **{
        f"{sign}_{statistic}": "double"
        for sign in VITAL_SIGNS
        for statistic in ("mean", "max")
    },
    EXPIRED_FLAG: "boolean",
}
