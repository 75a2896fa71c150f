"""Edge-case rows for every rule. All patients, replies and malformed texts are synthetic."""

from math import inf, nan

from tests.support import parse_timestamp

LARGE_ID = 2**62 + 1

REPLY_TEXTS = [
    '{"patient_id": 1, "prediction": "EXPIRED", "key_factors": ["a", "b"]}',
    'Sure: {"patient_id": "1", "prediction": "SURVIVED"} done',
    '{"patient_id": 1}',
    '{"patient_id": 1, "prediction": null}',
    '{"patient_id": 1, "prediction": 1, "key_factors": "age"}',
    '{"patient_id": 1, "prediction": ["EXPIRED"], "key_factors": "[\\"age\\"]"}',
    '{"patient_id": 1, "x": {"y": 1}}',
    '{"r": {"patient_id": 1, "prediction": "EXPIRED"}}',
    '{"patient_id": ID} {"patient_id": 1, "prediction": "EXPIRED"}',
    '{"patient_id": 1, "prediction": \'EXPIRED\'}',
    '{"patient_id": 1, "prediction": "expired"}',
    '{"patient_id": 1, "prediction": "UNKNOWN"}',
    '{"patient_id": 1, "prediction": "EXPIRED",}',
    '{"patient_id": 1, "prediction": "EXPIRED", "confidence": NaN}',
    '{"patient_id": 1, "prediction": "EXPIRED", "note": "two\nlines"}',
    '{"patient_id": 1, "prediction": "EXPIRED", "prediction": "SURVIVED"}',
    '{"patient_id": 1, "prediction": "EXPIRED", "prediction": null}',
    '{"patient_id": 1.0, "prediction": "EXPIRED"}',
    '{"patient_id": "01", "prediction": "EXPIRED"}',
    '{"about": "patient_id", "Prediction": "EXPIRED"}',
    '{"patient_id": 1, "prediction": "EXPIRED", "key_factors": [" Age ", "age", 3, null, ["x"], "", "\\u00c9dema"]}',
    '{"patient_id": 1, "prediction": "SURVIVED", "_malformed": "no"}',
    "\U0001f642" * 200 + '{\n"patient_id": 1,\r\n"prediction": "SURVIVED"\n}',
    " \r\n\t",
    "\u00a0",
    "",
    None,
]

PAYLOAD_TEXTS = [
    '{"patientunitstayid": 7, "age": 80, "has_lactate": true, "actualicumortality": "Expired", "expired": false}',
    '\r\n [{"patientunitstayid": 8, "actualicumortality": null}, {"patientunitstayid": 7, "expired": true}] \t',
    '[{"patientunitstayid": 7, "expired": true}, {"patientunitstayid": 7, "expired": false}]',
    '[{"patientunitstayid": 7, "expired": "true"}]',
    '[{"patientunitstayid": "7", "expired": true}]',
    '[{"patientunitstayid": 7.0, "expired": true, "age": 80.0, "heartrate_max": 1.4e2}]',
    '[{"patientunitstayid": 7e0, "age": "80", "has_lactate": "true"}]',
    '[{"patientunitstayid": 7, "age": "90+", "has_lactate": "n/a", "heartrate_max": 150, "gender": 5}]',
    '{"patientunitstayid": 1, "age": 1, "age": 99, "patientunitstayid": 7, "has_lactate": true, "expired": true}',
    '{"patientunitstayid": 7, "age": {"a": 1, "a": 2}, "gender": "a,\\"b\\"\\n\\nc", "Expired": true}',
    '{"patientunitstayid": 7, "actualicumortality": ["expired"], "lab_count": 9223372036854775808}',
    '{"actualiculos": 2}',
    "{}",
    "[{}]",
    '[{"patientunitstayid": 7}, null]',
    '[{"patientunitstayid": 7}, 3]',
    '[[{"patientunitstayid": 7}]]',
    '{"patientunitstayid": 7}, {"patientunitstayid": 8}',
    '[{"patientunitstayid": 7, "expired": true}] (1 row)',
    '[{"patientunitstayid": 7}], "more": []',
    '[{"patientunitstayid": 7}]}} trailing',
    '[{"patientunitstayid": 7, "actualiculos": NaN}]',
    '[{"patientunitstayid": 7,}]',
    "[{'patientunitstayid': 7, 'expired': True}]",
    '[{"patientunitstayid": 7, "actualicumortality": "EXP',
    "\n Error: the session expired",
    "error",
    "[ \n ]",
    "null",
    "",
    None,
]

NOTE_TEXTS = [
    "Client: Made Up\r\n\tWEIGHT : 70 kg, Height: 5'7\"\r\nclient: Second\nBudget:\nBudget: Low",
    "Goals: {text} 100% \\n $1\nMy Health: none\nx\rActivity: hidden\n\u00a0Allergies: hidden",
    "Current  diet: hidden\nCurrent diet:a\u2028b\u00a0\nHealth",
    "word " * 1596 + "x",
    "word " * 1597,
    "word " * 900,
    "\U0001f642" * 5_000,
    "same",
    "same",
    "Same",
    " \n",
    "",
    None,
]

FILTERS = [
    ("age", "<", "1e999"),
    ("age", ">", "-99999999999999999999"),
    ("age", "==", '" 57 "'),
    ("age", "==", '"57\\n"'),
    ("age", "==", '"5_7"'),
    ("age", "==", '"５７"'),
    ("age", "==", "NaN"),
    ("age", "in", "[57.0, 70.5, 1e30]"),
    ("age", "in", "[true]"),
    ("age", "in", "[[57]]"),
    ("age", "in", "[null]"),
    ("patientunitstayid", "==", f"{LARGE_ID}.5"),
    ("patientunitstayid", "in", f"[{LARGE_ID - 1}]"),
    ("admissionweight", ">", '"1e999"'),
    ("admissionweight", ">", '"nan"'),
    ("admissionweight", ">", "true"),
    ("admissionweight", "in", "[60, 82.5]"),
    ("gender", "==", "1.50"),
    ("gender", "<", "true"),
    ("gender", ">", '"\uffff"'),
    ("gender", "contains", "5"),
    ("gender", "contains", '""'),
    ("gender", "contains", '"["'),
    ("expired", "in", "[1]"),
    ("expired", "<=", "0.0"),
]

EDGE_CASE_ROWS = {
    "patient": [
        (1, 80, "Female", 160.0, 60.0),
        (2, 45, " mAle ", 180.0, 82.5),
        (3, 57, 'said "no",\n\nthen \\ left', nan, inf),
        (4, None, "", None, None),
        (5, 65, "1.50", 1.7, 0.0),
        (-10, 44, "\U0001f642", 170.0, 70.0),
        (LARGE_ID, 79, "Male\t", 170.0, 70.0),
    ],
    "apache_result": [
        (2, 1, "ALIVE", 9.0),
        (1, 1, "EXPIRED", None),
        (3, 2, None, 1.0),
        (4, 2, "EXPIRED", 1.0),
        (5, 3, "", nan),
        (6, 3, None, inf),
        (7, None, "EXPIRED", 2.0),
        (8, None, "ALIVE", 2.0),
        (9, 99, "EXPIRED", 2.0),
        (10, -10, "not eXpired", -1.0),
        (11, LARGE_ID, "EXPİRED", 3.0),
    ],
    "apache_vars": [(1,), (1,), (98,)],
    "labs": [
        (
            1,
            1,
            "Lactate/GLUCOSE, glucose",
            2.0,
            parse_timestamp("03-10 02:30"),
            parse_timestamp("03-10 03:00"),
        ),
        (
            1,
            1,
            "Lactate/GLUCOSE, glucose",
            2.0,
            parse_timestamp("03-10 02:30"),
            parse_timestamp("03-10 03:00"),
        ),
        (
            2,
            1,
            "Lactate/GLUCOSE, glucose",
            -1.0,
            parse_timestamp("03-10 02:30"),
            parse_timestamp("03-10 03:00:00.000001"),
        ),
        (
            3,
            1,
            "Lactate/GLUCOSE, glucose",
            7.0,
            None,
            parse_timestamp("02-29 23:59:59.999999"),
        ),
        (
            4,
            1,
            "panel\r\nwbc",
            nan,
            parse_timestamp("03-11 02:29:59.999999"),
            parse_timestamp("04-01 00:00"),
        ),
        (
            5,
            1,
            "bilirubin",
            inf,
            parse_timestamp("03-11 02:30"),
            parse_timestamp("03-11 04:00"),
        ),
        (
            6,
            2,
            None,
            None,
            parse_timestamp("01-05 06:59:59.5"),
            parse_timestamp("01-05 07:00"),
        ),
        (
            7,
            None,
            "creatinine",
            1.0,
            parse_timestamp("01-05 04:00"),
            parse_timestamp("01-05 07:00"),
        ),
        (
            8,
            97,
            ' créatinine "\\',
            1.0,
            parse_timestamp("01-05 07:00"),
            parse_timestamp("01-05 07:00"),
        ),
        (9, 5, "", 1.0, None, parse_timestamp("01-05 07:00")),
    ],
    "vitals": [
        (
            1,
            1,
            "140",
            "1.2e2",
            "36.82",
            parse_timestamp("03-10 02:30"),
            parse_timestamp("03-10 02:45"),
        ),
        (
            1,
            1,
            "140",
            "1.2e2",
            "36.82",
            parse_timestamp("03-10 02:30"),
            parse_timestamp("03-10 02:45"),
        ),
        (
            2,
            1,
            "80\n",
            " 90",
            "36.835",
            parse_timestamp("03-10 05:59:59.999999"),
            parse_timestamp("03-11 05:59:59.999999"),
        ),
        (
            3,
            1,
            "8d",
            "1e999",
            "NaN",
            parse_timestamp("03-10 06:00"),
            parse_timestamp("03-11 06:00:00.000001"),
        ),
        (
            4,
            2,
            "+60.",
            ".5",
            "-0.005",
            parse_timestamp("04-20 12:00"),
            parse_timestamp("01-02 00:00"),
        ),
        (
            5,
            2,
            "61",
            "",
            None,
            parse_timestamp("04-20 13:00"),
            parse_timestamp("04-20 13:00"),
        ),
        (6, 3, "７２", "0x1p3", "36,8", None, parse_timestamp("01-02 00:00")),
        (
            7,
            None,
            "70",
            None,
            None,
            parse_timestamp("01-02 00:00"),
            parse_timestamp("01-02 00:00"),
        ),
        (
            8,
            96,
            "70",
            None,
            None,
            parse_timestamp("01-02 00:00"),
            parse_timestamp("01-02 00:00"),
        ),
    ],
    "filter_requests": [
        (request_id, *condition) for request_id, condition in enumerate(FILTERS)
    ],
    "prediction_requests": [
        (1, 1, 1, parse_timestamp("03-10 03:00")),
        (1, 1, 1, parse_timestamp("03-10 03:00")),
        (2, 1, 1, parse_timestamp("03-10 01:55")),
        (3, 1, 3, parse_timestamp("03-01 00:00")),
        (4, 2, None, parse_timestamp("01-01 00:00")),
        (5, 2, 97, parse_timestamp("02-01 00:00")),
        (6, 1, LARGE_ID, parse_timestamp("02-01 00:00")),
        (7, 1, 4, parse_timestamp("02-01 00:00")),
        (8, 1, 1, parse_timestamp("04-30 00:00")),
    ],
    "model_replies": [
        *(
            (
                i,
                1 + i // 9,
                1,
                "Zeta" if i % 2 else "éta",
                text,
                parse_timestamp("03-10 02:05"),
            )
            for i, text in enumerate(REPLY_TEXTS)
        ),
        (0, 1, 1, "éta", REPLY_TEXTS[0], parse_timestamp("03-10 02:05")),
        (
            100,
            4,
            None,
            "lonely",
            REPLY_TEXTS[2],
            parse_timestamp("01-01 00:10:00.000001"),
        ),
        (101, 5, 97, "lonely", REPLY_TEXTS[0], parse_timestamp("02-01 00:00")),
        (
            102,
            6,
            LARGE_ID,
            "Zeta",
            f'{{"patient_id": {LARGE_ID}, "prediction": "SURVIVED"}}',
            parse_timestamp("02-01 00:00:01.25"),
        ),
    ],
    "record_payloads": [
        *((i, 7, text) for i, text in enumerate(PAYLOAD_TEXTS)),
        (100, None, PAYLOAD_TEXTS[0]),
    ],
    "case_notes": list(enumerate(NOTE_TEXTS, start=-100)),
    "topic_briefs": list(enumerate(NOTE_TEXTS, start=-100)),
}
