"""Small edge-case tables with many ties, nulls, duplicates and malformed values.

All data here is synthetic, including the messages and the deliberately corrupted
documents.
"""

import json
import random
from datetime import date, datetime, timedelta

USERS = ["guest"] * 5 + ["ann", "Ann", "ann ", "", "é", "￮", "🙂", "bo", "cy", None]
PRODUCTS = ["p1", "p1", "p2", "p3", "P1", "", None]
PAGES = ["/home", "/home", "/cart", "/Home", "", "/ü🙂", '/a"b\\c', "/products/", None]
PAGES += [f"/products/p{number}" for number in range(1, 15)]
ACTIONS = ["view_product", "add_to_cart", "checkout", "purchase"] * 2 + [
    "Purchase",
    "login",
    None,
]
STATUSES = ["open", "open", "pending", "resolved", "closed", "Closed", "", None]
ISSUES = ["payment", "payment", "login", "refund", "Login ", None]
DECISIONS = ["approved", "approved", "rejected", "pending", "Approved", None]
TEXTS = [
    "card charged twice",
    "cannot log in",
    'say "hi"\nnow\\',
    "ёж 🙂",
    "",
    " ",
    None,
]
INVALID_JSON_ARRAYS = [
    None,
    "null",
    "",
    '"text"',
    "7",
    '{"a": 1}',
    '["cut',
    '["a"] tail',
    '["a"]]',
    "['a']",
]
INVALID_TIMESTAMPS = [
    None,
    None,
    "",
    "unknown",
    "03/02/2026 10:15",
    "2026-02-30T10:00:00Z",
    "2026-03-01T24:00:00Z",
    "2026-03-01T10:00:60Z",
    "2026-03-01 10:00:00",
    "2026-03-01T10:00:00.1234567Z",
    "2026-03-01T10:00:00Z\n",
    "2026-03-01",
    "1970-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2026-04-01T01:00:00+03:00",
]

# Near month boundaries, a DST transition in the session time zone, and the daily run's cutoff.
BASE_TIMESTAMPS = [
    datetime(2026, 1, 31, 23),
    datetime(2026, 2, 28, 23),
    datetime(2026, 3, 8, 1, 30),
]
BASE_TIMESTAMPS += [datetime(2026, 3, 25, 23)]

PET_BODIES = [
    None,
    "",
    "<html>502</html>",
    "null",
    '[{"pets": [{"name": "in a list"}]}]',
    '{"pets": []}',
    '{"pets": null}',
    '{"Pets": [{"name": "wrong case"}]}',
    '{"pets": {"name": "not a list"}}',
    '{"pets": [{"name": "a"}, 7]}',
    '{"pets": [{"name": "a"}, null]}',
    '{"pets": [{"name": "a"}, ""]}',
    '{"pets": [{"name": "a"}, [{"name": "b"}]]}',
    '{"pets": [{"name": "a"}, {"name": "cut',
    '{"pets": [{"name": "a"}]} tail',
    '{"pets": [{"name": "a"}]}{"pets": []}',
    '{"pets": [{"name": "a", "favFoods": ["x",,"y"]}]}',
    "{'pets': [{'name': 'single quotes'}]}",
    '{"pets": [{"name": "a"}, {"birthYear": "spring"}]}',
    '{"pets": [{"birthYear": 2020.0}]}',
    '{"pets": [{"birthYear": 2147483648}]}',
    '{"pets": [{"birthYear": true}]}',
    '{"pets": [{"birthYear": ""}]}',
    '{"pets": [{}, {}, {"birthYear": "-5", "Name": "x"}, {"birthYear": null, "favFoods": null}]}',
    '{"pets": [{"name": 12, "species": true, "photo": {"b": [1, 2], "a": null}}]}',
    '{"pets": [{"name": " pad ", "favFoods": "[\\"text\\"]"}, {"favFoods": {"a": [1.5, null]}}]}',
    '\n{\n"x": 1, "pets": [{"species": " Cat", "favFoods": ["Fish ", "fish", "", 3, null, ["x"]]}]}\n',
    '{"pets": [{"species": "cat", "favFoods": ["\\u00e9\\ud83d\\ude42", "b", "a", "fish"]}]}',
    '{"pets": [{"favFoods": ["hay"]}, {"species": null, "favFoods": ["HAY", "oats"]}]}',
]

DAILY_VALUES_XML = (
    '<daily-values><total-fat units="g">60</total-fat><sodium units="mg">2000</sodium>'
    '<fiber units="g">0</fiber></daily-values>'
)
FOOD_XML = (
    '<food><name> Oat bar </name><mfr>Acme</mfr><serving units="g">40</serving>'
    '<calories total="150" fat="45"/><total-fat>5</total-fat><saturated-fat>1.5</saturated-fat>'
    "<cholesterol>0</cholesterol><sodium>90</sodium><carb>24</carb><fiber>3</fiber>"
    "<protein>4</protein><vitamins><a>0</a><b-12>2</b-12><k>1</k></vitamins>"
    "<minerals><k>6</k></minerals></food>"
)
NUTRITION_XML = f"<nutrition>{DAILY_VALUES_XML}{FOOD_XML}{FOOD_XML}</nutrition>"

# Replacements to apply to the valid document above: (old, new, expected validation error).
NUTRITION_EDITS = [
    ("", "", None),
    (FOOD_XML, "", None),
    (
        "<nutrition>",
        '<?xml version="1.0" encoding="ISO-8859-1"?><!-- é --><nutrition v="1">',
        None,
    ),
    (" Oat bar ", "<![CDATA[ a < b ]]> &amp; &#233;<!-- note -->🙂 ", None),
    (" Oat bar ", "", None),
    (" Oat bar ", "007", None),
    ("<mfr>Acme</mfr>", "<mfr/>", None),
    ("<mfr>Acme</mfr>", "<shelf><food/></shelf>", None),
    ('<serving units="g">', "<serving>", None),
    (">90<", "> 9.5e1\n<", None),
    (">24<", ">.5<", None),
    ('total="150"', 'total=" +151 "', None),
    (
        "</daily-values>",
        '<total_fat units="kg">1</total_fat><B-1 units="">2</B-1></daily-values>',
        None,
    ),
    (NUTRITION_XML, "", "malformed"),
    ("</nutrition>", "", "malformed"),
    ("</nutrition>", "</nutrition><extra/>", "malformed"),
    (NUTRITION_XML, NUTRITION_XML.replace("nutrition>", "Nutrition>"), "malformed"),
    ("Acme", "Salt & Co", "malformed"),
    (DAILY_VALUES_XML, "", "daily_values"),
    (DAILY_VALUES_XML, DAILY_VALUES_XML * 2, "daily_values"),
    (DAILY_VALUES_XML, "<daily-values>5</daily-values>", "daily_values"),
    (' units="mg"', "", "daily_values"),
    (">2000<", ">NaN<", "daily_values"),
    ("</daily-values>", '<sodium units="g">2</sodium></daily-values>', "daily_values"),
    (FOOD_XML * 2, "", "food"),
    (FOOD_XML, "<food/>", "food"),
    ("<name> Oat bar </name>", "<Name>x</Name>", "food"),
    ("<name> Oat bar </name>", "<name>a</name><name>b</name>", "food"),
    ('total="150"', 'total="1.5"', "food"),
    ('total="150"', 'total="2147483648"', "food"),
    (' fat="45"', "", "food"),
    (">24<", "><", "food"),
    (">24<", ">24d<", "food"),
    (">24<", ">1e999<", "food"),
    ("<carb>24</carb>", "<carb>24</carb>" * 3, "food"),
    ("<minerals><k>6</k></minerals>", "", "micros"),
    ("<k>6</k>", "", "micros"),
    ("<k>6</k>", "<k>trace</k>", "micros"),
    ("<a>0</a>", "<a>0</a><a>1</a>", "micros"),
]


def generate_edge_case_tables(seed):
    """Generate edge-case rows for every source and stored table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp():
        jitter = timedelta(microseconds=choice([0, 0, 0, 1, 500_000]))
        return (
            choice(BASE_TIMESTAMPS) + timedelta(minutes=15 * rng.randrange(12)) + jitter
        )

    def make_nullable_timestamp():
        return None if rng.random() < 0.1 else make_timestamp()

    def make_timestamp_str():
        if rng.random() < 0.15:
            return choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
        return make_timestamp().isoformat() + choice(
            ["Z", "Z", "Z", "", "+03:00", "-00:30"]
        )

    def make_array(values, max_length=6):
        return (
            None
            if rng.random() < 0.1
            else rng.choices(values, k=rng.randrange(max_length + 1))
        )

    def make_json_array(values):
        if rng.random() < 0.15:
            return choice(INVALID_JSON_ARRAYS)
        return json.dumps(make_array([*values, 404, True, {"b": 1, "a": [2.5]}]))

    def make_skewed_key(prefix, count):
        return choice(
            [
                None,
                *[f"{prefix}0"] * (count // 3),
                *[f"{prefix}{n}" for n in range(count)],
            ]
        )

    def make_device():
        device_id = choice([None, "", *[f"d{number}" for number in range(150)]])
        device = {
            "device_id": device_id,
            "kind": choice(["mobile", "é", None]),
            "os": None,
        }
        return choice([None, *[device | {"browser": "b"}] * 5])

    def make_message():
        sender = choice(["user", "user", "support", "support", "Support", "bot", None])
        return {
            "sender": sender,
            "message": choice(TEXTS),
            "sent_at": make_timestamp_str(),
        }

    def make_messages():
        return make_array([None, *[make_message() for _ in range(6)]])

    def make_event_details():
        edge_cases = [
            *INVALID_JSON_ARRAYS,
            "{}",
            "true",
            '[{"user_id": "guest"}]',
            '{"user_id": 7, "product_id": 1}',
            '{"user_id": 1, "user_id": "bo", "n": {"a": 1, "a": 2}}',
            '{"User_id": "bo", "inner": {"user_id": "bo"}, "a.b": [], "": null}',
            '{"user_id": "bo"} tail',
            '{"user_id": "bo", "cut": ',
        ]
        valid_details = {
            "user_id": choice(USERS),
            "product_id": choice(PRODUCTS),
            "amount": choice([1, 2.5, "3"]),
        }
        return choice(edge_cases) if rng.random() < 0.25 else json.dumps(valid_details)

    def make_documents(count, make_fields):
        ids = rng.sample(range(16**6), count)
        return [(f"{doc_id:024x}", *make_fields(), make_timestamp()) for doc_id in ids]

    def make_files(bodies):
        bodies = [*bodies, *rng.choices(bodies, k=10)]
        return [
            (file_id, make_timestamp(), body)
            for file_id, body in zip(rng.sample(range(500), len(bodies)), bodies)
        ]

    def make_reading(line_no):
        ts = choice(
            [
                make_timestamp(),
                datetime(2026, 3, rng.randrange(20, 32), choice([0, 6, 23])),
            ]
        )
        ts_str = choice(
            [f"{ts:%d-%m-%Y %H:%M}", f"{ts.day}-{ts.month}-2026 {ts.hour}:{ts:%M}"]
        )
        fields = [
            f"r{rng.randrange(200)}",
            choice(
                ["Hall"] * 4
                + ["hall", "Hall ", 'Bay "1", east', "Цех\n2", "a\r\nb", "#c\\"]
            ),
            ts_str,
            choice(
                [
                    str(rng.randrange(18, 24)),
                    f"{rng.gauss(21, 2):.1f}",
                    f"{rng.gauss(21, 2):+.2f}",
                ]
            ),
            choice(["In", "In", "In", "Out"]),
        ]
        edge_cases = [
            [None, "", "NA", "#N/A N/A", " NA"],
            [None, "", "null", "<NA>"],
            [
                None,
                "31-02-2026 10:00",
                "02-13-2026 10:00",
                "1-1-2000 0:00",
                "01-03-2026 24:00",
            ]
            + [
                "01-03-2026",
                "01-03-2026 10:5",
                " 01-03-2026 10:00",
                "01-03-2026 10:00\n",
            ],
            [
                None,
                "NaN",
                "ERR",
                "21,5",
                " 21",
                "21.",
                ".5",
                "1e1",
                "-127",
                "999",
                "-0",
                "21\n",
            ],
            [None, "in", "In ", "N/A"],
        ]
        fields = [
            choice(cases) if rng.random() < 0.08 else field
            for field, cases in zip(fields, edge_cases)
        ]
        return (line_no, *fields, ts + timedelta(days=choice([0, 0, 0, 1, 3, 4, 9])))

    def make_calendar_row():
        day = choice(
            [
                None,
                date(2026, 12, 3),
                *[date(2026, 3, n) for n in (1, 21, 22, 25, 26, 30)],
            ]
        )
        return (
            choice([None, "r1", "r2"]),
            day,
            choice([None, 20.0, 21.5]),
            choice([None, "Hall"]),
        )

    def make_review():
        rating = choice([1, 2, 3, 4, 5, 0, 6, None])
        return (
            choice(USERS),
            choice(PRODUCTS),
            choice(TEXTS),
            rating,
            choice(DECISIONS),
        )

    def make_ticket():
        return (choice(USERS), choice(STATUSES), choice(ISSUES))

    def make_device_json():
        return choice(
            [
                json.dumps(make_device()),
                '"kiosk"',
                '{"kind": 7}',
                '["tv"]',
                choice(INVALID_JSON_ARRAYS),
            ]
        )

    # One ticket whose stored messages differ from its source document's only in JSON formatting.
    noon = datetime(2026, 2, 1, 12)
    message = {"sender": "user", "message": "é", "sent_at": None}
    reformatted_json = json.dumps([message], sort_keys=True, indent=1)
    flags = ["spam", "spam", "Spam", "", None]
    return {
        "pet_files": make_files(PET_BODIES),
        "nutrition_files": make_files(
            [
                None,
                *[
                    NUTRITION_XML.replace(old, new, 1)
                    for old, new, _ in NUTRITION_EDITS
                ],
            ]
        ),
        "temperature_readings": [
            make_reading(line_no) for line_no in rng.sample(range(5000), 600)
        ],
        "temperature_calendar": [make_calendar_row() for _ in range(40)],
        "session_docs": make_documents(
            150,
            lambda: (
                make_skewed_key("s", 70),
                choice(USERS + [f"u{n}" for n in range(40)]),
                make_timestamp_str(),
            )
            + (
                make_timestamp_str(),
                make_array(PAGES),
                make_device(),
                make_array(ACTIONS),
            ),
        ),
        "event_docs": make_documents(
            400,
            lambda: (
                make_skewed_key("e", 300),
                make_timestamp_str(),
                choice(["purchase", "error", "Error", None]),
                make_event_details(),
            ),
        ),
        "ticket_docs": [
            *make_documents(
                150,
                lambda: (
                    make_skewed_key("t", 50),
                    *make_ticket(),
                    make_messages(),
                    make_timestamp_str(),
                    make_timestamp_str(),
                ),
            ),
            (
                "f" * 24,
                "same",
                "bo",
                None,
                None,
                [message],
                None,
                noon.isoformat(),
                noon,
            ),
        ],
        "recommendation_docs": make_documents(
            60, lambda: (choice(USERS), make_array(PRODUCTS), make_timestamp_str())
        ),
        "review_docs": make_documents(
            120,
            lambda: (
                make_skewed_key("v", 90),
                *make_review(),
                make_array(flags),
                make_timestamp_str(),
            ),
        ),
        "user_sessions": [
            (
                f"s{n}",
                choice(USERS),
                make_nullable_timestamp(),
                make_nullable_timestamp(),
            )
            + (make_json_array(PAGES), make_device_json(), make_json_array(ACTIONS))
            for n in range(0, 300, 2)
        ],
        "support_tickets": [
            ("same", "cy", None, None, reformatted_json, None, noon),
            *[
                (
                    f"t{n}",
                    *make_ticket(),
                    make_json_array(make_messages() or ["note"]),
                    make_nullable_timestamp(),
                    make_nullable_timestamp(),
                )
                for n in range(0, 240, 2)
            ],
        ],
        "moderation_queue": [
            (f"v{n}", *make_review(), make_json_array(flags), make_nullable_timestamp())
            for n in range(0, 240, 2)
        ],
    }
