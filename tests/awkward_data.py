"""Generate a small edge-case dataset with many ties, boundary values and invalid records.

All data is synthetic, including the corrupted payloads and CSV lines.
"""

import random
from datetime import datetime, timedelta, timezone

from eventloom.plans.snapshot import AS_OF
from eventloom.schemas import REQUIRED_COLUMNS
from eventloom.sources.csv_files import HEADER
from eventloom.vocabulary import EVENT_NAMES
from tests.support import csv_line, make_uuid

NAMES = [
    *EVENT_NAMES * 3,
    *["app_open", "checkout_started"] * 6,
    *["AppOpen", "basket_add", "checkout_started ", "", "vue_détail"],
]
VARIANTS = [*["control", "treatment"] * 6, None, "", "unknown", "all", "Treatment"]
EXPERIMENTS = [*["new_checkout"] * 6, "bundle_hint", "bundle_hint", "", None]
AMOUNTS = [
    *["12.50", "80", "33.33", "19.99", "250.0000005", "7"] * 3,
    *[
        '"50.50"',
        '" 7.5 "',
        "1.5e2",
        "-4.2",
        "0",
        '"19,99"',
        '""',
        "null",
        "true",
        "1e15",
        "[1]",
    ],
]
INTEGER_VALUES = [
    *["1", "2", "3"] * 3,
    '"4"',
    '"+2"',
    "0",
    "-1",
    "1.5",
    "2.0",
    '"two"',
    "3000000000",
]
PROPERTY_VALUES = {
    "platform": ['"web"', '"ios"', '"android"', '"iOS"', '""', "null"],
    "referrer": [
        *[f'"site_{n}"' for n in range(11)],
        '"other"',
        '"unknown"',
        '"𝕏"',
        '"ｚ"',
    ],
    "country": ['"LT"', '"DE"', '"Österreich"', '"\\u00c5land"'],
    "signup_method": ['"email"', '"Email"', "7"],
    "product_id": [*[f'"p_{n}"' for n in range(30)], "40417", '""'],
    "category": ['"toys"', '"toys "', '{"b":1,"a":[2]}', "null"],
    "price": AMOUNTS,
    "cart_value": AMOUNTS,
    "revenue": AMOUNTS,
    "quantity": INTEGER_VALUES,
    "items": INTEGER_VALUES,
    "order_id": [*[f'"o_{n}"' for n in range(90)], '""', "null", "17"],
    "currency": ['"EUR"', '"€"'],
    "promo_id": [
        '"PROMO_X"',
        '"PROMO_X"',
        '"PROMO_X "',
        '"OTHER"',
        '""',
        "null",
        "null",
    ],
    "utm_campaign": ['"spring"', '"summer"', '"unmapped"', '""'],
}
EDGE_CASE_JSON_MEMBERS = [
    '"Screen Size":"a\\"b\\\\"',
    '"context":{"promo_id":"PROMO_X","k":1,"k":2}',
    '"\\u0070romo_id":"PROMO_X"',
    '"":false',
    '"revenue":null',
    '"platform":"web"',
    '"note":"],}"',
]
NON_OBJECT_JSON = ["[]", '[{"platform":"web"}]', '"opted out"', "null", "12"]
MALFORMED_JSON = [
    '{"order_id":"x","revenue":1,}',
    '{"order_id":"x","revenue":1}}',
    '{"order_id":"x","revenue":1}]}',
    '{"country":"ZZ"},{"a":1}',
    "{'country':'ZZ'}",
    '{"revenue":NaN,"order_id":"x"}',
    '{"order_id":"x","currency":"\\u00"}',
    '{"country":"ZZ"',
    "",
]
INVALID_TIMESTAMPS = [
    "2025-02-30T10:00:00Z",
    "2025-06-28T24:00:00Z",
    "2025-06-28",
    "",
    "28/06/2025",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.users = ["", "Ünal", *[f"u_{n}" for n in range(150)]]
        self.arms = {user: self.pick(VARIANTS) for user in self.users}
        self.days_ago = {
            user: self.pick([0, 1, 2, 2, 3, 7, 9, 14, 30, 45]) for user in self.users
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def instant(self, days_ago: int | None = None) -> datetime:
        """Return a random timestamp on or near a half-hour boundary, offset in days from AS_OF."""
        days_ago = self.random.randrange(50) if days_ago is None else days_ago
        return AS_OF + timedelta(
            days=self.pick([0, 0, 0, 0, 1, 1, -7]) - days_ago,
            minutes=self.pick([0, 0, 0, -30, 30, 5, 210, -600]),
            microseconds=self.pick([0, 0, 0, 0, 1, -1, 1_000_000]),
        )

    def payload(self) -> str:
        if self.chance(0.05):
            return self.pick(
                [*NON_OBJECT_JSON, *MALFORMED_JSON, "{}", ' {"items" :\n1 }\r\n']
            )
        members = [
            f'"{key}":{self.pick(values)}' for key, values in PROPERTY_VALUES.items()
        ]
        sampled = [member for member in members if self.chance(0.7)]
        return (
            "{"
            + ",".join(
                sampled
                + [member for member in EDGE_CASE_JSON_MEMBERS if self.chance(0.04)]
            )
            + "}"
        )

    def event(self) -> dict:
        user = "u_guest" if self.chance(1 / 3) else self.pick(self.users)
        shared_session = self.pick(["", *[f"shared_{n}" for n in range(40)]])
        keeps_variant = user in self.arms and self.chance(0.96)
        return {
            "event_id": make_uuid(self.random.getrandbits(128)),
            "event_ts": self.instant(self.days_ago.get(user)),
            "user_id": user,
            "session_id": (
                shared_session if keeps_variant and self.chance(0.1) else f"s_{user}"
            ),
            "event_name": self.pick(NAMES),
            "properties": self.payload(),
            "experiment_key": self.pick(EXPERIMENTS),
            "variant": self.arms[user] if keeps_variant else self.pick(VARIANTS),
        }

    def stored_events(self) -> list[dict]:
        events = [self.event() for _ in range(2400)]
        for _ in range(150):
            original = self.pick(events[-200:])
            gap = timedelta(
                microseconds=self.pick([0, 0, 1, 999_999, 1_000_000, 1_000_001])
            )
            overrides = {
                "event_id": self.event()["event_id"],
                "event_ts": original["event_ts"] + gap,
            }
            events.append(original | overrides)
        return events

    def resent(self, prior_events: list[dict]) -> dict:
        """Generate an event whose ID may be reused from a prior event and may be uppercased."""
        event = self.event()
        event_id = (
            self.pick(prior_events)["event_id"]
            if self.chance(0.3)
            else event["event_id"]
        )
        return event | {
            "event_id": event_id.upper() if event_id and self.chance(0.2) else event_id
        }

    def spoiled(self, event: dict) -> dict:
        null_fields = [{column: None} for column in REQUIRED_COLUMNS]
        invalid_ids = [
            {"event_id": value} for value in ("", "not-an-id", make_uuid(5) + "\n")
        ]
        return (
            event
            | self.pick(null_fields + invalid_ids)
            | self.pick([{}, {"session_id": None}])
        )

    def feed(self, stored_events: list[dict]) -> list[dict]:
        rows = []
        for i in range(1, 700):
            event = self.resent(self.pick([stored_events, rows or stored_events]))
            delay = timedelta(
                seconds=self.pick([-5, 0, 2.5, 3600, 3600.000001, 86400, 9e5])
            )
            row = {"delivery_id": 3 * i, "received_at": event["event_ts"] + delay}
            row |= self.spoiled(event) if self.chance(0.1) else event
            rows += [row] * self.pick([1, 1, 1, 2])
        new_user_purchase = {
            "delivery_id": 9000,
            "user_id": "u_new",
            "event_name": "purchase_completed",
        }
        return [*rows, rows[0] | self.event() | new_user_purchase]

    def sound_line(self, event: dict) -> str:
        tz = timezone(timedelta(minutes=self.pick([0, -210, 345, 1200])))
        ts = event["event_ts"]
        formatted_ts = self.pick(
            [ts.astimezone(tz).isoformat(), f"{ts:%Y-%m-%d %H:%M:%S.%f}"]
        )
        is_single_line_json = (
            event["properties"] not in MALFORMED_JSON
            and "\n" not in event["properties"]
        )
        payload = event["properties"] if is_single_line_json else "{}"
        return csv_line(event | {"event_ts": formatted_ts, "properties": payload})

    def faulty_lines(self) -> list[str]:
        valid_line = self.sound_line(self.event())
        return [
            *[csv_line(self.spoiled(self.event())) for _ in range(20)],
            *[csv_line(self.event() | {"properties": text}) for text in MALFORMED_JSON],
            *[
                csv_line(self.event() | {"event_ts": text})
                for text in INVALID_TIMESTAMPS
            ],
            *[
                "",
                " ",
                ",,,,,,,",
                HEADER,
                valid_line + ",surplus",
                valid_line[:50],
                'a"b' + valid_line[38:],
            ],
            *[valid_line + "\r", valid_line + "\n" + valid_line],
        ]

    def csv_lines(self, stored_events: list[dict]) -> list[tuple]:
        prior_events, files = stored_events[:20], {}
        for file_id in (1, 2, 4, 10, 11):
            events = [self.resent(prior_events) for _ in range(60)]
            events = list(
                {event["event_id"].lower(): event for event in events}.values()
            )
            files[file_id] = [self.sound_line(event) for event in events]
            prior_events += events
        files[3] = files[10][:5] + self.faulty_lines()
        files[5] = []
        files[6] = [*files[11][:9], files[11][0][:38].swapcase() + files[11][1][38:]]
        files[12] = files[2]
        return [
            (file_id, line_no, text)
            for file_id, lines in files.items()
            for line_no, text in enumerate([HEADER, *lines], 1)
        ]

    def campaign_period(self, index: int) -> tuple:
        campaign = self.pick(["spring", "summer"])
        start = self.instant(index % 12)
        return (
            index,
            campaign,
            f"P{index}",
            start,
            None if self.chance(0.2) else self.instant(),
        )

    def runs(self) -> list[dict]:
        return [
            {
                "run_id": make_uuid(i),
                "started_at": AS_OF,
                "ended_at": None if i == 9 else AS_OF - timedelta(days=(50 - i) // 2),
                "status": self.pick(
                    ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "success"]
                ),
                "max_event_ts": None if i == 7 else self.instant(50 - i),
            }
            for i in range(5, 48)
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate the rows of every input table, deterministically for a given seed."""
    generator = _EdgeCaseGenerator(seed)
    stored_events = generator.stored_events()
    return {
        "raw_events": stored_events,
        "event_feed": generator.feed(stored_events),
        "csv_lines": generator.csv_lines(stored_events),
        "tracking_plan": [
            ("app_open", "platform", "enum", False, ["web", "ios", None]),
            ("signup_started", "signup_method", "enum", True, None),
            ("add_to_cart", "quantity", "int", True, None),
            ("add_to_cart", "price", "numeric", False, None),
            ("checkout_started", "Screen Size", "string", True, None),
            ("purchase_completed", "order_id", "string", True, None),
            ("purchase_completed", "revenue", "numeric", True, None),
        ],
        "name_fixes": [
            ("AppOpen", "app_open"),
            ("basket_add", "AppOpen"),
            ("add_to_cart", "add_to_cart"),
            ("never_sent", "app_open"),
        ],
        "campaign_map": [generator.campaign_period(i) for i in range(40)],
        "run_log": generator.runs(),
        "alert_log": [
            {
                "alert_id": make_uuid(1000 + i),
                "run_id": generator.pick(
                    [None, make_uuid(5), make_uuid(6), make_uuid(999)]
                ),
                "created_at": AS_OF,
                "alert_type": "freshness",
                "severity": generator.pick(["high", "medium", "HIGH"]),
                "message": "an earlier alert",
            }
            for i in range(20)
        ],
    }
