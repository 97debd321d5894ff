"""Small synthetic input tables covering ties, boundary values and invalid data.

Values are sampled from short lists and timestamps from a coarse grid, so duplicate keys, equal
timestamps and gaps of exactly a minute, half an hour, a day or a week occur frequently.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from tests.support import DAY, day, make_event, make_timestamp, line

USERS = ["guest"] * 8 + [
    "",
    "Ann",
    "ann",
    "ann ",
    "zo\u00eb",
    "zoe\u0308",
    "u-1",
    "u",
    "x" * 280,
]
USERS += [f"user{n}" for n in range(12)]
ADDRESSES = [None, None, "", "1", "192.0.2.1", "192.0.2.1", "2001:db8::1"]
EVENT_TYPES = ["page_view"] * 8 + ["click"] * 4 + ["add_to_cart"] * 3 + ["purchase"] * 3
EVENT_TYPES += ["PURCHASE", "", None]

# Code point order differs from UTF-16 order for the last two products.
CATALOG = {
    "": "toys",
    "Kite": "toys",
    "kite": "toys",
    "kite ": "toys",
    "mug": "caf\u00e9",
    "pot": "caf\u00e9",
    "rake": "",
    "\uff5e": "garden",
    "\U0001f331" * 50: "garden",
}
PRICES = [5.0, 5.0, 5.0, 7.25, 7.25, 19.99, 0.0, -0.0, -5.0, None, math.nan]
DEVICES = ["desktop", "desktop", "mobile", "mobile ", "Mobile", "", "\U0001f4f1" * 20]
SECONDS = [
    0,
    0,
    0.001,
    30,
    59.999,
    60,
    1800,
    1860,
    3660.001,
    43_200,
    84_600,
    86_399.999,
]
DAYS_LATE = [0] * 14 + [1, 1, 2, 3, 14, -1, -365, 7_000]
RUN_DATES = [day(offset) for offset in (-4, -3, -2, 0, 1, 3, 4, 7, 12, 16, 23, 24, 26)]
DIRTY_RUN_DATES = {
    day(-3): "timestamp",
    day(1): "device",
    day(4): "category",
    day(12): "product_id",
}
INVALID_VALUES = {
    "timestamp": [
        None,
        "",
        "today",
        "86400",
        "1781627179",
        "19.06.2026 07:41",
        "2026-02-30",
    ],
    "device": [None, "d" * 21, "d" * 20 + " "],
    "category": [None, "other", "c" * 51],
    "product_id": ["p" * 51, "p" * 3_000],
}
MALFORMED_LINES = ["", " \t", "null", "503", '"text"', "[]", "{}", "<html>"]
MALFORMED_LINES += ['{"event_id": "e", "user_i']


def _random_timestamp_string(rng: random.Random, event_time: dt.datetime) -> str:
    utc_time = event_time.replace(tzinfo=dt.timezone.utc)
    local_time = utc_time.astimezone(
        dt.timezone(dt.timedelta(minutes=rng.choice([330, -210])))
    )
    canonical = event_time.isoformat(timespec="milliseconds") + "Z"
    return rng.choice(
        [canonical] * 7
        + [local_time.isoformat(), event_time.isoformat(" "), str(event_time.date())]
    )


def _generate_events(rng: random.Random, run_date: dt.date, count: int) -> list[dict]:
    events = []
    for _ in range(count):
        event_time = make_timestamp(
            rng.choice(SECONDS), run_date - dt.timedelta(rng.choice(DAYS_LATE))
        )
        product = rng.choice([*CATALOG, "kite", "mug", "unlisted", None])
        fields = {
            "event_id": rng.choice([f"e{rng.randrange(2_000)}"] * 98 + ["", None]),
            "user_id": rng.choice(USERS * 4 + [None]),
            "timestamp": _random_timestamp_string(rng, event_time),
            "product_id": product,
            "category": CATALOG.get(product),
            "price": rng.choice(PRICES),
            "device": rng.choice(DEVICES),
            "ip_address": rng.choice(ADDRESSES),
        }
        if run_date in DIRTY_RUN_DATES and rng.random() < 0.25:
            column = DIRTY_RUN_DATES[run_date]
            fields[column] = rng.choice(INVALID_VALUES[column])
        events.append(make_event(rng.choice(EVENT_TYPES), run_date=run_date, **fields))
    return events + rng.choices(events, k=count // 10)


def _generate_raw_lines(
    rng: random.Random, run_date: dt.date, malformed_rate: float
) -> list[str]:
    lines = []
    for record in _generate_events(rng, run_date, 120):
        if record["price"] != record["price"]:
            record["price"] = rng.choice(["9.99", "NaN", "Infinity", True, [1], 12])
        json_variants = [
            "  "
            + line({**record, "context": {"user_id": "nested"}, "Price": 1, "": None}),
            line({**record, "user_id": 1_500_001}),
            line(record).replace('"device"', '"d\\u0065vice"'),
            json.dumps([json.loads(line(record)), {"event_id": "e", "user_id": None}]),
        ]
        lines.append(rng.choice([line(record)] * 12 + json_variants))
        if rng.random() < malformed_rate:
            lines[-1] = rng.choice(
                [*MALFORMED_LINES, '[{"event_id": "e"}, {"user_id": "u"}]']
            )
    return lines


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list]:
    users, sales, funnel = [], [], []
    for date in map(day, range(-50, 1)):
        if date.day == 9:
            continue
        if date == DAY or rng.random() < 0.9:
            users.append((date, rng.randrange(50), rng.choice([80, 2**31 - 1])))
        if date == DAY or rng.random() < 0.9:
            for product in rng.sample(
                [*CATALOG, *"abcd", "unknown"], rng.randint(1, 14)
            ):
                revenue = rng.choice([0.0, -0.0, 0.1, 0.2, 0.3, 5.0, 5.0, 120.5])
                category = CATALOG.get(product, "unknown")
                sales.append((date, product, category, date.day % 3, revenue))
        for device in rng.sample(sorted(set(DEVICES)), rng.randint(date == DAY, 3)):
            funnel.append(
                (date, device, rng.choice([0, 7, 2**31 - 1]), 3, 2, date.day % 3, 0.5)
            )
    return {
        "wh_daily_active_users": users,
        "wh_product_sales": sales,
        "wh_funnel_metrics": funnel,
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    events = [
        row for run_date in RUN_DATES for row in _generate_events(rng, run_date, 220)
    ]
    events += [{**row, "run_date": day(1)} for row in events if row["run_date"] == DAY][
        :40
    ]
    events += [make_event(at=45 + 3 * n, user_id="just too fast") for n in range(20)]
    events += [
        make_event(at=45 + 3 * n + 3 * (n == 19), user_id="just slow enough")
        for n in range(20)
    ]
    events += [make_event(at=7, user_id="stuck", event_id="same")] * 30 + [
        {"run_date": day(2)}
    ]

    redelivered = _generate_events(rng, day(-3), 60) + _generate_events(
        rng, day(-2), 60
    )
    redelivered += [
        row for row in events if row["run_date"] == DAY and row["device"] != "mobile"
    ]
    redelivered += [
        make_event("click", on=day(3)),
        make_event(on=day(1), user_id=None),
        make_event(on=day(40)),
    ]

    malformed_rates = {
        day(-3): 0.0,
        day(-2): 0.3,
        day(-1): 1.0,
        DAY: 0.0,
        day(1): 0.0,
        day(3): 0.01,
    }
    lines = [
        (run_date, text)
        for run_date, rate in malformed_rates.items()
        for text in _generate_raw_lines(rng, run_date, rate)
    ]
    drifted_event = {**make_event("purchase", user_id=None), "userId": "renamed"}
    lines += [
        (day(-2), text)
        for text in (
            *[
                line(drifted_event),
                f"[{line(make_event(user_id='gone'))}, {line(make_event())}]",
            ]
            * 2,
            f"[{line(drifted_event)}, {line({**drifted_event, 'event_id': None})}]",
            f"[{line(drifted_event)}, {line(make_event())}]",
            line({**drifted_event, "userId": "gone"}),
            line(make_event(user_id="gone"))[:-9],
            line(make_event(product_id="gone")),
        )
    ]
    lines += [(day(5), line(make_event("purchase", on=day(5), user_id="gone")))]
    users_to_erase = [
        "gone",
        "gone",
        "1500001",
        "nested",
        "u",
        "ANN",
        "",
        None,
        USERS[1],
    ]
    return {
        "erasure_requests": [(i, user, DAY) for i, user in enumerate(users_to_erase)],
        "bronze_events": rng.sample(events, len(events)),
        "bronze_redelivered": redelivered,
        "bronze_lines": [(3 * i, *row) for i, row in enumerate(lines)],
        "product_catalog": [
            (*item, 5.0) for item in {**CATALOG, "never seen": "attic"}.items()
        ],
        **_generate_warehouse_tables(rng),
    }
