"""Raw input for one clean day and one dirty day, with the expected gold tables for each.

The events are synthetic, and the dirty day's lines are intentionally malformed.
"""

from tests.support import DAY, day, make_event, line

PHONE = {"product_id": "phone", "category": "electronics", "price": 699.99}
SOCKS = {"product_id": "socks", "category": "apparel", "price": 9.99}
NOVEL = {"product_id": "novel", "category": "books", "price": 14.99}
NO_PRODUCT = {"product_id": None, "category": None, "price": None}


def clean_day(event_date=DAY) -> list[dict]:
    mobile = {"user_id": "bob", "device": "mobile", "ip_address": "192.0.2.3"}
    return [
        make_event("page_view", 0, event_date, **PHONE),
        make_event("click", 300, event_date, **PHONE),
        make_event("add_to_cart", 32_400, event_date, **PHONE),
        make_event("purchase", 64_800, event_date, **PHONE),
        make_event("page_view", 36_000, event_date, user_id="bob", **SOCKS),
        make_event("page_view", 36_060, event_date, **mobile, **SOCKS),
        make_event("purchase", 36_120, event_date, **mobile, **SOCKS),
        make_event("purchase", 36_180, event_date, **mobile, **SOCKS),
        make_event(
            "purchase", 86_399, event_date, user_id="cy", device="tablet", **NOVEL
        ),
    ]


def clean_gold(event_date=DAY) -> list[list[tuple]]:
    return [
        [(event_date, 3, 9)],
        [
            (event_date, "novel", "books", 1, 14.99),
            (event_date, "phone", "electronics", 1, 699.99),
            (event_date, "socks", "apparel", 2, 19.98),
        ],
        [
            (event_date, "desktop", 2, 1, 1, 1, 0.5),
            (event_date, "mobile", 1, 0, 0, 2, 2.0),
            (event_date, "tablet", 0, 0, 0, 1, 0.0),
        ],
    ]


PAST_MIDNIGHT = make_event(
    user_id="dee", timestamp="2026-06-19T23:30:00-05:00", device="mobile"
)
SOCKS_WITHOUT_CATEGORY = make_event(
    "purchase", user_id="eve", **{**SOCKS, "category": None}
)

DIRTY_DAY = [
    '{"user_id": "dee", "event_type": "click"}',
    make_event("click", user_id=None),
    "this line is not JSON",
    make_event("click", user_id="dee", timestamp="not-a-time"),
    PAST_MIDNIGHT,
    make_event("purchase", user_id="eve", **NO_PRODUCT),
    make_event("purchase", user_id="eve", **{**SOCKS, "price": "9.99"}),
    SOCKS_WITHOUT_CATEGORY,
    *[line(make_event(user_id="flo", device=None, ip_address=None))] * 2,
    make_event("Purchase", user_id="", device="tablet", extra=1),
]
DIRTY_GOLD = [
    [(DAY, 3, 6), (day(1), 1, 1), (None, 1, 1)],
    [
        (DAY, "socks", "apparel", 1, 0.0),
        (DAY, "socks", "unknown", 1, 9.99),
        (DAY, "unknown", "unknown", 1, 0.0),
    ],
    [
        (DAY, "desktop", 0, 0, 0, 3, 0.0),
        (DAY, "tablet", 0, 0, 0, 0, 0.0),
        (DAY, None, 2, 0, 0, 0, 0.0),
        (day(1), "mobile", 1, 0, 0, 0, 0.0),
        (None, "desktop", 0, 1, 0, 0, 0.0),
    ],
]
