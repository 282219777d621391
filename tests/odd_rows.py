"""Small test tables with dense edge-case coverage. All data is synthetic, including the corrupted text."""

import random

from tests.helpers import make_action, utc_datetime, make_message, with_ids
from trendrank.spec import MAX_TS_S

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# UTC midnights from 2025-10-25 to 2025-10-29, plus the Berlin midnights before and after the DST transition.
BOUNDARIES_S = [*range(1761350400, 1761696001, 86400), 1761429600, 1761519600]
BOUNDARY_OFFSETS_S = [
    -3601,
    -3600,
    -1801,
    -1800,
    -301,
    -300,
    -1,
    0,
    0,
    0,
    1,
    299,
    300,
    1800,
    1801,
    3599,
    3600,
]
DELAYS_S = [-90, 0, 0, 0, 0.001, 10, 60, 300, 1800, 3600, 7200, 90000, 172800]

ITEMS = [7, 7, 7, 7, 7, LONG_MIN, LONG_MAX, -1, 0, 1, 2, 3, 2**53, 2**53 + 1, None]
USERS = [1, 1, 1, 1, 2, 3, 4, 5, -1, LONG_MIN, LONG_MAX, None]
CATEGORIES = [1, 1, 2, -(2**31), 2**31 - 1, None]
BEHAVIORS = [
    *["pv"] * 14,
    "cart",
    "cart",
    "buy",
    "buy",
    "fav",
    "PV",
    " pv",
    '"pv"',
    "ｐｖ",
    "",
    None,
]

EDGE_CASE_LINES = [
    "",
    ",,,,",
    "user_id,item_id,category_id,behavior,ts_s",
    "1,2,3,pv",
    "1,2,3,pv,",
    "1\t2\t3\tpv\t1761350400",
    " 1,2,3,pv,1761350400",
    "1,2.0,3,pv,1761350400",
    "1,２,3,pv,1761350400",
    "1,9223372036854775808,3,pv,1761350400",
    "1,2,2147483648,buy,1761350400",
    "1,2,3,pv,-1",
    "1,2,3,pv,1761350400000",
    "1,2,3,pv,1761350400 ",
    "\ufeff1,2,3,pv,1761350400",
    "1,2,3,pv,0",
    "1,2,3,pv,-0",
    "1,2,3,pv,17613",
    f"+1,-2,{'0' * 40}3,pv,+001761350400",
    f"1,2,3,pv,1761350400,{'茶,' * 3000}",
]

EDGE_CASE_MESSAGE_VALUES = [
    None,
    b"1,2,3,pv,1761350400\n",
    b"1,2,3,pv,1761350400,\n",
    b'{"item": 2}',
    b"1,2,3,p\xffv\xe4\xb8,1761350400",
    b"1,2,3,pv,1761350400,\xff\xfe",
    b"1,\xff2,3,pv,1761350400",
]

PAYLOADS = [
    '{"k": 1}',
    ' {"a": [1, {"k": 9}], "k": -2} ',
    '{"k": 9223372036854775807}',
    '{"k": 9223372036854775808}',
    '{"k": "3"}',
    '{"k": 3.0}',
    '{"k": 3e0}',
    '{"k": null}',
    '{"K": 3}',
    '{"a": {"k": 3}}',
    '[{"k": 3}]',
    "{'k': 3}",
    '{"k": 3} and more',
    '{"k": 3',
    "",
    None,
]

BOARDS = [
    (1, None, None, None, None, None),
    (2, "item_id", "pv", 3600, 300, 2),
    (3, "user_id", "pv", 1500, 600, 1),
    (4, "category_id", "", 61, 60, 3),
    (5, "item_id", "buy", 86400, 86400, 2**31 - 1),
    (6, "item_id", "share", None, None, None),
    (-7, "Item_ID", None, None, None, None),
    (8, None, None, 3600, 59, None),
    (9, None, None, 86401, None, None),
    (10, None, None, 299, None, None),
    (11, None, None, None, None, 0),
    (12, None, None, LONG_MAX, LONG_MIN, None),
    (13, None, None, None, 0, None),
]


def generate_tables(seed=7):
    """Generate the rows for each table, keyed by table name."""
    choice = random.Random(seed).choice

    def generate_action():
        ts_s = choice(BOUNDARIES_S) + choice(BOUNDARY_OFFSETS_S)
        return make_action(
            choice(ITEMS),
            ts_s,
            choice(BEHAVIORS),
            choice(USERS),
            choice(CATEGORIES),
            ts_s + choice(DELAYS_S),
        )

    def generate_line():
        return ",".join(str(field) for field in generate_action()[:5])

    start_s = BOUNDARIES_S[0]
    actions = [generate_action() for _ in range(700)]
    actions += actions[:40] + [make_action(7, start_s)] * 200
    actions += [
        make_action(1, None, received_s=start_s),
        make_action(1, 0, received_s=start_s),
        make_action(1, 0, received_s=start_s),
    ]
    actions += [make_action(2, MAX_TS_S, received_s=BOUNDARIES_S[4] + 90000)]
    actions += [
        make_action(100 + i % 3, start_s + i, user=60 + extra_views)
        for extra_views in (0, 1)
        for i in range(60 + extra_views)
    ]
    actions += [
        make_action(200 + (5 * i) % 9, start_s + 1800 * i, user=user)
        for user in (20, 21)
        for i in range(9)
    ]

    user_items = [(300 + shift, range(shift, shift + 10)) for shift in range(6)]
    user_items += [(LONG_MIN + 1, range(3, 10)), (None, [1])]
    referrals = [
        make_action(item, start_s + item, user=user)
        for user, items in user_items
        for item in items
    ]

    texts = [generate_line() for _ in range(400)] + EDGE_CASE_LINES * 2
    file_names = ["a.csv", "a.csv", "b c%20+=.csv", "d/日志.csv"]
    lines = [
        (choice(file_names), 1 + 977 * position, text)
        for position, text in enumerate(texts)
    ]
    lines += [
        ("_broken.csv", 1, "no commas"),
        ("marked.csv", 1, "\ufeff1,2,3,pv,1761350400"),
    ]

    values = (
        [generate_line() for _ in range(400)]
        + EDGE_CASE_LINES
        + EDGE_CASE_MESSAGE_VALUES
    )
    topics = ["shop-actions"] * 5 + ["shop-actions-staging", "Shop-Actions"]
    messages = [
        make_message(choice([0, 0, 1, 2]), 3 * i, v, choice(topics), start_s + i / 7)
        for i, v in enumerate(values)
    ]
    messages += [
        make_message(3, 2**40 + i, value)
        for i, value in enumerate(EDGE_CASE_MESSAGE_VALUES)
    ] + [make_message(4, 0, None)]
    messages += messages[::9] + messages[-10:]

    commits = [
        (group, topic, partition, offset, utc_datetime(start_s + elapsed_s))
        for group, topic, partition, offset, elapsed_s in [
            ("consumer-group", "shop-actions", 0, 900, 0),
            ("consumer-group", "shop-actions", 0, 301, 10),
            ("consumer-group", "shop-actions", 0, 301, 10),
            ("consumer-group", "shop-actions", 1, 30, 5),
            ("consumer-group", "shop-actions", 1, 600, 5),
            ("consumer-group", "shop-actions", 3, 2**40 + 2, 5),
            ("consumer-group", "shop-actions", 9, 0, 5),
            ("consumer-group", "shop-actions-staging", 2, 0, 5),
            ("Consumer-Group", "shop-actions", 2, 10**6, 5),
        ]
    ]

    timestamps = [
        utc_datetime(start_s - 0.000001),
        utc_datetime(start_s),
        utc_datetime(start_s + 299.9),
        None,
    ]
    events = [
        (1, ts, None, event_type, None, props)
        for props in PAYLOADS
        for ts in timestamps
        for event_type in ("view", "View", None)
    ]
    return {
        "shop_actions": with_ids(actions),
        "referral_actions": with_ids(referrals),
        "action_lines": lines,
        "action_messages": messages,
        "offset_commits": commits,
        "board_settings": BOARDS,
        "events": events + events[:5],
    }
