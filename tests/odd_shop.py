"""Generate a small shop dataset of edge cases. All data, including malformed text, is synthetic.

Timestamps fall on a coarse grid with up to a microsecond of jitter, so ties and exact boundary
values are common. Each key is skewed toward one hot value, and nullable columns are often null.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import timestamp_at

PROPS = [
    '{"campaign":"Spring"}',
    '{"campaign":" spring ","position":3,"client":{"os":"lumen","build":7}}',
    '{"c\\u0061mpaign":"\\u00c9t\\u00e9","flags":["a",null,4,["b"],"c"]}',
    ' {"campaign":"\\tmail","k":2147483647}\n',
    '{"campaign":"  ","k":2147483648,"position":9223372036854775808}',
    '{"campaign":12,"position":"3","k":"5","flags":"a","client":"tarn"}',
    '{"Campaign":"x","position":1.0,"k":1e2,"extra":{"campaign":"nested"}}',
    '{"k":-7,"flags":[],"client":{"os":null,"build":-9223372036854775808}}',
    '{"campaign":"cut off',
    '{"campaign":"trailing"} text',
    '{"campaign":"first"},{"campaign":"second"}',
    "{'campaign':'single quotes'}",
    '[{"campaign":"in a list"}]',
    "{}",
    "null",
    "",
]
NOTES = [
    "",
    " ",
    "NULL",
    "\\N",
    '""',
    '"',
    "%0A%25",
    'a,"b"\\',
    "two\r\nlines\rand\nmore",
    "\t padded ",
    "# remark",
    "\ufeff\0\x1f\x85\u2028 📦",
    "long " * 5000,
]
PAYMENT_FIELDS = [
    ["P1", "P1", "P2", "p2", '"P2"', " P2", '"P,""3"""', "P4", "P5", ""],
    ["1", "2", "3", "007", '"4"', "9" * 18, "9" * 19, "-1", "٣"],
    ["2024-03-10 02:30:00"] * 5
    + [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-3-1 00:00:00",
        "2024-03-01 24:00:00",
    ],
    [
        "12.50",
        "1.00",
        "-0.05",
        '"-0.00"',
        "999999999999.99",
        "1.5",
        '"1,50"',
        "+1.50",
        "1.50\n",
    ],
    [
        "",
        '""',
        " memo ",
        '"a, ""b"""',
        '"two\nlines"',
        "\\N",
        '"open',
        'stray"',
        "extra,field",
    ],
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def one_of(self, *values):
        return self.maybe(self.choice(values))

    def key(self, upper_bound):
        return 1 if self.random() < 1 / 3 else self.randrange(-1, upper_bound)

    def time(self):
        day = self.choice([0, 0, 0, 0, 1, 7, 8, -10, -11, 15, 23, -70])
        return timestamp_at(
            day * 1440 + 30 * self.randrange(8), self.choice([0, 0, 0, 0, 1, -1])
        )

    def price(self):
        non_finite = (float("nan"), float("inf"), float("-inf"))
        return self.one_of(
            0.125, -0.125, 1.005, 2.675, 0.0, 10.0, 10.0, 99999.99, *non_finite
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed=0):
    rng = _RandomDataGenerator(seed)
    return {
        "shop_events": rng.with_repeats(
            [_generate_event(rng, event_id) for event_id in range(900)]
        ),
        "order_changes": rng.with_repeats(
            [_generate_order_change(rng, change_id) for change_id in range(300)]
        ),
        "order_lines": [_generate_order_line(rng, line_id) for line_id in range(500)],
        "payment_lines": _generate_payment_lines(rng),
        **_generate_catalogue_tables(rng),
        **_generate_star_schema(rng),
        "erasure_requests": [
            (n, account_id, timestamp_at())
            for n, account_id in enumerate([5, 5, 12, None, 99])
        ],
    }


def _generate_event(rng, event_id):
    event_ts = rng.time()
    delay = timedelta(
        minutes=rng.choice([0, 0, 1, 30, 60, 120, 120, 1500, 30000]),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
    )
    event_types = ("view", "click", "cart", "purchase", "search", "error") * 2 + (
        "View",
        "",
    )
    account_id = rng.key(25)
    return {
        "event_id": event_id,
        "event_ts": rng.maybe(event_ts),
        "received_ts": event_ts + delay,
        "account_id": rng.maybe(account_id),
        "device_id": rng.maybe(
            account_id // 3 + (account_id % 7 == 0 and rng.random() < 0.3)
        ),
        "channel": rng.one_of("web", "app", "Web "),
        "event_type": rng.one_of(*event_types),
        "product_id": rng.maybe(rng.key(16)),
        "value_cents": rng.one_of(0, 1, 250, 250, -999, 2**40),
        "load_ms": rng.maybe(rng.randrange(50)),
        "search_text": rng.one_of(
            "Red  Hat", "\tred\r\nhat ", "ÉTÉ", "été", "a\u00a0b", " ", ""
        ),
        "props": rng.one_of(*PROPS),
    }


def _generate_order_change(rng, change_id):
    return {
        "change_id": change_id,
        "order_id": rng.key(60),
        "op": rng.choice("IUUUDd"),
        "changed_ts": rng.time(),
        "received_ts": rng.time(),
        "account_id": rng.maybe(rng.key(25)),
        "status": rng.one_of("placed", "placed", "paid", "cancelled", "Cancelled", ""),
        "total_cents": rng.one_of(0, 100, 100, 200, 1250, -50),
        "note": rng.one_of(*NOTES),
    }


def _generate_order_line(rng, line_id):
    return {
        "line_id": line_id,
        "order_id": rng.key(120),
        "product_id": rng.maybe(rng.key(16)),
        "quantity": rng.one_of(1, 1, 2, 5, 0, -1, 2**31 - 1),
        "discount_pct": rng.one_of(0, 100, 101, -1),
        "amount_cents": rng.one_of(0, 100, 100, -50),
        "placed_ts": rng.time(),
        "shipped_ts": rng.maybe(rng.time()),
        "was_returned": rng.one_of(True, False),
    }


def _generate_payment_lines(rng):
    header = "payment_ref,order_id,paid_at,amount,memo"
    lines = [",".join(map(rng.choice, PAYMENT_FIELDS)) for _ in range(400)]
    lines += ["", " ", ",,,,", header, header + " ", "P1,1,2024-03-01 00:00:00,1.00"]
    lines.append('P9,1,2024-03-01 00:00:00,1.00,"' + 'x""' * 20000 + '"')
    return [(i, "gateway.csv", i + 1, line) for i, line in enumerate(lines)]


def _generate_catalogue_tables(rng):
    tags = [
        "red",
        " Red",
        "RED ",
        "",
        " ",
        None,
        "été",
        "Été",
        "\tred",
        "ｚ",
        "😀",
        *"abcdefgh",
    ]
    # A rooted chain, an isolated root, a missing parent, a self-loop and a cycle with a descendant.
    parents = {
        0: None,
        1: 0,
        2: 1,
        3: 2,
        4: None,
        5: 99,
        6: 5,
        7: 7,
        8: 9,
        9: 10,
        10: 8,
        11: 10,
    }
    dates = [date(2024, 1, 7), date(2024, 2, 29), date(2024, 3, 31)]
    return {
        "accounts": [
            {
                "account_id": account_id,
                "sales_region": rng.one_of("east", "East", "west"),
                "segment": rng.one_of("private", "business"),
                "signup_ts": rng.time(),
            }
            for account_id in range(20)
        ],
        "products": [
            {
                "product_id": product_id,
                "category_id": rng.maybe(rng.randrange(13)),
                "title": f"product {product_id}",
                "blurb": [None, "", "Red hat, red-HAT!", "hat " * 9, "un été red"][
                    product_id % 5
                ],
                "tags": rng.maybe(rng.choices(tags, k=rng.randrange(9))),
                "parcel": rng.maybe(
                    {"weight_g": rng.one_of(5, 2**30), "fragile": product_id > 5}
                ),
            }
            for product_id in range(14)
        ],
        "categories": [
            (category_id, parent_id, "same name")
            for category_id, parent_id in parents.items()
        ],
        "price_changes": [
            (change_id, rng.key(14), rng.time(), rng.one_of(10, 20, 30))
            for change_id in range(150)
        ],
        "promotions": [
            (promo_id, rng.key(20), rng.time(), rng.maybe(rng.time()))
            for promo_id in range(150)
        ],
        "stock_snapshots": [
            (
                rng.choice(dates),
                rng.one_of("North", "north "),
                rng.key(16),
                rng.one_of("new", "opened"),
                rng.one_of(0, 7, 7),
            )
            for _ in range(400)
        ],
    }


def _generate_star_schema(rng):
    year_starts = [datetime(year, 1, 1) for year in (1996, 1997, 1998)]
    dates = year_starts + [start - timedelta(microseconds=1) for start in year_starts]
    events = [
        (
            i // 2,
            rng.maybe(rng.time()),
            1,
            rng.one_of("a", "A"),
            1.0,
            rng.one_of(*PROPS),
        )
        for i in range(200)
    ]
    return {
        "region": [(0, "NORTH"), (1, "SOUTH")],
        "nation": [(0, "A", 0), (1, "B", 0), (2, "A", 1), (3, "ADRIFT", 9)],
        "customer": [
            (customer_key, "name", rng.maybe(rng.randrange(5)))
            for customer_key in range(50)
        ],
        "orders": [
            (order_key, rng.maybe(rng.key(60)), "O", rng.price(), rng.one_of(*dates))
            for order_key in range(300)
        ],
        "lineitem": rng.with_repeats(
            [
                {"l_orderkey": rng.key(320), "l_extendedprice": rng.price()}
                for _ in range(500)
            ]
        ),
        "events": rng.with_repeats(events),
    }
