"""Generate a small marketplace dataset with frequent edge cases and malformed values.

All ids, text and malformed values are synthetic. The data is skewed: one order, customer,
product, seller, zip prefix and state each account for about a third of their table's rows.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from salesmart.sources.schemas import EXPORTS

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
START = datetime(2015, 12, 20)
BAD_TIMES = [None, " ", "n/a", "2018-03", "2018-02-30 10:00:00", "07/03/2018 10:15"]
# The first value falls in a daylight saving gap in the test time zone.
UNUSUAL_TIMES = [
    "2017-10-15 00:30:00",
    "2016-2-29T7:5",
    " 2017-01-31\t",
    "2017-02-01 0:0:0.1234567",
]
BAD_NUMBERS = [None, " ", "12,50", "$9.90", "3d", "0x1p3"]
UNUSUAL_NUMBERS = [
    "0",
    "-7.25",
    "1.005",
    "-0.125",
    "+1e3",
    " 4.5 ",
    ".5",
    "5.",
    "0.004",
]
STATUSES = [
    "created",
    "approved",
    " Shipped ",
    "delivered",
    "CANCELED ",
    "unavailable",
    " ",
]
STATES = ["AA", "AA", "AA", "BB", "BB", "CC", "aa", " BB", None]
PREFIXES = ["01000", "01000", "01000", "1000", "02000", "03000", "04000", None]
CITIES = ["São Zé", "são zé", "SAO  ZE", " sao ze\t", "Ôvo", "ovo", " ", None]
COMMENTS = [
    None,
    "fine",
    'a "quoted", word',
    "two\nlines",
    "three\r\nmore\rlines",
    "\\",
    " 🙂 ",
]
ENGLISH_NAMES = {
    "a": "toys",
    "b": " toys ",
    "c": "Toys",
    "d": "tools\t",
    "e": " ",
    "f": None,
}


def generate_edge_case_market(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)

    def maybe_corrupt(clean_value, unusual_values, bad_values):
        return rng.choices(
            [clean_value, rng.choice(unusual_values), rng.choice(bad_values)],
            [16, 2, 1],
        )[0]

    def noisy_timestamp(timestamp):
        return maybe_corrupt(str(timestamp), UNUSUAL_TIMES, BAD_TIMES)

    def noisy_number(value):
        return maybe_corrupt(str(value), UNUSUAL_NUMBERS, BAD_NUMBERS)

    def skewed_key(id_prefix, cardinality):
        key = f"{id_prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"
        return maybe_corrupt(
            key, [key], [None, f"{id_prefix}-unknown", key.upper(), f" {key}"]
        )

    def make_table(name, count, make_row):
        rows = [
            dict(zip(EXPORTS[name].raw_names, make_row(n), strict=True))
            for n in range(count)
        ]
        rows += rng.choices(rows, k=count // 6)
        rng.shuffle(rows)
        return rows

    def purchase_time(n):
        return START + timedelta(days=n * 37 % 1150, hours=n % 24)

    def make_order(n):
        event_times = [purchase_time(n)]
        for max_hours in (30, 100, 1700):
            event_times.append(
                event_times[-1] + timedelta(hours=rng.randint(-5, max_hours))
            )
        estimated_delivery = (
            event_times[0] + timedelta(days=rng.randint(-1, 50))
        ).date()
        status = rng.choice([*STATUSES, "delivered", None])
        return (
            f"o{n}",
            skewed_key("c", 70),
            status,
            *map(noisy_timestamp, [*event_times, estimated_delivery]),
        )

    def make_item(n):
        product_id = skewed_key("p", 25)
        deadline = noisy_timestamp(purchase_time(rng.randrange(120)))
        price = noisy_number(rng.choice([19.9, 19.9, 21.35, 24.99, 199.0, 1.99]))
        item_id = rng.choice(["1", "01", None, *[str(n)] * 6])
        return (
            skewed_key("o", 125),
            item_id,
            product_id,
            skewed_key("s", 8),
            deadline,
            price,
            noisy_number(n % 9 + 0.35),
        )

    def make_payment(n):
        payment_type = rng.choice(["card", " CARD ", "wallet", " ", None])
        return (
            skewed_key("o", 125),
            "1",
            payment_type,
            noisy_number(n % 5),
            noisy_number(rng.randrange(1, 90000) / 100),
        )

    def make_review(n):
        order_index = 0 if n % 3 == 0 else rng.randrange(125)
        created_at = purchase_time(order_index) + timedelta(
            days=rng.choice([-1, 0, 9, 30, 31])
        )
        score = noisy_number(rng.choice([0, 1, 2, 4, 5, 5, 10]))
        order_id = maybe_corrupt(f"o{order_index}", ["o1"], [None])
        comments = rng.choices(COMMENTS, k=2)
        return (
            skewed_key("r", 200),
            order_id,
            score,
            *comments,
            noisy_timestamp(created_at),
            noisy_timestamp(created_at),
        )

    def make_location():
        return rng.choice(PREFIXES), rng.choice(CITIES), rng.choice(STATES)

    def make_product(n):
        category = rng.choice([*ENGLISH_NAMES, "a", "c", "d", "A", " ", None])
        return f"p{n}", category, *(noisy_number(rng.randrange(900)) for _ in range(7))

    def make_geolocation(_):
        zip_prefix, city, state = make_location()
        lat = -20 + rng.randrange(24) / 64
        lng = -40 - int(zip_prefix or 0) / 500 + rng.random() / 9
        coords = [str(lat), str(lng)]
        unusual_coords = [
            ["0", "-0.0"],
            ["90", "180"],
            ["-90", "-180"],
            ["-0.0", "5"],
            ["0", "5.0"],
        ]
        return (
            zip_prefix,
            *maybe_corrupt(
                coords, unusual_coords, [["91", "0"], ["x", "1"], ["nan", "1"]]
            ),
            city,
            state,
        )

    def make_update(n):
        order_index = 0 if n % 3 == 0 else rng.randrange(100, 130)
        changed_at = purchase_time(order_index) + timedelta(
            days=rng.choice([0, 1, 7, 8, 14, 15, 40, 90])
        )
        is_deleted = rng.random() < 0.15
        values = [f"o{order_index}"] if is_deleted else make_order(order_index)
        return dict(zip(EXPORTS["orders"].raw_names, values, strict=False)) | {
            "update_id": n,
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(days=rng.randrange(600)),
            "is_deleted": is_deleted,
        }

    def make_upload(n):
        columns = EXPORTS["order_reviews"].raw_names
        header = rng.choice(
            [
                columns,
                columns,
                columns[::-1],
                ["extra", *columns],
                columns[1:],
                columns * 2,
            ]
        )
        buffer = io.StringIO(newline="")
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=n % 2
        )
        writer.writerow(header)
        for row_index in range(rng.randrange(9)):
            record = dict(zip(columns, make_review(row_index), strict=True))
            fields = [record.get(name) for name in header]
            writer.writerow(
                maybe_corrupt(fields, [[], fields[:-1]], [[*fields, "surplus"]])
            )
        csv_text = buffer.getvalue()
        truncated = csv_text + 'r1,"cut\noff'
        variants = [
            csv_text,
            csv_text,
            BYTE_ORDER_MARK + csv_text,
            "\n" + csv_text,
            truncated,
            "",
            None,
        ]
        return {
            "file_id": n,
            "file_name": "reviews.csv",
            "received_at": purchase_time(n),
            "csv_text": variants[n % len(variants)],
        }

    updates = [make_update(n) for n in range(150)]
    return {
        "orders": make_table("orders", 120, make_order),
        "order_items": make_table("order_items", 450, make_item),
        "order_payments": make_table("order_payments", 220, make_payment),
        "order_reviews": make_table("order_reviews", 150, make_review),
        "customers": make_table(
            "customers", 70, lambda n: (f"c{n}", skewed_key("u", 40), *make_location())
        ),
        "sellers": make_table("sellers", 10, lambda n: (f"s{n}", *make_location())),
        "products": make_table("products", 25, make_product),
        "geolocation": make_table("geolocation", 300, make_geolocation),
        "category_translation": [
            {"product_category_name": local, "product_category_name_english": english}
            for local, english in (ENGLISH_NAMES | {"unused": "spare"}).items()
        ],
        "order_updates": rng.sample(updates + updates[:25], 175),
        "review_files": [make_upload(n) for n in range(49)],
    }
