"""Report tests on small datasets, with expected values computed by hand instead of by SQL."""

from datetime import date, datetime, timedelta

import pytest

from salesmart.jobs import JOBS
from tests.support import assert_same_rows, rows_of, write_raw


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given raw tables and collects its rows."""

    def run_job(job_name, parameters=None, **tables):
        return rows_of(
            JOBS[job_name](spark, write_raw(tmp_path, **tables), **(parameters or {}))
        )

    return run_job


def order(order_id, purchase_ts, customer_id=None, **extra_columns):
    return dict(
        order_id=order_id,
        customer_id=customer_id,
        order_purchase_timestamp=purchase_ts,
        **extra_columns,
    )


def make_item(order_id, product_id, price=None, order_item_id=None):
    return dict(
        order_id=order_id,
        order_item_id=order_item_id,
        product_id=product_id,
        price=price,
    )


def make_purchase_tables(**dates_by_customer):
    """Build orders and customers from each customer's purchase dates, duplicating every row."""
    orders = [
        order(f"{customer}{day}", day, customer)
        for customer, days in dates_by_customer.items()
        for day in days
    ]
    customers = [
        {"customer_id": customer, "customer_unique_id": customer}
        for customer in dates_by_customer
    ]
    return {"orders": orders * 2, "customers": customers * 2}


@pytest.mark.parametrize(
    ("measure", "january"),
    [("payment_total", 60.0), ("order_payment", 30.0), ("item_price", 24.0)],
)
def test_monthly_revenue_averages_across_missing_months(report, measure, january):
    actual = report(
        "monthly_revenue",
        {"measure": measure},
        orders=[
            order("a", "2018-01-31"),
            order("b", "2018-04-01"),
            order("undated", None),
        ],
        order_items=[
            make_item(*row)
            for row in (("a", "p", "9"), ("a", "q", "15"), ("b", "p", "6"))
        ],
        order_payments=[
            {"order_id": order_id, "payment_value": value}
            for order_id, value in (
                ("a", "10"),
                ("a", "20"),
                ("b", "6"),
                ("undated", "5"),
            )
        ],
    )
    expected_april = (datetime(2018, 4, 1), 6.0, (january + 6) / 2)
    assert_same_rows(actual, [(datetime(2018, 1, 1), january, january), expected_april])


def test_key_is_repairable_only_if_exactly_one_known_id_matches(report):
    referenced_ids = [" ab ", " ab ", "ab", "cd", "Xy", "xy", "unknown", None]
    repairs = report(
        "qa_repairable_keys",
        products=[
            {"product_id": known_id} for known_id in ("ab", "ab", "CD", "xy", "XY")
        ],
        order_items=[make_item(None, product_id) for product_id in referenced_ids],
    )
    assert_same_rows([row[2:] for row in repairs], [(" ab ", "ab", 2), ("cd", "CD", 1)])


def test_distinguishes_exact_duplicates_from_conflicts(report):
    duplicates = [make_item("a", "p", "5", "1")] * 3
    conflicts = [
        make_item("a", "p", "5"),
        make_item("a", "q", None),
        make_item("a", "q", None),
    ]
    actual = report(
        "qa_duplicate_conflicts",
        order_items=[*duplicates, *conflicts, make_item("b", "p")],
    )
    assert_same_rows(
        actual, [("a", "1", 3, 1, ""), ("a", None, 3, 2, "product_id,price")]
    )


def test_volume_anomalies_flag_long_gap_and_spike_but_not_sundays_or_recovery(report):
    days = [date(2018, 1, 1) + timedelta(days=n) for n in range(120)]
    non_sundays = [day for day in days if day.weekday() != 6]
    gap_days = non_sundays[50:80]
    spike_day = non_sundays[-1]
    counts = (
        dict.fromkeys(days, 2)
        | dict.fromkeys(non_sundays, 20)
        | dict.fromkeys(gap_days, 0)
        | {spike_day: 60}
    )
    orders = [order(f"{day}/{n}", str(day)) for day in days for n in range(counts[day])]
    anomalies = report("daily_volume_anomalies", orders=orders)
    assert anomalies == [
        *((day, 0, 20.0, "drop") for day in gap_days),
        (spike_day, 60, 20.0, "spike"),
    ]


def test_volume_anomalies_flag_every_day_of_second_week_and_twelve_week_gaps(report):
    days = [date(2018, 1, 1) + timedelta(days=n) for n in range(190)]
    gap_days = days[7:14] + days[90:174]
    orders = [
        order(f"{day}/{n}", str(day))
        for day in days
        if day not in gap_days
        for n in range(20)
    ]
    anomalies = report("daily_volume_anomalies", orders=orders)
    assert anomalies == [(day, 0, 20.0, "drop") for day in gap_days]


def test_qa_report_counts_failures_per_check(report):
    def make_seller_item(
        order_id, order_item_id, product_id="p", seller_id="s", price="1"
    ):
        return make_item(order_id, product_id, price, order_item_id) | {
            "seller_id": seller_id
        }

    results = report(
        "qa_report",
        orders=[order("a", "2018-01-01", "c"), order("undated", "soon", "stranger")],
        order_items=[
            *[make_seller_item("a", "1")] * 3,
            *[make_seller_item("a", None, price="-1")] * 2,
            *(
                make_seller_item("a", "2", "P"),
                make_seller_item("a", "3", None),
                make_seller_item("undated", "1", price=None),
            ),
            make_seller_item("no such order", "1", "gone", "gone", "-9"),
        ],
        order_reviews=[
            {"order_id": "a", "review_score": score} for score in ("10", "1", "n/a")
        ],
        customers=[{"customer_id": "c"}],
        products=[{"product_id": "p"}] * 2,
        sellers=[{"seller_id": "s"}],
    )
    assert sorted(results, key=lambda row: row[-1]) == [
        ("seller_fk_exists", 0, "PASS", 1),
        ("review_score_avg_in_1_to_5", 7, "FAIL", 2),
        ("fact_pk_unique (order_id, order_item_id)", 2, "FAIL", 3),
        ("no_negative_money", 2, "FAIL", 4),
        ("product_fk_exists", 2, "FAIL", 5),
        ("customer_fk_exists", 1, "FAIL", 6),
        ("purchase_date_key_exists_in_dim_date", 1, "FAIL", 7),
    ]


def test_cohorts_use_calendar_months_and_only_person_matrix_counts_orders_without_items(
    report,
):
    tables = make_purchase_tables(
        ann=["2018-01-31", "2018-02-01", "2018-02-28", "2019-01-01", "2019-02-01"],
        bo=["2018-01-05", "2018-03-05"],
    )
    order_ids_with_items = {row["order_id"] for row in tables["orders"]} - {
        "bo2018-01-05"
    }
    tables["order_items"] = [
        make_item(order_id, "p") for order_id in order_ids_with_items
    ]

    expected_offsets = [
        ("2018-01", 0, 1),
        ("2018-01", 1, 1),
        ("2018-01", 12, 1),
        ("2018-03", 0, 1),
    ]
    assert report("cohort_offsets", **tables) == expected_offsets
    expected_matrix = [("2018-01", 1, 1, *[0] * 10, 1), ("2018-03", 1, *[0] * 12)]
    assert_same_rows(report("cohort_matrix", **tables), expected_matrix)
    assert report("cohort_matrix_person", **tables) == [
        (date(2018, 1, 1), [2, 1, 1, *[0] * 9, 1])
    ]


def make_payment_tables(**payments_by_customer):
    """Build tables with one order per payment, using each customer's ID as their state."""
    tables = make_purchase_tables(**payments_by_customer)
    tables["customers"] = [
        c | {"customer_state": c["customer_id"]} for c in tables["customers"]
    ]
    tables["order_payments"] = [
        {"order_id": f"{customer}{day}", "payment_value": amount}
        for customer, payments in payments_by_customer.items()
        for day, amount in payments.items()
    ]
    return tables


def test_state_totals_round_once_and_preserve_large_amounts(report):
    tables = make_payment_tables(
        fine={"2018-01-01": "1.0049996"}, huge={"2018-01-01": "1e18", "2018-01-02": "5"}
    )
    expected = [("huge", 1e18, 2, 1, 5e17, None), ("fine", 1.0, 1, 1, 1.0, None)]
    assert report("state_totals", **tables) == expected


def test_february_29_is_compared_with_prior_year_february_28(report):
    tables = make_payment_tables(
        A={"2019-02-28": "1", "2019-03-01": "2", "2020-01-31": "4", "2020-02-29": "8"}
    )
    revenue_by_date = {row[1]: row[2:] for row in report("revenue_to_date", **tables)}
    assert len(revenue_by_date) == 367
    assert revenue_by_date[date(2019, 3, 1)] == (200, 200, 300, None)
    assert revenue_by_date[date(2020, 2, 27)] == (0, 0, 400, None)
    assert revenue_by_date[date(2020, 2, 28)] == (0, 0, 400, 100)
    assert revenue_by_date[date(2020, 2, 29)] == (800, 800, 1200, 100)


def test_tied_customers_get_equal_rfm_scores(report):
    tables = make_payment_tables(
        ann={"2018-01-01": "5"},
        bo={"2018-01-01": "9"},
        cy={"2018-01-11": "9"},
        di={"2018-01-02": "10", "2018-01-11": "-1"},
    )
    expected = [
        ("ann", 10, 1, 500, 1, 1, 1),
        ("bo", 10, 1, 900, 1, 1, 2),
        ("cy", 0, 1, 900, 3, 1, 2),
        ("di", 0, 2, 900, 3, 4, 2),
    ]
    assert_same_rows(report("customer_rfm", **tables), expected)


def test_sales_cube_distinguishes_null_groups_from_subtotals(report):
    tables = make_payment_tables(A={"2018-01-01": None, "2018-02-01": None})
    tables["orders"] = [*tables["orders"][:2], order("lost", None)]
    tables["order_items"] = [
        make_item(row["order_id"], "p", "2") for row in tables["orders"]
    ]
    cube = {row[:4]: row[4:] for row in report("sales_cube", **tables)}
    assert len(cube) == 2 * (3 + 3 + 2 + 1)
    assert cube[7, None, None, None] == (3, 3, 1, 6.0)
    assert cube[5, None, "A", None] == (2, 2, 1, 4.0)
    for grouping_id in (1, 3, 5):
        assert cube[grouping_id, None, None, None] == (1, 1, 0, 2.0)


def test_change_audit_counts_only_changes_from_latest_update_per_order(report):
    def make_update(update_id, row, is_deleted=False):
        timestamps = dict.fromkeys(["changed_at", "received_at"], datetime(2018, 5, 1))
        return row | timestamps | {"update_id": update_id, "is_deleted": is_deleted}

    audit = report(
        "order_change_audit",
        orders=[
            order(order_id, "2018-01-01", "c")
            for order_id in ("a", "a", "gone", "same")
        ],
        order_updates=[
            make_update(1, {"order_id": "a"}, is_deleted=True),
            make_update(2, order("a", "2018-01-02", order_status="shipped")),
            make_update(3, {"order_id": "gone"}, is_deleted=True),
            make_update(4, {"order_id": "never there"}, is_deleted=True),
            make_update(5, order("same", "2018-1-1 00:00", "c")),
            make_update(6, order("new", None)),
        ],
    )
    expected = [
        (None, "added", 1),
        (None, "removed", 1),
        ("customer_id", "cleared", 1),
        ("order_status", "filled", 1),
        ("order_purchase_ts", "replaced", 1),
    ]
    assert_same_rows(audit, expected)


def test_customer_growth_counts_new_retained_lapsed_and_returning_customers(report):
    tables = make_purchase_tables(
        ann=["2018-01-31", "2018-02-01", "2018-04-09"], bo=["2018-01-02", "2018-01-03"]
    )
    expected = [
        ("2018-01", 2, 0, 0, 0),
        ("2018-02", 0, 1, 0, 1),
        ("2018-03", 0, 0, 0, 1),
        ("2018-04", 0, 0, 1, 0),
    ]
    assert_same_rows(report("customer_growth", **tables), expected)


def test_repurchase_curve_censors_customers_at_end_of_observation(report):
    tables = make_purchase_tables(
        quick=["2018-01-01", "2018-01-03", "2018-01-04"],
        slow=["2018-01-01", "2018-01-31"],
        once=["2018-01-01 08:00", "2018-01-01 20:00"],
        recent=["2018-01-26"],
    )
    expected = [(2, 4, 1, 1 / 4), (30, 2, 1, 1 - 3 / 4 * 1 / 2)]
    assert_same_rows(report("repurchase_curve", **tables), expected)


def test_revenue_bridge_reconciles_prior_and_current_revenue(report):
    prior_items = [make_item("2017", "kept", "10"), make_item("2017", "dropped", "3")]
    current_items = [
        *[make_item("2018", "kept", "12")] * 3,
        make_item("2018", "new", "7"),
        make_item("2018", "unpriced"),
    ]
    bridge = report(
        "revenue_bridge",
        orders=[order(year, f"{year}-06-01") for year in ("2016", "2017", "2018")],
        order_items=[*prior_items, *current_items, make_item("2016", "new", "99")],
    )
    assert bridge == [("unknown", 1300, 2000, 600, 700, 300, 4300)]


@pytest.mark.parametrize("max_copied_answers", [1, 100])
def test_seller_track_record_uses_only_data_available_before_purchase(
    report, max_copied_answers
):
    def make_delivered_order(order_id, purchase_day, delivery_day, estimated_day=None):
        return order(
            order_id,
            f"2018-01-{purchase_day}",
            order_delivered_customer_date=f"2018-01-{delivery_day}",
            order_estimated_delivery_date=estimated_day and f"2018-01-{estimated_day}",
        )

    orders = [
        make_delivered_order("a", 1, 3, 2),
        make_delivered_order("b", 3, 4),
        make_delivered_order("c", 3, 2, 9),
        make_delivered_order("d", 8, 9, 9),
    ]
    reviews = [
        ("a", "1", 2),
        ("a", "1", 2),
        ("a", "4", 3),
        ("b", "n/a", 5),
        ("c", "5", 1),
    ]
    actual = report(
        "seller_track_record",
        {"max_copied_answers": max_copied_answers},
        orders=orders * 2,
        order_items=[dict(order_id=order_id, seller_id="s") for order_id in "aabcd"],
        order_reviews=[
            dict(
                order_id=order_id,
                review_score=score,
                review_answer_timestamp=f"2018-01-{day}",
            )
            for order_id, score, day in reviews
        ],
    )
    expected = [
        ("a", "s", datetime(2018, 1, 1), 0, 0, None, 0, None),
        ("b", "s", datetime(2018, 1, 3), 1, 0, None, 2, 1.0),
        ("c", "s", datetime(2018, 1, 3), 1, 0, None, 2, 1.0),
        ("d", "s", datetime(2018, 1, 8), 3, 2, 1.0, 3, 2.0),
    ]
    assert_same_rows(actual, expected)
