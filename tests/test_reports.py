"""Report semantics on small hand-built stars: ties, same-day lines, gaps and bands."""

from __future__ import annotations

import datetime as dt

from shopstar.plans import reports, warehouse
from tests.builders import D, header, line, source


def star_of(spark, headers, items, **kw):
    return warehouse.build_star(spark, source(spark, headers=headers, items=items, **kw))


def test_top_k_ties_go_to_lower_id_and_means_are_exact(spark):
    day = dt.date(2024, 5, 1)
    star = star_of(spark, [header(1, 1, day, "0"), header(2, 2, day, "0"), header(3, 3, day, "0")],
                   [line(100, 1, 12, 1, "1.00"), line(101, 2, 11, 1, "1.01"), line(102, 3, 10, 1, "2.01")])
    top = [(r["product_id"], r["total_revenue"]) for r in reports.top_products_brief(star, n=2).collect()]
    assert top == [(10, D("2.01")), (11, D("1.01"))]
    clv = [r["customer_id"] for r in reports.customer_lifetime_value(star, n=3).collect()]
    assert clv == [3, 2, 1]
    cat = {r["category_id"]: (r["num_products"], r["avg_item_value"]) for r in reports.revenue_by_category(star).collect()}
    assert cat == {1: (1, D("2.01")), 2: (2, D("1.01"))}  # mean of 1.00 and 1.01 rounds up


def test_purchase_history_same_day_lines_share_running_spend(spark):
    d1, d2 = dt.date(2024, 1, 10), dt.date(2024, 1, 15)
    star = star_of(
        spark,
        [header(1, 1, d1, "0"), header(2, 1, d1, "0"), header(3, 1, d2, "0"), header(4, 2, d1, "0")],
        [line(100, 1, 10, 1, "50.00"), line(101, 2, 10, 1, "30.00"), line(102, 3, 10, 1, "30.00"),
         line(103, 3, 11, 1, "40.00"), line(104, 4, 10, 1, "1.00")],
    )
    rows = [tuple(r) for r in reports.customer_purchase_history(star, customers=1, first=3)
            .select("order_id", "order_sequence", "prev_order_date", "days_since_prev_order", "cumulative_spending",
                    "order_value_percentile").collect()]
    # lines of customer 1 by amount: 30, 30, 40, 50 -> ranks 1, 1, 3, 4 of 4
    assert rows == [
        (1, 1, None, None, D("80.00"), D("100.0")),
        (2, 2, d1, 0, D("80.00"), D("0.0")),
        (3, 3, d1, 5, D("150.00"), D("0.0")),
    ]


def test_year_over_year_steps_over_years_without_sales(spark):
    star = star_of(
        spark,
        [header(1, 1, dt.date(2021, 3, 1), "0"), header(2, 1, dt.date(2023, 3, 1), "0"),
         header(3, 1, dt.date(2023, 4, 1), "0")],
        [line(100, 1, 10, 1, "100.00"), line(101, 2, 10, 1, "90.00"), line(102, 3, 10, 1, "5.00")],
    )
    rows = [tuple(r) for r in reports.year_over_year_revenue(star).collect()]
    assert rows == [
        (2023, "March", D("90.00"), 1, D("100.00"), D("-10.00")),
        (2023, "April", D("5.00"), 1, None, None),
        (2021, "March", D("100.00"), 1, None, None),
    ]


def test_daily_windows_step_over_calendar_gaps(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 5, 9, 10, 11, 12, 13)]
    headers = [header(i, 1, d, "0") for i, d in enumerate(days, 1)]
    items = [line(100 + i, i, 10, 1, f"{i}.00") for i in range(1, 9)]
    star = star_of(spark, headers, items)
    rows = reports.daily_running_totals(star).orderBy("calendar_date").collect()
    assert [r["cumulative_revenue"] for r in rows] == [D(x) for x in ("1.00", "3.00", "6.00", "10.00", "15.00",
                                                                        "21.00", "28.00", "36.00")]
    assert abs(rows[-1]["moving_avg_7day"] - (2 + 3 + 4 + 5 + 6 + 7 + 8) / 7) < 1e-9
    assert rows[0]["day_over_day_change"] is None and rows[2]["day_over_day_change"] == D("1.00")
    cur = reports.current_year_daily_sales(star, as_of=dt.date(2024, 6, 1)).orderBy("calendar_date").collect()
    assert cur[-1]["revenue_7day_moving_avg"] == D("35.00")


def test_current_year_window_never_reaches_the_previous_year(spark):
    star = star_of(spark, [header(1, 1, dt.date(2023, 12, 31), "0"), header(2, 1, dt.date(2024, 1, 1), "0")],
                   [line(100, 1, 10, 1, "7.00"), line(101, 2, 10, 1, "3.00")])
    rows = [tuple(r) for r in reports.current_year_daily_sales(star, as_of=dt.date(2024, 12, 31)).collect()]
    assert rows == [(dt.date(2024, 1, 1), "Monday", 1, 1, D("3.00"), D("3.00"))]


def test_segment_bounds_are_inclusive(spark):
    day = dt.date(2024, 5, 1)
    star = star_of(spark, [header(1, 1, day, "0"), header(2, 2, day, "0"), header(3, 3, day, "0")],
                   [line(100, 1, 10, 1, "1000.00"), line(101, 2, 10, 1, "999.99"), line(102, 3, 10, 1, "10000.00")])
    got = {r["customer_segment"]: r["num_customers"] for r in reports.customer_segments(star).collect()}
    assert got == {"VIP (10k+)": 1, "Regular (1k-5k)": 1, "Occasional (<1k)": 1}
    assert reports.segment_labels((1_200_000, 900_000, 600_000))[0] == "VIP (1200k+)"


def test_favourite_category_counts_lines_not_spend(spark):
    day = dt.date(2024, 5, 1)
    star = star_of(spark, [header(1, 1, day, "0")],
                   [line(100, 1, 10, 1, "500.00"), line(101, 1, 11, 1, "1.00"), line(102, 1, 12, 1, "1.00")])
    row = reports.top_customers_favorite_category(star, n=1).first()
    assert (row["customer_rank"], row["favorite_category"], row["spending_in_category"]) == (1, "Toys", D("2.00"))


def test_cohort_size_counts_buyers_active_that_month(spark):
    star = star_of(
        spark,
        [header(1, 1, dt.date(2024, 1, 5), "0"), header(2, 2, dt.date(2024, 1, 6), "0"),
         header(3, 1, dt.date(2024, 2, 5), "0"), header(4, 3, dt.date(2024, 2, 7), "0")],
        [line(100, 1, 10, 1, "1.00"), line(101, 2, 10, 1, "2.00"), line(102, 3, 10, 1, "3.00"),
         line(103, 4, 10, 1, "4.00")],
    )
    rows = [tuple(r)[:5] for r in reports.cohort_revenue(star).collect()]
    assert rows == [("2024-02", 2024, 2, 1, D("4.00")), ("2024-01", 2024, 1, 2, D("3.00")),
                    ("2024-01", 2024, 2, 1, D("3.00"))]


def test_tree_revenue_rolls_up_to_roots(spark):
    cats = [(1, "Home", None, None, None), (2, "Toys", None, 1, None), (3, "Kites", None, 2, None),
            (8, "Loop A", None, 9, None), (9, "Loop B", None, 8, None)]
    prods = [(10, "Lamp", 1, D("1.00"), 1, None), (11, "Kite", 3, D("1.00"), 1, None), (12, "Odd", 8, D("1.00"), 1, None)]
    star = star_of(spark, [header(1, 1, dt.date(2024, 1, 1), "0")],
                   [line(100, 1, 10, 1, "1.00"), line(101, 1, 11, 2, "5.00"), line(102, 1, 12, 1, "7.00")],
                   categories=cats, products=prods)
    got = {r["category_id"]: tuple(r)[1:] for r in reports.category_tree_revenue(star).collect()}
    assert got == {1: (1, D("1.00"), D("11.00"), 2), 2: (2, D("0.00"), D("10.00"), 1), 3: (3, D("10.00"), D("10.00"), 1)}


def test_cohort_retention_counts_returning_customers(spark):
    star = star_of(
        spark,
        [header(1, 1, dt.date(2024, 1, 5), "0"), header(2, 2, dt.date(2024, 1, 9), "0"),
         header(3, 3, dt.date(2024, 1, 20), "0"), header(4, 1, dt.date(2024, 3, 2), "0"),
         header(5, 3, dt.date(2024, 2, 2), "0")],
        [line(100 + i, i, 10, 1, "1.00") for i in range(1, 6)],
    )
    rows = [tuple(r) for r in reports.cohort_retention(star).collect()]
    assert rows == [
        ("2024-01", 0, 3, 3, D("1.0000")),
        ("2024-01", 1, 3, 1, D("0.3333")),
        ("2024-01", 2, 3, 1, D("0.3333")),
    ]
