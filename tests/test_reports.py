"""Tests for reports and audits against hand-calculated values. The unit price is 1 unless overridden."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tallyhouse.analytics import quality, revenue
from tallyhouse.tables import PRODUCTS, RETAILERS
from tests.support import make_df, sale, make_staged_df, values


@pytest.fixture
def sold(spark):
    """Return a factory that builds a staged sales DataFrame from (date, quantity[, field overrides]) tuples."""

    def make_row(
        sale_id: int, day: str | date, quantity: int, overrides: dict | None = None
    ) -> dict:
        return sale(
            sale_id,
            **{"price": "1", "date": day, "quantity": quantity, **(overrides or {})},
        )

    return lambda *sales: make_staged_df(
        spark, [make_row(sale_id, *fields) for sale_id, fields in enumerate(sales, 1)]
    )


def make_daily_rows(counts: list[int]) -> list[tuple]:
    return [
        (date(2024, 1, 1) + timedelta(day), 1)
        for day, count in enumerate(counts)
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "strays",
    [[], [("2014-01-06", 1), ("2042-01-06", 1)]],
    ids=["plain", "mistyped years"],
)
def test_constant_daily_volume_is_not_flagged(sold, strays):
    volumes_df = quality.compute_daily_volumes(
        sold(*make_daily_rows([20] * 60), *strays)
    ).filter("year(sale_date) IN (2023, 2024)")
    assert values(volumes_df, "usual_count", "volume") == [(20, "usual")] * 60


def test_duplicate_missing_and_partial_loads_in_latest_week_are_flagged(sold):
    volumes_df = quality.compute_daily_volumes(
        sold(*make_daily_rows([20] * 56 + [40, 20, 0, 1]))
    )
    assert values(volumes_df.filter("volume != 'usual'")) == [
        (date(2024, 2, 26), 40, 20, "high"),
        (date(2024, 2, 28), 0, 20, "low"),
        (date(2024, 2, 29), 1, 20, "low"),
    ]


def test_daily_volume_without_baseline_is_unclassified(sold):
    assert values(quality.compute_daily_volumes(sold(*make_daily_rows([3])))) == [
        (date(2024, 1, 1), 3, None, None)
    ]


def test_suspected_duplicates_include_returns_but_not_sales_with_different_text(sold):
    text_overrides = {"productname": "Tent", "channel": "Online", "location": "Rome"}
    sales_df = sold(
        ("2024-01-01", 1),
        ("2024-01-01", 1, text_overrides),
        *[("2024-01-02", -2, {"brand": None})] * 3,
    )
    actual = values(
        quality.find_suspected_duplicate_sales(sales_df),
        "sales_count",
        "first_sale_id",
        "last_sale_id",
        "excess_revenue",
    )
    assert actual == [(3, 3, 5, -4)]


def test_placeholder_counts_as_missing_location_only_for_stores(sold):
    location_overrides = [
        {"location": "None"},
        {"location": None},
        {"location": ""},
        {"location": None, "channel": "Online"},
    ]
    assert values(
        quality.find_stores_without_location(
            sold(*(("2024-01-01", 1, overrides) for overrides in location_overrides))
        )
    ) == [(5, "Shop", 2)]


def test_lost_revenue_of_orphan_sales_excludes_returns(spark, sold):
    sales_df = sold(
        ("2024-01-01", 1),
        ("2024-01-01", 7, {"productid": 11}),
        ("2024-01-01", -2, {"productid": 11}),
    )
    products_df = make_df(spark, PRODUCTS, [{"product_id": 10}])
    assert values(quality.find_orphan_sales(sales_df, products_df, "product_id")) == [
        (11, 2, 7)
    ]


def test_attribute_conflicts_break_ties_by_smallest_value_with_nulls_last(sold):
    sales_df = sold(
        *(
            ("2024-01-01", 1, {"brand": brand})
            for brand in [None, None, "Zed", "Zed", "Bee", "Bee", "Ace"]
        )
    )
    assert values(
        quality.find_attribute_conflicts(sales_df, "product_id", ["brand", "category"])
    ) == [(10, "brand", 4, "Bee", 5)]


def test_reconciliation_explains_filtered_unmatched_and_overcounted_revenue(
    spark, sold
):
    sales_df = sold(
        ("2024-01-01", 10), ("2024-01-02", -3), ("2024-01-03", 4, {"retailerid": 6})
    )
    dimensions = make_df(spark, PRODUCTS, [{"product_id": 10}] * 3), make_df(
        spark, RETAILERS, [{"retailer_id": 5}]
    )
    assert values(quality.reconcile_revenue(sales_df, *dimensions)) == [
        (2024, 1, 11, -3, 4, 20, 30)
    ]


def test_reporting_gaps_require_fourteen_days_and_open_gaps_end_at_latest_date(sold):
    sales_df = sold(
        ("2024-01-01", 1),
        ("2024-01-15", 1),
        ("2024-01-30", 1),
        ("2024-02-20", 1, {"retailerid": 6}),
    )
    assert values(quality.find_reporting_gaps(sales_df)) == [
        (5, date(2024, 1, 16), date(2024, 1, 29), 14, False),
        (5, date(2024, 1, 31), date(2024, 2, 20), 21, True),
    ]


def test_renamed_product_is_aggregated_under_latest_name(sold):
    sales_df = sold(("2024-01-20", 2, {"productname": "Light"}), ("2024-01-05", 3))
    assert values(
        revenue.monthly_sales_by_latest_names(sales_df),
        "product_name",
        "total_quantity",
    ) == [("Light", 5)]


def test_cube_subtotal_counts_distinct_products_across_channels(sold):
    cube_df = revenue.build_category_channel_cube(
        sold(("2024-01-01", 2), ("2024-01-02", 3, {"channel": "None"}))
    )
    actual = values(
        cube_df.filter("NOT all_categories"),
        "all_channels",
        "channel",
        "total_revenue",
        "product_count",
    )
    assert actual == [(False, "Offline", 2, 1), (False, None, 3, 1), (True, None, 5, 1)]


def test_net_revenue_subtracts_returns(sold):
    sales_df = sold(
        ("2024-01-01", 8), ("2024-01-02", -2), ("2024-01-03", -5, {"price": "0"})
    )
    assert values(revenue.compute_net_revenue(sales_df)) == [
        (2024, 1, "Home", 1, 8, 2, 6, 0.25)
    ]


def test_top_products_break_ties_by_name_and_report_share_of_total_revenue(sold):
    sales_df = sold(
        *(
            ("2024-01-01", units, {"productname": name})
            for name, units in [("C", 2), ("B", 2), ("A", 4)]
        )
    )
    actual = values(
        revenue.get_top_products(sales_df, places=2),
        "position",
        "product_name",
        "revenue_share",
    )
    assert actual == [(1, "A", 0.5), (2, "B", 0.25)]


def test_growth_compares_with_exactly_one_month_and_one_year_before(sold):
    sales_df = sold(
        ("2023-03-01", 2),
        ("2024-01-01", 9),
        ("2024-03-01", 3),
        ("2024-03-01", 9, {"brand": "Other"}),
    )
    march_df = revenue.compute_brand_growth(sales_df).filter(
        "brand = 'Acme' AND year = 2024 AND month = 3"
    )
    assert values(march_df, "previous_month_revenue", "year_ratio", "market_share") == [
        (None, 1.5, 0.25)
    ]


def test_rolling_totals_count_calendar_days(sold):
    days = [
        "2024-01-07",
        "2024-01-08",
        "2024-01-28",
        "2024-01-29",
        "2024-02-01",
        "2024-02-04",
    ]
    rolling_df = revenue.compute_rolling_revenue(
        sold(*((day, 2**i) for i, day in enumerate(days)))
    )
    assert values(rolling_df)[-1] == (5, date(2024, 2, 4), 32, 56, 62, 48)


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(sold):
    sales_df = sold(
        *(
            ("2024-01-01", units, {"productid": key})
            for key, units in [(1, 79), (2, 11), (3, 5), (4, 5)]
        )
    )
    assert values(revenue.assign_abc_classes(sales_df), "product_id", "abc_class") == [
        (1, "A"),
        (2, "A"),
        (3, "B"),
        (4, "C"),
    ]


def test_revenue_bridge_computes_volume_effect_at_prior_year_price(sold):
    sales_df = sold(
        ("2021-05-01", 1),
        ("2023-05-01", 10, {"price": "2"}),
        ("2024-05-01", 15, {"price": "3"}),
    )
    assert values(revenue.build_revenue_bridge(sales_df)) == [
        (10, 2024, 45, 20, 10, 15)
    ]


def test_cohort_size_includes_inactive_members(sold):
    sales_df = sold(
        ("2024-01-31", 1),
        ("2024-01-02", 2, {"retailerid": 6}),
        ("2024-03-01", 4),
        ("2023-12-01", -1),
    )
    assert values(revenue.compute_cohort_activity(sales_df)) == [
        (date(2024, 1, 1), 0, 2, 2, 3),
        (date(2024, 1, 1), 2, 1, 2, 4),
    ]
