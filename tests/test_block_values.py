"""Every building block returns what plain SQL over the raw tables returns."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from shopaudit.functions.expressions import r2
from shopaudit.plans import _sql as S
from shopaudit.plans import blocks
from shopaudit.plans.site import EVENTS_SQL, LEAD_TIME_SQL, REPEAT_BUYERS_SQL, REPEAT_ORDERS_SQL
from shopaudit.sources.tables import SchemaMismatch, Shop

YM = "year(delivered_at)::INT AS year, month(delivered_at)::INT AS month"
MONTHLY = f"WITH {S.SETTLED} SELECT {YM}, {{}} FROM settled GROUP BY 1, 2"
SUMMED = f"WITH {S.SETTLED}, s AS (SELECT {YM}, {S.SUMS} FROM settled GROUP BY 1, 2) SELECT year, month, {{}} FROM s"
COUNTRY = f"{S.SETTLED_USERS}, g AS (SELECT {YM}, country, {S.SUMS}, count(DISTINCT order_id) AS orders FROM settled_u GROUP BY 1, 2, 3)"
KNOWN = "user_id IN (SELECT id FROM users)"
RATE = S.pct("count(*) FILTER (WHERE is_returned)", "count(*)")

BLOCKS = {
    "scan_order_items": "SELECT * FROM order_items",
    "scan_products": "SELECT * FROM products",
    "scan_orders": "SELECT * FROM shop_orders",
    "scan_users": "SELECT * FROM users",
    "scan_events": "SELECT * FROM web_events",
    "project_columns": f"""WITH {S.SETTLED} SELECT order_id, category, brand, price AS sale_price, cost,
        price - cost AS margin, status, delivered_at FROM settled""",
    "project_extend": "SELECT *, status = 'Returned' AS is_returned, strftime(delivered_at, '%Y-%m') AS period FROM order_items",
    "filter_date_window": f"SELECT * FROM order_items WHERE {S.in_window('delivered_at')}",
    "filter_equals": f"SELECT id AS product_id, category, brand, cost, retail_price FROM products WHERE category = '{S.CATEGORY}'",
    "filter_in_list": "SELECT * FROM order_items WHERE status IN ('Complete', 'Returned')",
    "filter_month_of_year": f"WITH {S.SETTLED} SELECT * FROM settled WHERE month(delivered_at) = 1",
    "filter_audit_scope": f"WITH {S.SETTLED} SELECT * FROM settled",
    "join_sales": f"""WITH {S.ITEMS} SELECT i.id AS item_id, i.order_id, i.product_id, i.status, i.sale_price AS price,
        i.returned_at AS item_returned_at, i.status = 'Returned' AS is_returned, p.category, p.brand, p.cost,
        p.retail_price, o.user_id, o.created_at AS order_created_at, o.delivered_at
        FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.id = i.product_id""",
    "join_sales_customers": f"WITH {S.SETTLED_USERS} SELECT * FROM settled_u WHERE {KNOWN}",
    "join_sales_left": f"""WITH {S.ITEMS} SELECT i.id AS item_id, i.order_id, i.product_id, i.status,
        i.status = 'Returned' AS is_returned, i.sale_price AS price, i.delivered_at, p.category, p.brand, p.cost,
        p.retail_price, o.user_id, u.country, u.gender, u.traffic_source
        FROM items i JOIN products p ON p.id = i.product_id LEFT JOIN shop_orders o ON o.order_id = i.order_id
        LEFT JOIN users u ON u.id = o.user_id WHERE {S.in_window('i.delivered_at')} AND p.category = '{S.CATEGORY}'""",
    "join_monthly_kpis": f"""WITH {COUNTRY}, {EVENTS_SQL} SELECT g.* EXCLUDE (orders), sessions, purchases
        FROM g LEFT JOIN funnel ON y = year AND m = month""",
    "join_using": f"""WITH {S.SETTLED}, s AS (SELECT {YM}, sum(price) AS revenue FROM settled GROUP BY 1, 2), {REPEAT_ORDERS_SQL}
        SELECT year, month, revenue, orders, repeat_orders, pct AS repeat_order_pct FROM s LEFT JOIN ro ON y = year AND m = month""",
    "join_grand_total": f"""WITH {S.SETTLED_USERS} SELECT gender, sum(price) AS revenue, sum(sum(price)) OVER () AS revenue_total
        FROM settled_u WHERE {KNOWN} GROUP BY 1""",
    "agg_group_by": f"WITH {COUNTRY} SELECT * FROM g",
    "agg_count_rows": MONTHLY.format("count(*) AS items"),
    "agg_count_values": f"""SELECT year(created_at)::INT AS year, month(created_at)::INT AS month, count(*) AS orders,
        count(user_id) AS orders_with_customer FROM shop_orders WHERE {S.in_window('created_at')} GROUP BY 1, 2""",
    "agg_count_distinct": MONTHLY.format("count(DISTINCT order_id) AS orders"),
    "agg_count_if": MONTHLY.format("count(*) FILTER (WHERE is_returned) AS returned"),
    "agg_sum": MONTHLY.format("sum(price) AS revenue, sum(cost) AS cost_sum, sum(price - cost) AS margin"),
    "agg_avg": MONTHLY.format("sum(price)::DOUBLE / count(price) AS mean_price"),
    "agg_global": f"WITH {S.SETTLED} SELECT {S.SUMS}, count(DISTINCT order_id) AS orders FROM settled",
    "agg_two_level": f"WITH {REPEAT_BUYERS_SQL} SELECT y AS year, m AS month, buyers, repeat_buyers, pct AS repeat_buyer_pct FROM rb",
    "window_partition_total": f"WITH {COUNTRY} SELECT year, month, country, revenue, sum(revenue) OVER (PARTITION BY year, month) AS month_revenue FROM g",
    "sort_ascending": f"WITH {COUNTRY} SELECT * FROM g ORDER BY year, month, country NULLS FIRST",
    "sort_descending_hidden": f"WITH {S.SETTLED_USERS} SELECT gender, {S.r('sum(price)')} AS revenue FROM settled_u WHERE {KNOWN} GROUP BY 1 ORDER BY sum(price) DESC",
    "sort_mixed": f"""WITH {S.SETTLED_USERS} SELECT year(delivered_at)::INT AS year, traffic_source, {S.r(RATE)} AS return_rate_pct
        FROM settled_u WHERE {KNOWN} GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2 NULLS FIRST""",
    "fn_to_date": "SELECT order_id, created_at::DATE AS created_date, delivered_at::DATE AS delivered_date FROM shop_orders",
    "fn_year_month": f"SELECT order_id, {YM} FROM shop_orders",
    "fn_current_date": "SELECT * FROM shop_orders WHERE delivered_at::DATE BETWEEN DATE '2025-01-01' AND current_date",
    "fn_day_diff": """SELECT order_id, date_sub('day', created_at, shipped_at) AS elapsed_days,
        date_diff('day', created_at::DATE, shipped_at::DATE) AS calendar_days FROM shop_orders""",
    "fn_period_label": """SELECT order_id, strftime(delivered_at, '%Y') AS year, strftime(delivered_at, '%m') AS month,
        strftime(delivered_at, '%Y-%m') AS period FROM shop_orders""",
    "fn_round": "SELECT id, sale_price, round(sale_price * 0.15, 2)::DOUBLE AS return_cost FROM order_items",
    "fn_safe_divide": f"SELECT id, {S.div('cost', 'retail_price')} AS cost_ratio FROM products",
    "fn_arithmetic": f"WITH {S.SETTLED} SELECT item_id, price - cost AS margin, price > cost AS profitable FROM settled",
    "kpi_order_count": MONTHLY.format("count(DISTINCT order_id) AS orders"),
    "kpi_item_count": MONTHLY.format("count(*) AS items"),
    "kpi_revenue": MONTHLY.format("sum(price)::DOUBLE AS revenue"),
    "kpi_total_cost": MONTHLY.format("sum(cost)::DOUBLE AS total_cost"),
    "kpi_gross_margin": MONTHLY.format("sum(price - cost)::DOUBLE AS margin"),
    "kpi_avg_order_value": MONTHLY.format(f"{S.r(S.div('sum(price)', 'count(DISTINCT order_id)'))} AS aov"),
    "kpi_gross_margin_pct": SUMMED.format(f"{S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct"),
    "kpi_return_rate_pct": MONTHLY.format(f"{S.r(RATE)} AS return_rate_pct"),
    "kpi_return_cost": SUMMED.format(f"{S.r(S.return_cost())} AS return_cost"),
    "kpi_net_margin_pct": SUMMED.format(f"{S.r(S.net_pct())} AS net_margin_pct"),
    "kpi_sessions": f"WITH {EVENTS_SQL} SELECT y AS year, m AS month, sessions, purchases FROM funnel",
    "kpi_conversion_rate": f"WITH {EVENTS_SQL} SELECT y AS year, m AS month, {S.r('conv')} AS conversion_rate_pct FROM funnel",
    "kpi_bounce_rate": f"WITH {EVENTS_SQL} SELECT y AS year, m AS month, {S.r('bounce')} AS bounce_rate_pct FROM funnel",
    "kpi_lead_time": f"WITH {LEAD_TIME_SQL} SELECT y AS year, m AS month, {S.r('elapsed')} AS avg_lead_time_days FROM lead",
    "kpi_repeat_buyer_rate": f"WITH {REPEAT_BUYERS_SQL} SELECT y AS year, m AS month, {S.r('pct')} AS repeat_buyer_pct FROM rb",
    "kpi_repeat_order_rate": f"WITH {REPEAT_ORDERS_SQL} SELECT y AS year, m AS month, {S.r('pct')} AS repeat_order_pct FROM ro",
    "kpi_revenue_share": f"""WITH {S.SETTLED_USERS} SELECT country, {S.r(S.pct('sum(price)', 'sum(sum(price)) OVER ()'))} AS revenue_share_pct
        FROM settled_u GROUP BY 1""",
    "kpi_revenue_share_in_month": f"""WITH {COUNTRY} SELECT year, month, country,
        {S.r(S.pct('revenue', 'sum(revenue) OVER (PARTITION BY year, month)'))} AS revenue_share_pct FROM g""",
}


@pytest.mark.parametrize("name", BLOCKS)
def test_block_values(spark, duck, sf001, name):
    want = duck.execute(BLOCKS[name])
    names = [c[0] for c in want.description]
    got = getattr(blocks, name)(spark, sf001)
    assert sorted(got.columns) == sorted(names)
    rows = got.select(*names).collect()
    assert rows
    assert_same_rows(rows, want.fetchall(), ordered=name.startswith("sort_"))


def test_halves_round_away_from_zero(spark):
    row = spark.sql("SELECT 77.57D / 2 AS a, -77.57D / 2 AS b, 0.1D * 3 AS c, CAST(1.005 AS DECIMAL(18,3)) AS d").select(
        *(r2(c).alias(c) for c in "abcd")).first()
    assert tuple(row) == (38.79, -38.79, 0.3, 1.01)


def test_every_file_must_match_its_schema_also_after_a_replacement(spark, sf001):
    base = tempfile.mkdtemp(prefix="schema-")
    folder = os.path.join(base, "products.parquet")
    os.makedirs(folder)
    whole = pq.read_table(os.path.join(sf001, "products.parquet"))
    shutil.copy(os.path.join(sf001, "products.parquet"), os.path.join(folder, "a.parquet"))
    pq.write_table(whole.slice(0, 5), os.path.join(folder, "b.parquet"))
    assert Shop.load(spark, base).products.count() == whole.num_rows + 5
    pq.write_table(whole.slice(0, 5).drop_columns(["cost"]), os.path.join(folder, "b.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column cost"):
        Shop.load(spark, base).products
