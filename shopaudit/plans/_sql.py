"""Pieces of portable SQL for the reports' reference queries.

Each report module keeps, beside its Spark code, a SQL statement that states what the
report returns in plain relational terms.  The statements run on DuckDB over views named
like the raw tables and serve as independent checks of the DataFrame plans.  These helpers
spell the shared parts once: the rounding rule, safe percentages and the settled base.
"""

from __future__ import annotations

from shopaudit.params import DEFAULT_SCOPE

START = DEFAULT_SCOPE.start.isoformat()
END = DEFAULT_SCOPE.end.isoformat()
CATEGORY = DEFAULT_SCOPE.category


def r(expr: str, digits: int = 2) -> str:
    """Round half away from zero, by the shortest decimal form of the double."""
    return f"round(({expr})::DOUBLE::VARCHAR::DECIMAL(38, 18), {digits})::DOUBLE"


def div(a: str, b: str) -> str:
    return f"(({a})::DOUBLE / nullif(({b})::DOUBLE, 0))"


def pct(a: str, b: str) -> str:
    return f"({div(a, b)} * 100.0)"


def in_window(ts: str) -> str:
    return f"CAST({ts} AS DATE) BETWEEN DATE '{START}' AND DATE '{END}'"


ITEMS = "items AS (SELECT DISTINCT * FROM order_items)"

# Each event id and each update id once: the copy that arrived first.
FIRST_EVENTS = ("ev1 AS (SELECT * FROM web_events "
                "QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1)")
FIRST_UPDATES = ("up1 AS (SELECT * FROM order_updates "
                 "QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY ingested_at) = 1)")

# Settled items of the audited category on the order delivery clock, one row per item id.
SETTLED = f"""{ITEMS},
settled AS (
  SELECT i.id AS item_id, i.order_id, i.product_id, i.status, i.sale_price AS price,
         i.returned_at AS item_returned_at, (i.status = 'Returned') AS is_returned,
         p.category, p.brand, p.cost, p.retail_price,
         o.user_id, o.created_at AS order_created_at, o.delivered_at
  FROM items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.id = i.product_id
  WHERE p.category = '{CATEGORY}'
    AND i.status IN ('Complete', 'Returned')
    AND {in_window('o.delivered_at')}
)"""

# The settled base with customers left-joined through the order.
SETTLED_USERS = f"""{SETTLED},
settled_u AS (
  SELECT s.*, u.country, u.gender, u.traffic_source
  FROM settled s LEFT JOIN users u ON u.id = s.user_id
)"""

# Additive sums of a group, as in ``shopaudit.functions.measures.sales_sums``.
SUMS = """count(*) AS items,
  count(*) FILTER (WHERE is_returned) AS returned,
  sum(price) AS revenue,
  sum(price - cost) AS margin,
  count(price) AS priced"""


def return_cost(rate: float = 0.15) -> str:
    return f"(returned::DOUBLE * {div('revenue', 'priced')} * {rate})"


def net_pct(rate: float = 0.15) -> str:
    return pct(f"margin::DOUBLE - {return_cost(rate)}", "revenue")
