"""Business measures of the returns audit.

Reports aggregate in two steps.  :func:`sales_sums` gives the additive sums of a group
(items, returned items, revenue, margin, priced items); every rate is then derived from
those sums by :func:`with_sales_rates`.  Because the sums are additive, a report can sum
them again at a coarser grain (month to year, product to category) and derive rates there,
which keeps each report to one pass over the items.

Money is summed as exact decimals, then cast to double before dividing, so results do not
depend on partitioning.  Rounding happens only on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopaudit.functions.expressions import pct, r2, safe_div

# Input columns of a sales base (see ``shopaudit.operators.sales``).
PRICE, COST, RETURNED_FLAG, ORDER = "price", "cost", "is_returned", "order_id"


def items() -> Column:
    return F.count(F.lit(1)).alias("items")


def returned() -> Column:
    return F.count_if(F.col(RETURNED_FLAG)).alias("returned")


def revenue() -> Column:
    return F.sum(PRICE).alias("revenue")


def margin() -> Column:
    """Sum of per-item margins; an item with NULL price or cost adds nothing."""
    return F.sum(F.col(PRICE) - F.col(COST)).alias("margin")


def cost_sum() -> Column:
    return F.sum(COST).alias("cost_sum")


def priced_items() -> Column:
    return F.count(PRICE).alias("priced")


def orders() -> Column:
    return F.count_distinct(ORDER).alias("orders")


def sales_sums(with_orders: bool = False) -> list[Column]:
    """The additive sums every rate is derived from."""
    sums = [items(), returned(), revenue(), margin(), priced_items()]
    if with_orders:
        sums.append(orders())
    return sums


def resum(with_orders: bool = False) -> list[Column]:
    """Sum :func:`sales_sums` again at a coarser grain (distinct orders excepted)."""
    cols = [F.sum("items").alias("items"), F.sum("returned").alias("returned"),
            F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"),
            F.sum("priced").alias("priced")]
    if with_orders:
        cols.append(F.sum("orders").alias("orders"))
    return cols


def mean_price(revenue_col: str = "revenue", priced_col: str = "priced") -> Column:
    """Mean of non-NULL prices."""
    return safe_div(revenue_col, priced_col)


def return_cost(rate: float, returned_col: str = "returned") -> Column:
    """Returned items x mean price of all the group's items x rate (not additive)."""
    return F.col(returned_col).cast("double") * mean_price() * F.lit(float(rate))


def gross_margin_pct() -> Column:
    return pct("margin", "revenue")


def return_rate_pct() -> Column:
    return pct("returned", "items")


def net_margin_pct(rate: float) -> Column:
    return pct(F.col("margin").cast("double") - return_cost(rate), F.col("revenue"))


def with_sales_rates(df: DataFrame, rate: float) -> DataFrame:
    """Add unrounded rates to a frame of :func:`sales_sums`."""
    return df.withColumns({
        "gross_margin_pct": gross_margin_pct(),
        "return_rate_pct": return_rate_pct(),
        "return_cost": return_cost(rate),
        "net_margin_pct": net_margin_pct(rate),
    })


def money(c: str) -> Column:
    """A decimal or double sum as a double rounded to cents."""
    return r2(F.col(c))


# Sums that can be added and subtracted: a missing term counts as 0, and the numbers of terms
# tell an empty sum apart.
CHANGES = ("items", "returned", "priced", "costed", "revenue", "margin")


def signed_sums(sign: Column | int = 1) -> list[Column]:
    """The sums of a group of sold items as changes: added for ``sign`` 1, taken off for -1."""
    sign, gain = F.lit(sign) if isinstance(sign, int) else sign, F.col(PRICE) - F.col(COST)
    zero = F.lit(0).cast("decimal(18,2)")
    return [F.coalesce(F.sum(sign * x), F.lit(0)).cast(kind).alias(name) for name, x, kind in (
        ("items", F.lit(1), "long"), ("returned", F.col(RETURNED_FLAG).cast("int"), "long"),
        ("priced", F.col(PRICE).isNotNull().cast("int"), "long"), ("costed", gain.isNotNull().cast("int"), "long"),
        ("revenue", F.coalesce(PRICE, zero), "decimal(28,2)"), ("margin", F.coalesce(gain, zero), "decimal(28,2)"))]


def from_changes(df: DataFrame) -> DataFrame:
    """Give summed changes the meaning of :func:`sales_sums`: a sum without terms is NULL."""
    return df.withColumns({"revenue": F.when(F.col("priced") > 0, F.col("revenue")),
                           "margin": F.when(F.col("costed") > 0, F.col("margin"))})
