"""Profitability and returns audit of an online clothing shop, as Spark DataFrame jobs.

The package reads six raw tables (products, users, shop_orders, order_items, web_events,
order_updates), cleans them, and computes revenue, margins, return rates and costs,
conversion, bounce, lead time and repeat purchasing.  It then combines them into monthly
scorecards, segment and market comparisons, alerts, what-if analyses and streaming
monitors.

Layout:

* ``sources``   - declared schemas, validated reads, cleaning and quarantine.
* ``functions`` - scalar expressions (rounding, safe division, labels) and measures.
* ``operators`` - reusable DataFrame building blocks (sales bases, funnels, rankings,
  graph and basket operators, sketches, models).
* ``plans``     - the audit reports, one function per report taking ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the event and order-feed jobs.
"""

from shopaudit.params import AuditScope, DEFAULT_SCOPE

__all__ = ["AuditScope", "DEFAULT_SCOPE"]
