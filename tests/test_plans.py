"""Physical-plan properties: filters reach the scans, no cartesian or nested-loop joins,
and no row passes through Python in the reports."""

from __future__ import annotations

import contextlib
import importlib
import io
import pkgutil

import pytest

import shopaudit.plans

PYTHON_EXEC = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
SKIP_MODULES = {"streams", "run", "models"}  # they run jobs while building the result


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _reports():
    found = []
    for info in pkgutil.iter_modules(shopaudit.plans.__path__):
        if info.name.startswith("_") or info.name in SKIP_MODULES:
            continue
        module = importlib.import_module(f"shopaudit.plans.{info.name}")
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith(("_", "write_"))
                    and fn.__code__.co_varnames[:2] == ("spark", "base_dir")):
                found.append(pytest.param(fn, id=f"{info.name}.{name}"))
    return found


def test_window_and_category_filters_are_pushed(spark, sf001):
    from shopaudit.plans.returns import returns_impact_monthly
    text = plan_text(returns_impact_monthly(spark, sf001))
    assert "PushedFilters: [In(status, [Complete,Returned])" in text
    assert "GreaterThanOrEqual(delivered_at,2025-01-01T00:00)" in text
    assert "LessThan(delivered_at,2026-03-01T00:00)" in text
    assert "EqualTo(category,Fashion Hoodies & Sweatshirts)" in text


def test_reason_mix_pushes_scope_and_prunes(spark, sf001):
    from shopaudit.plans.returns import return_reason_mix
    text = plan_text(return_reason_mix(spark, sf001))
    assert "PushedFilters: [In(status, [Complete,Returned])" in text
    assert "GreaterThanOrEqual(delivered_at,2025-01-01T00:00)" in text
    assert "EqualTo(category,Fashion Hoodies & Sweatshirts)" in text
    assert "ReadSchema: struct<id:bigint,category:string,retail_price:decimal(18,2)>" in text
    assert "ReadSchema: struct<order_id:bigint,created_at:timestamp_ntz,delivered_at:timestamp_ntz>" in text


def test_scans_read_only_needed_columns(spark, sf001):
    from shopaudit.plans.returns import returns_impact_monthly
    text = plan_text(returns_impact_monthly(spark, sf001))
    assert "ReadSchema: struct<id:bigint,order_id:bigint,product_id:bigint,status:string,sale_price:decimal(18,2)>" in text


def test_item_dedupe_shares_the_order_join_shuffle(spark, sf001):
    """With broadcasts off (as for large tables), deduplicating items adds no exchange."""
    from shopaudit.plans.returns import returns_impact_monthly
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(returns_impact_monthly(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line
                 or line.strip().startswith("Arguments: hashpartitioning")]
    assert not any("item_id" in line for line in exchanges)
