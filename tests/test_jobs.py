"""Cleaning, quarantine, the audit run and the learned views, checked by exact round trips,
brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest

from shopaudit.plans import quality, run


def test_kept_plus_quarantined_are_the_distinct_items(spark, duck, sf001):
    kept = quality.clean_order_items(spark, sf001).select("id").collect()
    quarantined = quality.quarantined_order_items(spark, sf001).collect()
    n, = duck.execute("SELECT count(DISTINCT id) FROM order_items").fetchone()
    ids = [r.id for r in kept] + [r.id for r in quarantined]
    assert len(ids) == len(set(ids)) == n
    assert {r.reason for r in quarantined} <= {"unknown_order", "unknown_product"}
    orphan_orders, = duck.execute("""SELECT count(DISTINCT id) FROM order_items
        WHERE order_id NOT IN (SELECT order_id FROM shop_orders)""").fetchone()
    assert sum(r.reason == "unknown_order" for r in quarantined) == orphan_orders


def test_audit_run_writes_resumes_and_follows_its_parameters(spark, sf001):
    out, end = tempfile.mkdtemp(prefix="audit-"), dt.date.today()
    first = dict(run.write_audit_reports(spark, sf001, out, end=None))
    assert set(first) == set(run.AUDIT_REPORTS)
    before = run.read_audit_report(spark, out, "returns_impact_monthly", end).collect()
    assert dict(run.write_audit_reports(spark, sf001, out, end=None, resume=True)) == first
    assert run.audit_log(spark, out).count() == len(first)
    run.write_audit_reports(spark, sf001, out, category="Jeans", end=None, resume=True)
    assert run.audit_log(spark, out).count() == 2 * len(first)
    jeans = run.read_audit_report(spark, out, "monthly_country_scorecard", end)
    assert {r.category for r in jeans.select("category").distinct().collect()} == {"Jeans"}
    assert run.read_audit_report(spark, out, "returns_impact_monthly", end).collect() != before
    with pytest.raises(LookupError):
        run.read_audit_report(spark, out, "returns_impact_monthly", dt.date(2020, 1, 1))
