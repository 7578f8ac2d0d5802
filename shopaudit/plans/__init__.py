"""The audit reports.

Each public report is a function ``name(spark, base_dir, ...)`` that reads the raw tables
under ``base_dir`` and returns a lazy DataFrame; optional keyword arguments (scope, rates,
thresholds) default to the audit's published parameters.
"""
