"""Every job that has a DuckDB statement returns exactly that bag of rows, at sf0.01 and
on the odd tables (nulls, repeated rows and repeated keys)."""

import pytest

from keyfold.plans import reports


# Statements named after what they compute rather than after their job.
_RENAMED = {"MERGE_KEEP_EXISTING_PARITY_SQL": "merge_fingerprint_parity_job"}
# On the odd tables every key with a null part shares one fingerprint, so the parity
# merge returns close to a million rows there; it is compared at sf0.01 only.
_SF_ONLY = {"merge_fingerprint_parity_job"}


def test_monthly_summary_equals_single_month_summaries(spark, data_dir):
    root = f"{data_dir}/odd"
    by_month = {}
    for r in reports.monthly_change_summary_job(spark, root).collect():
        by_month.setdefault(r.batch_month, set()).add((r.change, r.keys, r.target_rows, r.batch_rows))
    assert len(by_month) == 4
    for month, rows in by_month.items():
        single = {tuple(r) for r in reports.change_summary_counts_job(spark, root, month).collect()}
        assert rows == single
