"""Jobs that plain SQL can state exactly, compared with that SQL in DuckDB."""

from __future__ import annotations

import pytest
from tablecourier.plans import shelf_reads as R


def test_diff_details_count_matches_mismatches(spark, sf001):
    n = R.diff_databases_job(spark, sf001).first().mismatches
    assert R.diff_details_job(spark, sf001).count() == n
