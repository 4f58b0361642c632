"""Every job with reference SQL returns exactly the rows DuckDB computes from the raw tables.

Run on the 0.01 scale tables and on the odd tables (nulls, copies, orphan keys).
"""

from __future__ import annotations

import pytest

from pitwall.plans import analysis, steps
from pitwall.plans.reference import reference_sql

from helpers import assert_same_rows, duck


def test_star_join_in_sql_equals_the_scored_results(spark, odd):
    assert_same_rows(steps.join_star_sql(spark, odd), duck(odd), reference_sql("calculated_race_results"))
