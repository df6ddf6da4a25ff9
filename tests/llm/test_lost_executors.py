"""Test that corpus operators return the same rows after losing their shuffle output."""

import pytest

from hitmill.llm import queries
from tests.failures import lose_shuffle_output
from tests.test_lost_executors import collect_with_stage_count


# These queries read the same shuffle several times or distribute their rows across buckets.
@pytest.mark.parametrize("query", [queries.repeated_passages, queries.near_duplicates])
def test_recomputes_lost_stages_with_same_result(spark, small_tables, settings, query):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    result = query(spark, small_tables)
    rows, _ = collect_with_stage_count(spark, result)
    assert rows and collect_with_stage_count(spark, result) == (rows, 1)
    lose_shuffle_output(spark)
    recovered_rows, stage_count = collect_with_stage_count(spark, result)
    assert recovered_rows == rows and stage_count > 1
