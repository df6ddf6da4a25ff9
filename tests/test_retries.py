"""Test that failed requests are matched to retries in few scans per batch, on synthetic logs."""

from collections import Counter

import pytest

from hitmill import TableStore
from hitmill.functions.clock import SECONDS_PER_DAY
from hitmill.sources.scratch import temporary_table
from hitmill.streaming.alerts import error_retries
from tests.costs import measured
from tests.made_up import at, line, table


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that applies a batch of ``(line_id, value)`` rows and counts stored outcomes."""
    store = TableStore(spark, str(tmp_path))

    def apply_batch(*rows):
        log_df = spark.createDataFrame(
            table("access_log", [(line_id, None, value) for line_id, value in rows])
        )
        job = error_retries(log_df.coalesce(1))
        with temporary_table(job.condense(job.updates)) as batch_df:
            with measured(spark) as apply_batch.costs, store.commit() as transaction:
                job.apply(batch_df, transaction)
        outcomes = job.result(store).toArrow().to_pylist()
        return Counter((row["line_id"], row["recovered_at"]) for row in outcomes)

    return apply_batch


def test_batch_is_scanned_once_for_storage_and_once_for_matching(deliver, settings):
    settings("parquet.page.row.count.limit", 100)
    deliver((1, line("a", 0, status=500)))
    successes = [(10 + n, line("a", 5 + n)) for n in range(4000)]
    assert deliver(*successes, (2, line("a", 9, status=503))) == {
        (1, at(5)): 1,
        (2, at(10)): 1,
    }
    assert 4000 <= deliver.costs["rows_read"] < 3 * 4000


def test_handles_null_duplicate_and_late_rows_around_midnight(deliver):
    failure = (1, line("a", SECONDS_PER_DAY - 1, status=500))
    late_failure = (2, line("b", SECONDS_PER_DAY - 1, status=500))
    malformed_rows = [
        (3, None),
        (4, ""),
        (5, line("", 0, status=500)),
        (6, line("a", 0, "*", 500)),
    ]
    assert deliver(failure, failure, (7, line("b", SECONDS_PER_DAY + 3))) == {
        (1, None): 1
    }
    assert deliver(*malformed_rows) == {(1, None): 1}
    assert deliver((None, line("a", SECONDS_PER_DAY + 599))) == {
        (1, at(SECONDS_PER_DAY + 599)): 1
    }
    expected = {(1, at(SECONDS_PER_DAY + 1)): 1, (2, at(SECONDS_PER_DAY + 3)): 1}
    assert deliver(late_failure, (8, line("a", SECONDS_PER_DAY + 1))) == expected
    assert (
        deliver(
            failure,
            (9, line("a", SECONDS_PER_DAY + 2)),
            (10, line("b", SECONDS_PER_DAY + 4)),
        )
        == expected
    )
