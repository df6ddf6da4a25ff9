"""Fault injection helpers for testing job recovery."""

from contextlib import contextmanager
from unittest import mock

import pytest

from hitmill.sources.folders import Folder


@contextmanager
def stopped_at_commit(after_publishing: bool = False):
    """Inject a failure just before or after the first commit, and assert that the block raises."""
    original_publish = Folder.publish_text

    def failing_publish(folder, name, text):
        if after_publishing:
            original_publish(folder, name, text)
        raise InterruptedError("stopped for the test")

    with mock.patch.object(Folder, "publish_text", failing_publish):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def lose_shuffle_output(spark) -> None:
    """Simulate executor loss by unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
