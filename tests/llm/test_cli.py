"""End-to-end CLI tests, from input directories to written output."""

import pytest
from pyspark.errors import AnalysisException

from hitmill.llm import queries
from hitmill.llm.cli import main
from tests.llm.test_archives import record, store


def test_job_writes_output_and_refuses_to_overwrite(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "hits")
    arguments = [
        "benchmark_contamination",
        "--data",
        small_tables,
        "--out",
        output_path,
    ]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    expected = queries.benchmark_contamination(spark, small_tables).collect()
    assert sorted(spark.read.parquet(output_path).collect()) == sorted(expected)


def test_audit_replica_prints_missing_records(spark, tmp_path, capsys):
    primary = store(tmp_path / "primary", {"a.warc": [record(0), record(1)]})
    replica = store(tmp_path / "replica", {"a.warc": [record(0)]})
    main(["audit_replica", primary, replica])
    stdout = capsys.readouterr().out
    assert "missing" in stdout and "u:1" in stdout and "u:0" not in stdout
