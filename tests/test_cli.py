"""End-to-end tests for the command-line interface."""

import pytest

from hitmill.cli import main
from tests.made_up import line


@pytest.fixture
def logs(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "a.log").write_text("\n".join(map(line, ["a.de", "a.de", "b.jp"])))
    return str(log_dir)


def test_report_reads_countries_from_csv(logs, tmp_path, capsys):
    countries_csv = tmp_path / "countries.csv"
    countries_csv.write_text(
        "country,suffix,position,rest_label,utc_offset_minutes\nJapan,.jp,1,Rest,\n"
    )
    main(
        [
            "report",
            logs,
            "--out",
            str(tmp_path / "out"),
            "--countries",
            str(countries_csv),
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "b.jp" in stdout and "a.de" not in stdout and "busiest_host_heatmap" in stdout
    )


def test_archive_and_query(spark, logs, tmp_path):
    data_dir = str(tmp_path / "tables")
    out_dir = str(tmp_path / "visits")
    main(["archive", logs, "--data", data_dir])
    main(["query", "host_visits", "--data", data_dir, "--out", out_dir])
    visits_df = spark.read.parquet(out_dir).select("host", "requests")
    assert sorted(visits_df.collect()) == [("a.de", 2), ("b.jp", 1)]


def test_totals_processes_each_file_once(logs, tmp_path, capsys):
    for new_files in (1, 0):
        main(["totals", logs, "--out", str(tmp_path / "out")])
        stdout = capsys.readouterr().out
        assert f"New files: {new_files}" in stdout and "|a.de|2 " in stdout


def test_stream_reads_text_logs(logs, tmp_path, capsys):
    main(["stream", "top_hosts", "--inbox", logs, "--out", str(tmp_path / "out")])
    assert "a.de" in capsys.readouterr().out


def test_stream_requiring_line_ids_rejects_text_logs(logs, tmp_path):
    with pytest.raises(SystemExit, match="needs --format parquet"):
        main(
            ["stream", "error_retries", "--inbox", logs, "--out", str(tmp_path / "out")]
        )


def test_list(capsys):
    main(["list"])
    assert "requests_per_country" in capsys.readouterr().out
