"""The command line runs a report, a sync and an audit."""

from runledger.__main__ import main


def test_report_sync_and_audit(spark, data_root, scratch, capsys):
    d = f"{data_root}/sf0.001"
    assert main(["report", "key_metrics", "--data", d]) == 0
    assert "total_evaluations" in capsys.readouterr().out
    args = ["sync", "--runs", f"{d}/runs.parquet", "--store", f"{scratch}/store",
            "--start", "2025-06-01", "--end", "2025-06-29", "--now", "2025-06-30 12:00:00"]
    assert main(args) == 0
    assert "evaluations written" in capsys.readouterr().out
    assert main(["audit", "--data", d, "--findings", f"{scratch}/findings"]) == 0
    out = capsys.readouterr().out
    assert "findings written: 10" in out and "recommendation" in out


def test_failed_sync_exits_non_zero(spark, scratch):
    args = ["sync", "--runs", f"{scratch}/no-such-runs", "--store", f"{scratch}/store",
            "--start", "2025-06-01", "--end", "2025-06-29"]
    assert main(args) == 1
