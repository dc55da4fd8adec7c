"""The command line lists reports and writes one as Parquet."""

from helpers import data_dir

from paymart.__main__ import main, report_names


def test_list(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "executive_kpis" in names and "finance_refresh" not in names
    assert names == report_names()


def test_report_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["report", "executive_kpis", "--raw", data_dir("sf0.01"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["total_payment_value"] > 0
    # the command line leaves a session it did not start running
    assert spark.range(1).count() == 1
