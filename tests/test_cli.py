"""The command line runs a job and writes its result."""

from __future__ import annotations

from shopsignal import cli


def test_cli_lists_and_runs(spark, small_dir, tmp_path, capsys):
    assert cli.main(["--list"]) == 0
    assert "customer_features:" in capsys.readouterr().out
    out = str(tmp_path / "mix")
    assert cli.main(["payment_mix", "--data", small_dir, "--output", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() > 0
