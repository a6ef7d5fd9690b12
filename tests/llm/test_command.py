"""Tests for the training-data query CLI."""

import pytest

from coldhaul.llm.__main__ import main


def test_cli_lists_and_runs_queries_by_name(spark, datasets, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out

    output_path = str(tmp_path / "verdicts")
    main(
        ["quality_verdicts", "--data", datasets["small"], "--target", output_path],
        spark,
    )
    assert "kept" in spark.read.parquet(output_path).columns
