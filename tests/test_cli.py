"""Tests for the command-line interface."""

import pytest
from venuelens import cli


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert cli.discover_jobs()[name].__doc__.split()[0] in capsys.readouterr().out


def test_output_tables_can_be_queried(spark, odd, tmp_path, capsys):
    cli.main(
        [
            "latest_alert_stream",
            odd,
            str(tmp_path),
            "--files-per-batch",
            "1",
            "--show",
            "0",
        ]
    )
    assert capsys.readouterr().out == ""
    cli.main(["look_up_user", str(tmp_path), "latest_alerts", "u1"])
    assert capsys.readouterr().out.count("Hey!") == 1
    cli.main(
        [
            "run_sql",
            str(tmp_path),
            "select 'rows: ' || count(*) from latest_alerts where user_id = 'u1'",
        ]
    )
    assert "rows: 1" in capsys.readouterr().out


def test_missing_input_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["top_recommendations", str(tmp_path), str(tmp_path)])
    assert "has no table stored_scores" in capsys.readouterr().err
