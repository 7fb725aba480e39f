import pytest

from tests.support import assert_matches_sql, collect_tuples
from tillkeeper import cli
from tillkeeper.operators.replay import union_records
from tillkeeper.plans.recovery_sql import RESTORE_DATABASE
from tillkeeper.sources.schemas import TRACKED_TABLES
from tillkeeper.sources.store import Store


def test_passes_options_to_plan_and_writes_output(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "report")
    options = ["--start", "2012-02-01", "--run-time", "2012-03-31 08:00"]
    cli.main(["monthly_sales_report", tiny_dir, *options, "--output", output])
    months = collect_tuples(spark.read.parquet(output), "sales_year", "sales_month")
    assert sorted(months) == [(2012, 2), (2012, 3)]


def test_parses_list_options_and_prints_results(spark, tiny_dir, capsys):
    cli.main(["role_permissions", tiny_dir, "--roles", "HRRole", "DBA_Role"])
    stdout = capsys.readouterr().out
    assert "HRRole" in stdout and "SalesRole" not in stdout


def test_weekly_backup_can_be_used_as_input(spark, tiny_dir, tmp_path, capsys):
    cli.main(["run_weekly_maintenance", tiny_dir, "--backups", str(tmp_path)])
    capsys.readouterr()
    outputs = []
    for data_dir in (tiny_dir, str(tmp_path / "weekly_full")):
        cli.main(["product_search", data_dir, "--min-price", "0.5"])
        outputs.append(capsys.readouterr().out)
    assert "Mountain" in outputs[0] == outputs[1]


def test_restores_existing_backups(spark, tiny_dir, tmp_path):
    for plan in ("full_backup", "log_backup"):
        cli.main([plan, tiny_dir, "--backups", str(tmp_path)])
    full, *logs = sorted(map(str, tmp_path.iterdir()))
    cli.main(
        ["restore_backups", full, "--store", str(tmp_path / "new"), "--logs", *logs]
    )

    restored = Store(spark, str(tmp_path / "new"))
    records = union_records(
        {table: restored.read(table.name) for table in TRACKED_TABLES}
    )
    assert_matches_sql(records, RESTORE_DATABASE, tiny_dir)


def test_archival_commits_only_when_preview_is_disabled(spark, tiny_dir, tmp_path):
    for flags, version in (([], 0), (["--no-preview"], 1)):
        cli.main(
            ["archive_inactive_customers", tiny_dir, "--store", str(tmp_path), *flags]
        )
        assert Store(spark, str(tmp_path)).version == version


def test_backup_requires_a_destination(capsys):
    with pytest.raises(SystemExit):
        cli.main(["full_backup", "data"])
    assert "required: --backups" in capsys.readouterr().err


def test_reports_invalid_option_value(capsys):
    with pytest.raises(SystemExit):
        cli.main(["product_search", "data", "--min-price", "cheap"])
    assert "invalid number value: 'cheap'" in capsys.readouterr().err


def test_every_plan_has_help(capsys):
    for arguments in ([], *([name] for name in cli.discover_plans())):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*arguments, "--help"])
        assert exc_info.value.code == 0
