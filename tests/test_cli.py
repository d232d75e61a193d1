"""CLI tests using the worked example dataset."""

import pytest

from salesmart import cli
from salesmart.catalog import discover_snapshot_queries
from tests import worked_example
from tests.builders import create_received_lines, collect_sorted_rows, table

# (command, expected output substring) pairs. The commands run in this order.
COMMANDS_AND_EXPECTED_OUTPUT = [
    ("manifest --landing landing", "|semicolon|"),
    ("profile --landing landing --resolve-aliases", "|files_with_errors|NULL|0|"),
    ("headers --landing landing", "|epoch|1|"),
    ("dry-run --landing landing", "|3|DISCOUNT=1|SALE=2|"),
    ("preview --landing landing", "|B8|"),
    ("quarantine --landing landing --warehouse warehouse", "|usable_lines|11|"),
    ("ingest --landing landing --lake lake --audit audit", "|5|0|11|1|10|4|10|"),
    (
        "count --lake lake --month 2024-03 --store S01",
        "|year=2024/month=03/store=S01|1|4|",
    ),
    ("savings --lake lake --month 2024-03 --store S01", "|4|1|4|"),
    ("footprint --lake lake", "|2024|10|S06|3|"),
    ("star --lake lake --masters masters --warehouse warehouse", "|dim_date|216|"),
    (
        "historical-price --warehouse warehouse --masters masters"
        " --price-periods Q1=2024-01-01..2024-04-01",
        "|Q1|26.00|",
    ),
    (
        "store-category --lake lake --masters masters --period 2024-10",
        "|S06|East|Snacks|60.00|",
    ),
    (
        "store-category --lake lake --masters masters --period 2024-10 --explain",
        "PartitionFilters",
    ),
    ("reconcile --lake lake --finance finance", "|-0.01|MISMATCH|"),
    ("price-list --masters masters --day 2024-11-01", "|21.0000|"),
    (
        "apply-prices --changes changes --masters masters --warehouse warehouse",
        "|3|6.0000|2025-01-01|",
    ),
    (
        "report --name daily_store_sales --lake lake --warehouse warehouse",
        "|S01|2024-03-31|4|3|15.00|",
    ),
    ("stream --job new-lines --incoming incoming --home stream --lake lake", "|late|"),
    ("refresh-star --incoming incoming --warehouse warehouse", "|fact_sales|11|"),
    ("merge --incoming incoming --lake lake", "|late|"),
    ("upsert --incoming incoming --lake lake", "|B1|1|UPDATED|"),
    ("backfill --landing landing --lake lake --month 2024-11", "|reason|"),
    ("compact --lake lake", "|2024|10|S06|3|5.000|1|1|"),
    ("export --lake lake --period 2024-10 --to export", ""),
    ("checksum --lake lake", "|11|"),
    ("reload --incoming incoming --lake second", ""),
    ("compare --lake lake --other second", "|0|NULL|"),
    ("checksum --lake second --per-partition", "|2024|10|S01|2|"),
    ("publish --lake second --to published", ""),
    ("roll-back --to published --release 1", ""),
    (
        "withdraw --files none.csv --incoming incoming --lake second --audit taken",
        "|bill_no|",
    ),
    (
        "report --name line_version_history --lake second --incoming incoming --warehouse past",
        "|version_no|",
    ),
    ("known-at --warehouse past --at 2024-12-31T00:00:00", "|late|"),
    ("watch --landing landing --lake lake --home watch", "|reason|"),
    (
        "run --run night --landing landing --lake lake --warehouse warehouse --masters masters"
        " --finance finance --period 2024-10 --price-periods 2024-03 2024-11",
        "|historical_price|2024-11|42.00|",
    ),
]
PATH_ARGUMENTS = {
    "landing",
    "lake",
    "warehouse",
    "masters",
    "finance",
    "incoming",
    "changes",
    "audit",
}
PATH_ARGUMENTS |= {"home", "other", "to"}


@pytest.fixture
def salesmart(spark, tmp_path):
    worked_example.write_landing(tmp_path / "landing")

    def run_command(command: str) -> int:
        args = command.split()
        resolved_args = [
            str(tmp_path / arg) if option[2:] in PATH_ARGUMENTS else arg
            for option, arg in zip(["", *args], args)
        ]
        return cli.main(resolved_args, spark)

    return run_command


def test_commands_run_end_to_end(spark, salesmart, tmp_path, capsys):
    (tmp_path / "masters").mkdir()
    worked_example.write_masters(spark, tmp_path / "masters")
    (tmp_path / "finance").write_text(worked_example.FINANCE_SHEET)
    create_received_lines(spark, {}, {"bill_no": "late"}).write.parquet(
        str(tmp_path / "incoming")
    )
    table(spark, "price_changes", (1, 3, "6", "2025-01-01")).write.parquet(
        str(tmp_path / "changes")
    )

    for command, expected_output in COMMANDS_AND_EXPECTED_OUTPUT:
        assert salesmart(command) == 0, command
        assert expected_output in capsys.readouterr().out.replace(" ", ""), command
    assert {command.split()[0] for command, _ in COMMANDS_AND_EXPECTED_OUTPUT} == set(
        cli.COMMANDS
    ) - {"query"}


def test_strict_ingest_failure_reports_file_and_exits_with_error(
    salesmart, tmp_path, capsys
):
    worked_example.write_csv(tmp_path / "landing", "SALES_S01.csv")
    assert salesmart("ingest --landing landing --lake lake --strict") == 1
    assert "SALES_S01.csv: bad_name" in capsys.readouterr().err


def test_snapshot_query_writes_full_result(spark, salesmart, small_dir, tmp_path):
    assert (
        salesmart(
            f"query --name monthly_net_revenue --snapshot {small_dir} --output {tmp_path}/out"
        )
        == 0
    )
    expected_df = discover_snapshot_queries()["monthly_net_revenue"](spark, small_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(expected_df)


def test_list_prints_one_line_per_query(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_snapshot_queries())
