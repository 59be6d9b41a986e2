"""Test the pipeline from CSV exports to a validated mart, through the library and the CLI."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from salesmart import cli
from salesmart.jobs import JOBS
from salesmart.plans.quality.mart_tests import TEST_RESULTS, raise_on_failures
from salesmart.plans.staging.load import load_staging
from salesmart.sources.schemas import EXPORTS
from tests.support import assert_same_rows, read_raw, rows_of

CLEAN_MARKET = {
    "orders": [
        {"order_id": "o", "customer_id": "c", "order_purchase_timestamp": "2018-05-06"}
    ],
    "order_items": [
        {"order_id": "o", "order_item_id": n, "product_id": "p", "seller_id": "s"}
        for n in "12"
    ],
    "order_payments": [{"order_id": "o", "payment_value": "21.25"}],
    "customers": [{"customer_id": "c"}],
    "products": [{"product_id": "p"}],
    "sellers": [{"seller_id": "s"}],
}


class SimulatedCrash(Exception):
    """Simulates a run being killed."""


def write_exports(export_dir: Path, tables, filename_template="{}.csv") -> str:
    export_dir.mkdir(exist_ok=True)
    for name, export in EXPORTS.items():
        with open(
            export_dir / filename_template.format(name),
            "w",
            encoding="utf-8",
            newline="",
        ) as file:
            writer = csv.DictWriter(file, export.raw_names, lineterminator="\n")
            writer.writeheader()
            writer.writerows(tables.get(name, []))
    return str(export_dir)


def parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.fixture(scope="module")
def odd_exports(tmp_path_factory, odd_data):
    tables = {name: read_raw(odd_data, name) for name in EXPORTS}
    return write_exports(tmp_path_factory.mktemp("exports"), tables)


def test_load_staging_is_idempotent(spark, odd_exports, odd_data, tmp_path):
    load_staging(spark, odd_exports, str(tmp_path))
    report_df = load_staging(spark, odd_exports, str(tmp_path))

    expected = []
    for name in EXPORTS:
        rows = [list(row.values()) for row in read_raw(odd_data, name)]
        assert_same_rows(rows_of(spark.table(f"stg.{name}")), rows)
        cells = [cell for row in rows for cell in row]
        char_count = sum(len(cell or "") for cell in cells)
        expected.append((name, len(rows), cells.count(None), char_count))
    assert_same_rows(rows_of(report_df), expected)


def test_raise_on_failures_accepts_empty_report(spark):
    raise_on_failures(spark.createDataFrame([], "test_name string, failing_rows long"))


def test_cli_builds_and_queries_mart_from_clean_data(spark, tmp_path, capsys, caplog):
    export_dir = write_exports(tmp_path / "exports", CLEAN_MARKET, "shop_{}.csv")
    file_args = [f"--file={name}=shop_{name}.csv" for name in EXPORTS]
    mart_dir = str(tmp_path / "mart")
    out_dir = str(tmp_path / "saved")

    assert cli.main(["refresh", export_dir, mart_dir, *file_args]) == 0
    for command in ("test", "charts", "columns", "arrange"):
        assert cli.main([command, mart_dir]) == 0
    assert (
        "date date_key, revenue payment_total and category category_en" in caplog.text
    )
    assert "FAIL" not in capsys.readouterr().out

    statement = "SELECT sum(payment_total) FROM mart.fact_order_item_arranged"
    assert cli.main(["sql", mart_dir, statement]) == 0
    assert "42.5" in capsys.readouterr().out
    assert (
        cli.main(["sql", mart_dir, "SELECT profit FROM mart.dim_date"])
        == cli.EXIT_BAD_INPUT
    )
    assert "`profit` cannot be resolved" in capsys.readouterr().err

    assert (
        cli.main(
            ["run", "year_month_rollup", mart_dir, "--set=year=2018", "--save", out_dir]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(out_dir)) == [(2018, 5, 2, 42.5)]
    assert cli.main(["run", "year_month_rollup", mart_dir, "--explain"]) == 0
    assert "GreaterThanOrEqual(purchase_date_key,2018-01-01)" in capsys.readouterr().out

    for _ in range(2):
        assert (
            cli.main(["run", "dashboard_export", mart_dir, f"--set=out_dir={mart_dir}"])
            == 0
        )
    json_paths = Path(mart_dir).glob("dashboard/*.json")
    documents = {path.stem: json.loads(path.read_text()) for path in json_paths}
    assert documents.pop("delivery_hist")[-1] == {
        "bin_start": 58.0,
        "bin_end": 60.0,
        "orders": 0,
    }
    assert documents == {
        "state_totals": [
            {
                "customer_state": None,
                "revenue": 21.25,
                "orders": 1,
                "customers": 0,
                "aov": 21.25,
                "delivery_days": None,
            }
        ],
        "top_categories": ["unknown"],
        "cohort_matrix": {
            "cohort_months": [],
            "months_since": list(range(13)),
            "matrix": [],
        },
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["charts", "{}"], "Build it first"),
        (["refresh", "{}", "{}"], "customers.csv"),
        (["run", "dim_date", "{}"], "raw_orders"),
        (["run", "year_month_rollup", "{}", "--set=month=3"], "'year'"),
        (["run", "year_month_rollup", "{}", "--set=year=last"], "'last'"),
    ],
)
def test_cli_reports_invalid_input(spark, tmp_path, capsys, arguments, complaint):
    assert (
        cli.main([argument.format(tmp_path) for argument in arguments])
        == cli.EXIT_BAD_INPUT
    )
    assert complaint in capsys.readouterr().err


def test_cli_lists_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())
