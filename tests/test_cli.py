"""End-to-end CLI tests, from CSV ingestion to prediction output."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from repurchase import schemas
from repurchase.cli.main import build_parser, run_command
from repurchase.errors import SettingsError, UnknownCustomerError
from repurchase.session import session_settings
from repurchase.sources.database import SETTINGS_PREFIX, Database
from repurchase.sources.export import HEADER
from repurchase.sources.tables import open_table, small_table
from tests import shops
from tests.support import assert_same_rows, parse_timestamp, collect_rows, transactions


@pytest.fixture
def run(spark, tmp_path):
    """Write a CSV export to `tmp_path` and return a command runner that expands ~ to that directory."""
    csv_lines = [HEADER, *map(shops.csv_line, shops.make_edge_case_shop().transactions)]
    (tmp_path / "sales.csv").write_text("\n".join(csv_lines), encoding="utf-8")

    def run_cli(command_line: str) -> None:
        argv = [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
        run_command(spark, build_parser().parse_args(argv))

    return run_cli


def test_pipeline_with_file_storage(spark, run, tmp_path, capsys):
    run("publish ~/sales.csv ~/topic")
    run("ingest ~/topic ~/table ~/checkpoint --preview --metrics ~/metrics")
    run("merge ~/topic ~/table")
    run("compact ~/table ~/compacted")
    run("build-mart ~/compacted ~/mart")
    run("update-mart ~/table ~/mart-state ~/updated")
    assert_same_rows(
        *(open_table(spark, f"{tmp_path}/{name}") for name in ("mart", "updated"))
    )
    run("check-mart ~/mart")
    run("train ~/mart ~/model --repeat-buyers-only --trees 2")
    run("export-model ~/model ~/mart ~/service")
    run("import-model ~/service/customer_model.json ~/imported")
    run("build-invoices ~/table ~/invoices")
    run("score ~/mart ~/model ~/scores")
    run("campaign ~/table ~/mart ~/model ~/campaign --per-country 1")
    assert "only showing top 20 rows" in capsys.readouterr().out

    run(f"predict ~/mart ~/model {shops.LARGE_ID}")
    prediction = json.loads(capsys.readouterr().out)
    batch_score = (
        spark.read.parquet(f"{tmp_path}/scores")
        .filter(f"customer_id = {shops.LARGE_ID}")
        .first()
    )
    assert (
        prediction["customer_id"] == shops.LARGE_ID
        and prediction["marketing_status"] == batch_score.marketing_status
    )
    assert (
        prediction["prediction_results"]["expected_remaining_days"]
        == batch_score.remaining_days
    )
    with pytest.raises(UnknownCustomerError):
        run("predict ~/mart ~/model 404")


def test_pipeline_with_database_storage(spark, run, tmp_path, capsys):
    shops.MODEL.save(spark, f"{tmp_path}/model")
    with session_settings(
        spark, {f"{SETTINGS_PREFIX}url": Database.embedded(spark).url}
    ):
        run("publish ~/sales.csv ~/topic")
        run("ingest ~/topic db:sales ~/checkpoint")
        run("build-mart db:sales ~/mart")
        run("predict db:purchase_data_mart ~/model 7")
    run("predict ~/mart ~/model 7")
    from_database, from_files = capsys.readouterr().out.splitlines()
    assert from_database == from_files


def test_streaming_commands(spark, run, tmp_path):
    small_table(
        spark, [(1, parse_timestamp("2024-02-29 10:00"), "7")], schemas.REQUEST
    ).write.parquet(f"{tmp_path}/requests")
    run("run-all ~/sales.csv ~/work --trees 2")
    run("live mart ~/work/topic ~/view --output ~/live-mart")
    assert_same_rows(
        *(
            open_table(spark, f"{tmp_path}/{name}")
            for name in ("work/mart", "live-mart")
        )
    )
    transactions(spark, []).write.parquet(f"{tmp_path}/nothing-yet")
    run("update-mart ~/nothing-yet ~/mart-state ~/updated")
    run("ingest-mart ~/work/topic ~/mart-state ~/updated")
    assert_same_rows(
        *(open_table(spark, f"{tmp_path}/{name}") for name in ("work/mart", "updated"))
    )
    run("release ~/work/mart ~/work/model ~/releases")
    run("answer-stream ~/requests ~/releases ~/answering")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/answering/answers").select("outcome")
    ) == [("ok",)]
    run("conversions ~/work/topic ~/requests ~/converting --output ~/conversions")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/conversions").select("invoice_no")
    ) == [("700",)]


def test_grades_new_customers_with_saved_model(spark, run, habitual_shop, tmp_path):
    run(f"build-mart {habitual_shop}/retail_transactions.parquet ~/mart")
    run(f"train-grades ~/mart {habitual_shop}/customer_grades.parquet ~/model")
    active_customer = (5.0, 30.0, 50.0, 12.0, 0.3, 13.0)
    lapsed_customer = (90.0, 2.0, 50.0, 12.0, 0.3, 4.0)
    schema = ", ".join(f"{name} double" for name in schemas.BEHAVIOUR_FEATURES)
    small_table(
        spark,
        [active_customer, lapsed_customer, (91.0, None, *lapsed_customer[2:])],
        schema,
    ).write.parquet(f"{tmp_path}/new")
    run("grade ~/new ~/model --output ~/graded")
    graded_df = spark.read.parquet(f"{tmp_path}/graded").orderBy("recency")
    assert collect_rows(graded_df.select("grade")) == [("VIP",), ("Regular",), (None,)]


def test_named_queries(spark, run, awkward_shop, tmp_path):
    run(f"query topic_offset_gaps {awkward_shop} --output ~/gaps")
    assert "missing_count" in spark.read.parquet(f"{tmp_path}/gaps").columns
    with pytest.raises(SettingsError, match="customer_rfm"):
        run(f"query unheard_of {awkward_shop} --output unheard_of")


def test_rejects_output_path_containing_input_path(run):
    with pytest.raises(SettingsError, match="would destroy"):
        run("build-mart ~/shop/transactions ~/shop")


def test_failed_job_exits_with_error_and_writes_no_output(tmp_path):
    options = ["--master", "local[1]", "--log-file", f"{tmp_path}/job.log"]
    command = [
        sys.executable,
        "-m",
        "repurchase",
        *options,
        "build-mart",
        f"{tmp_path}/absent",
        f"{tmp_path}/mart",
    ]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    assert result.returncode == 1 and not (tmp_path / "mart").exists()
    assert "No readable Parquet table" in (tmp_path / "job.log").read_text()
