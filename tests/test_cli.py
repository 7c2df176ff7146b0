"""End-to-end CLI tests, from CSV input to JSON output."""

import json
from datetime import date, datetime

import pytest

from adrank.cli import main
from adrank.models import MODELS
from adrank.schemas import ADS_VIEWS_SCHEMA, PRODUCT_VIEWS_SCHEMA
from tests.odd_tables import write_rows

FILES = {
    "ads_views": "advertiser_id,product_id,type,date\n"
    "007,p,click,2024-11-20\n007,p,impression,2024-11-20\n",
    "product_views": "advertiser_id,product_id,date\n007,q,2024-11-20\n007,r,2024-11-21\n",
    "advertisers": "advertiser_id\n007\n",
}


@pytest.fixture
def cli(spark, tmp_path, capsys, caplog):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""
    # Commands change the log level; setting it through caplog restores it after the test.
    caplog.set_level("INFO", logger="adrank")
    for feed, text in FILES.items():
        (tmp_path / "in" / feed).mkdir(parents=True)
        (tmp_path / "in" / feed / "first.csv").write_text(text)

    def run_cli(command):
        main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    return run_cli


JOB_ARGS = (
    " ".join(f"--{feed.replace('_', '-')} ~/in/{feed}" for feed in FILES)
    + " --store ~/store"
)


def test_ingest_loads_valid_files_and_reports_rejections(spark, cli, tmp_path):
    (tmp_path / "in" / "advertisers" / "second.csv").write_text("name\nx\n")
    report = json.loads(cli("ingest --source ~/in --output ~/out"))
    assert report == {"feed": "advertisers", "reason": "missing_column", "count": 1}
    assert spark.read.parquet(str(tmp_path / "out" / "product_views")).count() == 2


def test_stream_drain_processes_available_input(spark, cli, tmp_path):
    (tmp_path / "log").mkdir()
    write_rows(
        tmp_path / "log" / "1.parquet",
        PRODUCT_VIEWS_SCHEMA,
        [("007", "p", "2024-11-20")] * 2,
    )
    cli(
        "stream TOP_PRODUCT --source ~/log --advertisers ~/in/advertisers --output ~/out --drain"
    )
    assert spark.read.parquet(str(tmp_path / "out" / "table")).first().views == 2


def test_skip_resent_ignores_duplicate_files(spark, cli, tmp_path):
    (tmp_path / "in" / "product_views" / "again.csv").write_text(FILES["product_views"])
    cli("ingest --source ~/in --output ~/out --skip-resent")
    assert spark.read.parquet(str(tmp_path / "out" / "product_views")).count() == 2


@pytest.mark.parametrize(
    "command, rows",
    [
        ("drop-repeats ads_views --source ~/log", 1),
        ("sliding-ctr --source ~/log --advertisers ~/in/advertisers", 4),
        ("delivery-spans --source ~/log --advertisers ~/in/advertisers", 1),
        ("model-matches --source ~", 1),
        ("change-counts --source ~/top_ctr", 1),
    ],
)
def test_streaming_commands_write_expected_row_counts(
    spark, cli, tmp_path, command, rows
):
    click = ("007", "p", "click", "2024-11-20", datetime(2024, 11, 20, 9))
    ranking_inputs = {
        model.table: (model.schema, [(date(2024, 11, 20), "007", "p")])
        for model in MODELS
    }
    for name, (schema, records) in (
        ranking_inputs | {"log": (ADS_VIEWS_SCHEMA, [click] * 2)}
    ).items():
        (tmp_path / name).mkdir()
        write_rows(tmp_path / name / "1.parquet", schema, records)
    cli(f"{command} --output ~/out --drain")
    assert spark.read.parquet(str(tmp_path / "out" / "table")).count() == rows


def test_job_logs_rows_written_per_step(cli, caplog, tmp_path):
    cli(f"run-day {JOB_ARGS} --date 2024-11-21")
    assert f"wrote 0 rows to {tmp_path}/store/staged/ads_views " in caplog.text
    assert f"wrote 1 rows to {tmp_path}/store/results/top_product " in caplog.text


def test_missing_results_path_exits_with_error(cli):
    with pytest.raises(SystemExit, match="no result tables"):
        cli("stats --results ~/nowhere")


def test_rejects_csv_stream_with_missing_columns(cli):
    source_args = "--source ~/in/product_views --csv --advertisers ~/in/advertisers"
    with pytest.raises(ValueError, match=r"lacks the columns \['type'\]"):
        cli(f"stage ads_views {source_args} --output ~/out --drain")
