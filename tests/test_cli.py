"""End-to-end CLI tests, from inbox ingestion to reports and search."""

import pytest

from plaintlake.cli import main
from tests.deliveries import write_inbox_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args):
        main(["--root", str(tmp_path / "lake"), *args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_pipeline_commands_step_by_step(run, inbox):
    folder = write_inbox_files(inbox)
    assert '"ComplaintID":4' in run("preview", folder)
    assert "|error|2|NULL|NULL|record1:6cellsinsteadof18|" in run("load-bulk", folder)
    assert "|success|2|6|4|" in run("load", folder)
    assert "|true|NULL|1|" in run("replay", "--contract", "lenient")
    assert run("promote", "--backlog").count("|true|") == 3
    assert "|chunk_index|2|" in run("index")
    assert "write-" in run("tidy")
    search_output = run("search", "rate", "--company", "Bolt")
    assert "Rateraised" in search_output and "Chargedtwice" not in search_output
    assert "|chunk_index|4|" in run(
        "reindex", "--learn", "--chunk-size", "12", "--overlap", "2"
    )
    assert "|Chargedtwic|" in run("search", "charged", "--hits", "1")
    assert "|4|" in run(
        "sql", "SELECT sum(feedback_count) FROM gold.daily_product_counts"
    )
    assert "|silver.feedback_textual|2|" in run("status")


def test_watch_then_run_full_pipeline(spark, run, inbox, tmp_path):
    folder = write_inbox_files(inbox)
    assert "|success|2|6|5|" in run("watch", folder, "--contract", "lenient")
    export_path = run(
        "--json", str(tmp_path / "out"), "run", folder, "--contract", "lenient"
    ).strip()
    assert (
        sum(row.feedback_count for row in spark.read.json(export_path).collect()) == 4
    )


def test_follow_promotes_new_bronze_rows(run, inbox):
    assert "|silver.feedback_textual|0|" in run("follow")
    run("load", write_inbox_files(inbox))
    assert "|silver.feedback_textual|2|" in run("follow")
