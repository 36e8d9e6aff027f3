"""End-to-end CLI tests, from loading an export to querying the data marts."""

import json
import re
from datetime import date

from emberlake.cli import main
from emberlake.sources.feed import write_feed
from tests.support import make_feed_df, drop_catalog_entries


def test_jobs_run_sequentially_without_shared_catalog_state(
    spark, namespace, tmp_path, capsys
):
    def run_cli(*args: str) -> str:
        drop_catalog_entries(spark, namespace)
        assert main(["--namespace", namespace, *args]) == 0
        return capsys.readouterr().out

    (tmp_path / "export.csv").write_text(
        "ID,Incident Date\na,2021/07/04\nb,1999/01/01\n"
    )
    write_feed(
        make_feed_df(spark, {date(2025, 6, 8): [{"id": "c"}]}), f"{tmp_path}/feed"
    )
    assert (
        json.loads(run_cli("bulk-load", "--csv", f"{tmp_path}/export.csv"))[
            "loaded_rows"
        ]
        == 2
    )
    assert json.loads(run_cli("calendar")) == {
        "dated_incidents": 2,
        "outside_calendar": 1,
    }
    assert (
        json.loads(run_cli("load", "--feed", f"{tmp_path}/feed"))[0]["post_count"] == 3
    )
    assert json.loads(run_cli("refresh")) == {"time": 3, "weekend": 1, "holiday": 1}
    assert "2021-07-04" in run_cli("sql", f"SELECT * FROM {namespace}.count_by_holiday")


def test_failed_check_returns_nonzero_exit_code(spark, namespace, tmp_path, capsys):
    (tmp_path / "export.csv").write_text("row_id,ID\n1,a\n1,a\n")
    assert (
        main(["--namespace", namespace, "bulk-load", "--csv", f"{tmp_path}/export.csv"])
        == 1
    )
    assert "check failed" in capsys.readouterr().err


def test_query_writes_full_result(spark, sample_dir, tmp_path):
    assert (
        main(["query", "date_spine", sample_dir, "--output", f"{tmp_path}/result"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10_227
