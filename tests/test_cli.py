"""The command-line runner lists jobs and runs one into a new folder."""

from tagloom.__main__ import main
from tagloom.plans.registry import jobs


def test_registry_lists_every_job():
    names = set(jobs())
    assert {"order_tags", "daily_profile_refresh", "stream_browse_pages", "als_tune", "users_ingest"} <= names
    assert "commit_refresh" not in names and "daily_rows" not in names


def test_cli_lists_and_writes(spark, sf0001, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "order_tags" in capsys.readouterr().out
    out = tmp_path / "order_tags"
    assert main(["order_tags", sf0001, "--as-of", "2024-07-01", "--out", str(out)]) == 0
    written = spark.read.parquet(str(out))
    assert written.count() == spark.read.parquet(f"{sf0001}/shop_orders.parquet").where("member_id IS NOT NULL").select("member_id").distinct().count()
