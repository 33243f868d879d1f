"""The commands that split trend lines and bring polls into stored rankings.

All lines and polls here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from trendscope.plans.ingest_jobs import main
from trendscope.sources.csv import TYPED_TREND_SCHEMA, read_trend_csv
from trendscope.sources.tables import publish_table


def test_quarantine_splits_lines(spark, scratch_dir, capsys):
    lines = ["#a,Oslo,2025-03-01,5,1,10", "#b,Oslo,2025-03-01,99,2,10"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch_dir}/in")
    assert main(["quarantine", f"{scratch_dir}/in", f"{scratch_dir}/clean", f"{scratch_dir}/bad"]) == 0
    assert "accepted 1, rejected 1" in capsys.readouterr().out
    assert [r.Trend_Name for r in spark.read.parquet(f"{scratch_dir}/clean").collect()] == ["#a"]


def test_polls_become_lines_and_rankings(spark, scratch_dir):
    times = [F.lit("2025-03-01 05:10:00").cast("timestamp").alias(c) for c in ("as_of", "created_at", "fetched_at")]
    poll = spark.createDataFrame([(1, 7, 200, [("#new", "%23new", 20)])], "snapshot_id long, place_id long, http_status int, trends array<struct<name string, query string, tweet_volume long>>")
    poll.select("snapshot_id", "place_id", *times, "http_status", "trends").write.parquet(f"{scratch_dir}/trend_snapshots.parquet")
    spark.createDataFrame([(7, "Oslo")], "place_id long, name string").write.parquet(f"{scratch_dir}/places.parquet")

    assert main(["poll-lines", scratch_dir, f"{scratch_dir}/lines"]) == 0
    assert [tuple(r) for r in read_trend_csv(spark, f"{scratch_dir}/lines").collect()] == [("#new", "Oslo", "2025-03-01", "5", "1", "20")]

    old = [("#old", "Oslo", "2025-03-01", 5, 1, 9), ("#kept", "Oslo", "2025-03-01", 6, 1, 8)]
    publish_table(spark.createDataFrame(old, TYPED_TREND_SCHEMA), "stored_test", f"{scratch_dir}/rankings")
    assert main(["merge-polls", scratch_dir, "stored_test", f"{scratch_dir}/rankings"]) == 0
    assert {r.Trend_Name for r in spark.table("stored_test").collect()} == {"#new", "#kept"}


def test_wrong_arguments_are_refused():
    assert main([]) == main(["quarantine", "only-one"]) == main(["unknown"]) == 2
