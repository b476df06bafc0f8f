"""Jobs that run again, files that land in any order, and tables with a wrong file."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimsift.functions import text
from claimsift.operators.feed import FEED_COLUMNS
from claimsift.plans import labelled, scoring
from claimsift.sources import sinks
from claimsift.sources.streams import folder_stream
from claimsift.sources.tables import SchemaMismatch, read_table
from claimsift.streaming import feed_streams as fs
from test_streaming import _land_files, _rows


def test_newest_files_first_lose_no_version(spark, small):
    feed, landing, out = read_table(spark, small, "claim_narratives"), tempfile.mkdtemp(), tempfile.mkdtemp()
    for part in (3, 2, 1, 0):
        _land_files(spark, feed, landing, 4, [part])
        stream = folder_stream(spark, landing, "claim_narratives", max_files_per_trigger=1)
        fs._run(fs.start_dedupe(stream, f"{out}/versions", f"{out}/ck"))
    assert _rows(spark.read.parquet(f"{out}/versions"), FEED_COLUMNS) == _rows(feed.distinct(), FEED_COLUMNS)


def test_merge_refuses_another_bucket_count(spark, small):
    feed, target = read_table(spark, small, "claim_narratives"), f"{tempfile.mkdtemp()}/current"
    sinks.merge_latest(feed, target, ["claim_id"], "ingest_ts", buckets=8)
    with pytest.raises(sinks.BucketMismatch):
        sinks.merge_latest(feed, target, ["claim_id"], "ingest_ts", buckets=16)


def test_rescoring_clears_dates_without_claims(spark, small):
    target, moved = f"{tempfile.mkdtemp()}/rescored", tempfile.mkdtemp()
    assert scoring.rescore_date_range(spark, small, target).count() > 0
    for name in os.listdir(small):
        if not name.startswith("claim_narratives"):
            os.symlink(os.path.join(small, name), os.path.join(moved, name))
    feed = read_table(spark, small, "claim_narratives")
    feed.filter(~F.col("rec_create_date").between("2026-01-01", "2026-03-20")).write.parquet(f"{moved}/claim_narratives.parquet")
    again = scoring.rescore_date_range(spark, moved, target)
    assert again.filter("claim_date <= '2026-03-20'").count() == 0
    stored = spark.read.parquet(target)
    assert stored.count() == again.count() > 0 and stored.filter("claim_id is null").isEmpty()


def test_partition_overwrite_of_a_catalog_table_twice(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "day int, name string, n int")
    for _ in range(2):
        sinks.overwrite_partitions(df, "overwritten_twice", ["day"])
    assert _rows(spark.table("overwritten_twice"), df.columns) == _rows(df, df.columns)


def test_every_file_is_checked(spark, small):
    folder = tempfile.mkdtemp()
    feed = read_table(spark, small, "claim_narratives")
    feed.coalesce(1).write.mode("append").parquet(f"{folder}/claim_narratives")
    feed.coalesce(1).write.mode("append").parquet(f"{folder}/claim_narratives")
    assert read_table(spark, folder, "claim_narratives", strict=True).count() == 2 * feed.count()
    feed.drop("mileage").coalesce(1).write.mode("append").parquet(f"{folder}/claim_narratives")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "claim_narratives", strict=True)


def test_only_ascii_white_space_is_blank(spark):
    df = spark.createDataFrame([("\x85",), (" \n",), ("a  ",), ("\n",)], "t string")
    got = df.select(text.is_blank("t"), text.normalized_text("t"), text.trim_ascii_ws("t")).collect()
    assert [tuple(r) for r in got] == [(False, "\x85", "\x85"), (True, "", ""), (False, "a  ", "a  "), (True, "", "")]


def test_preparation_keeps_quarantine_and_sizes(spark, odd):
    out = f"{tempfile.mkdtemp()}/prepared"
    examples = labelled.prepare_training_examples(spark, odd, out)
    sizes = dict(spark.read.parquet(f"{out}/sizes").collect())
    assert sizes["quarantined"] == spark.read.parquet(f"{out}/quarantine").count() > 0
    assert sizes["train"] + sizes["val"] + sizes["test"] == examples.count()
