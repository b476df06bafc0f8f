"""Examples of a growing table are prepared once for all dates on which it is trained on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimsift.operators import prepare

DATES = [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]


def test_one_preparation_serves_all_dates(spark, monkeypatch):
    # Made-up rows: some come twice, some lack the text or the class, some are too late for every date.
    made_up = [
        (i, None if i % 11 == 0 else f"smoke w{i % 7} " * (i % 5), None if i % 13 == 0 else i % 3,
         dt.datetime(2026, 1 + i % 3, 1 + i % 28))
        for i in [*range(120), *range(0, 120, 9)]
    ]
    labelled = spark.createDataFrame(made_up, "example_id long, text string, target_class long, labelled_at timestamp_ntz")
    vocabulary = spark.createDataFrame([("smoke", 4), ("w1", 5), ("w2", 6)], "token string, token_id int")
    looked_up, token_ids = [], prepare.token_ids
    monkeypatch.setattr(prepare, "token_ids", lambda *args: looked_up.append(args) or token_ids(*args))
    growing = prepare.prepare_growing_examples(labelled, vocabulary, DATES, max_length=6)
    assert len(looked_up) == 1
    for date, run, tests in zip(DATES, growing.runs, growing.tests, strict=True):
        rows = labelled.where(F.col("labelled_at") < F.lit(date).cast("timestamp_ntz"))
        alone = prepare.prepare_training_examples(rows, vocabulary, max_length=6, splitter=prepare.lasting_split)
        assert sorted(run.examples.collect()) == sorted(alone.examples.collect())
        assert {k: n for k, n in run.sizes.items() if n} == alone.sizes and run.n_quarantined == alone.n_quarantined
        assert tests.count() == alone.sizes.get("test", 0)
        alone.examples.unpersist()
    assert growing.runs[-1].sizes["train"] > growing.runs[1].sizes["train"] > 0
    growing.unpersist()
