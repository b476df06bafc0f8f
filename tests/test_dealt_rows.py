"""Train rows are dealt to their shards once and stay there for all epochs."""

from __future__ import annotations

import numpy as np

from claimsift.operators.train import LinearParams, TrainSettings, deal_rows, train_dealt, train_epoch


def test_epochs_over_kept_rows_need_no_new_deal(spark):
    made_up = [(i, i % 3, [i % 3, 3 + i % 7]) for i in range(200)]
    rows = spark.createDataFrame(made_up, "example_id long, label long, seq array<int>")
    settings = TrainSettings(num_classes=3, vocab_size=10, shards=5)
    kept = deal_rows(rows, settings).persist()
    assert kept.count() == 200 and kept.rdd.getNumPartitions() == 5
    again, once = LinearParams.zeros(10, 3), LinearParams.zeros(10, 3)
    for epoch in range(2):
        again = train_epoch(spark, rows.repartition(3), again, settings, epoch).params
        once = train_dealt(spark, kept, once, settings, epoch).params
    kept.unpersist()
    np.testing.assert_array_equal(once.flat(), again.flat())
