"""Training that is cut off and resumed, best weights, lasting splits and versions that were cut off while being saved."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimsift.operators import prepare, registry
from claimsift.operators.model import LinearTextModel
from claimsift.plans import training
from claimsift.sources.sinks import TargetExists
from claimsift.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small):
    return read_table(spark, small, "labelled_claims"), read_table(spark, small, "vocabulary")


def weights(spark, out: str) -> dict:
    model = registry.load_model(spark, f"{out}/models", f"models:/{training.MODEL_NAME}/1")
    return {(r["token_id"], r["class_id"]): r["weight"] for r in model.weights.collect()}


def test_resumed_run_equals_an_unbroken_one(spark, tables, tmp_path):
    # With this high rate the loss soon rises, so the best epoch is not the last one.
    settings = {"max_epochs": 4, "patience": 4, "weights": "best", "learning_rate": 4.0, "batch_size": 8}
    whole = training.train_classifier(spark, *tables, f"{tmp_path}/a", run_name="run:1", **settings).collect()
    broken = {"out": f"{tmp_path}/b", "run_name": "run:1", **settings}
    assert training.train_classifier(spark, *tables, epochs_now=2, **broken).count() == 0
    assert registry.next_version(spark, f"{tmp_path}/b/models", training.MODEL_NAME) == 1
    resumed = training.train_classifier(spark, *tables, **broken).collect()

    values = {(r["key"], r["step"]): r["value"] for r in whole}
    assert {(r["key"], r["step"]): r["value"] for r in resumed} == pytest.approx(values, abs=1e-6)
    assert all(r["attempt"] == (1 if r["step"] < 2 and not r["key"].startswith("test_") else 2) for r in resumed)
    assert weights(spark, f"{tmp_path}/b") == pytest.approx(weights(spark, f"{tmp_path}/a"), abs=1e-6)
    losses = {step: value for (key, step), value in values.items() if key == "val_loss"}
    assert {step for key, step in values if key == "test_accuracy"} == {min(losses, key=losses.get)}
    assert spark.read.parquet(f"{tmp_path}/b/run_params").groupBy("key").count().where("count > 1").isEmpty()


def test_version_cut_off_while_saving_is_saved_again(spark, small, tmp_path, monkeypatch):
    tables = [read_table(spark, small, t) for t in ("model_versions", "vocabulary", "model_weights")]
    model, store = LinearTextModel.from_tables(*tables, "models:/hazard_type_classifier/16"), str(tmp_path)
    registry.save_model(spark, model, store, "m", 1)
    write, written = registry.write_once, []

    def fails_at_third(df, target):
        written.append(target)
        if len(written) == 3:
            raise OSError("made up for the test: the job is lost")
        write(df, target)

    monkeypatch.setattr(registry, "write_once", fails_at_third)
    with pytest.raises(OSError):
        registry.save_model(spark, model, store, "m", 2)
    monkeypatch.undo()
    assert registry.next_version(spark, store, "m") == 2
    with pytest.raises(KeyError):
        registry.load_model(spark, store, "models:/m/2")
    registry.save_model(spark, model, store, "m", 2)
    assert registry.load_model(spark, store, "models:/m/2").weights.count() == model.weights.count()
    with pytest.raises(TargetExists):
        registry.save_model(spark, model, store, "m", 2)


def test_examples_keep_their_split(spark):
    few, many = (prepare.lasting_split(spark.range(n).withColumnRenamed("id", "example_id")) for n in (2000, 8000))
    assert few.exceptAll(many).isEmpty()
    shares = {r["split"]: r["count"] / 8000 for r in many.groupBy("split").count().collect()}
    assert shares == pytest.approx({"train": 0.5, "val": 0.25, "test": 0.25}, abs=0.03)


def test_only_better_models_become_versions(spark, tables, tmp_path):
    labelled, vocabulary = tables
    dated = labelled.withColumn("labelled_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"))
    # Before the first date nothing is labelled; the last two runs see the same examples.
    dates = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)]
    rows = training.retrain_on_dates(spark, dated, vocabulary, dates, 8, str(tmp_path)).collect()
    assert [r["n_examples"] for r in rows] == [0, rows[2]["n_examples"], prepare.usable_examples(labelled).count()]
    assert rows[0]["promoted"] and rows[0]["new_accuracy"] is None and rows[0]["version"] == 1
    assert rows[2]["new_accuracy"] == pytest.approx(rows[2]["current_accuracy"]) and not rows[2]["promoted"]
    assert registry.next_version(spark, f"{tmp_path}/models", training.MODEL_NAME) == rows[-1]["version"] + 1
