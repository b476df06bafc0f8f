"""Training on other columns and settings, and choosing settings by a sweep."""

from __future__ import annotations

import pytest

from claimsift.operators.registry import load_model, next_version, version_files
from claimsift.plans import training
from claimsift.sources.tables import read_table


@pytest.fixture(scope="module")
def sweep(spark, small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("sweep"))
    labelled, vocab = read_table(spark, small, "labelled_claims"), read_table(spark, small, "vocabulary")
    rows = training.sweep_settings(spark, labelled, vocab, out, (16, 8), (0.4, 0.05), max_epochs=2).collect()
    return out, rows


def test_sweep_selects_the_lowest_validation_loss(sweep):
    _, rows = sweep
    assert [(r["batch_size"], r["learning_rate"]) for r in rows] == [(8, 0.05), (8, 0.4), (16, 0.05), (16, 0.4)]
    assert len({r["run_name"] for r in rows}) == 4
    best = min(rows, key=lambda r: (r["best_val_loss"], r["batch_size"], r["learning_rate"]))
    assert [r["run_name"] for r in rows if r["selected"]] == [best["run_name"]]


def test_sweep_logs_every_run_and_saves_one_model(spark, sweep):
    out, rows = sweep
    names = {r["run_name"] for r in rows}
    logged = spark.read.parquet(f"{out}/run_metrics").where("key = 'val_loss'").collect()
    assert {r["run_name"] for r in logged} == names
    for r in rows:
        losses = [m["value"] for m in logged if m["run_name"] == r["run_name"]]
        assert len(losses) == r["n_epochs"] and min(losses) == r["best_val_loss"]
    sizes = {r["run_name"]: int(r["value"]) for r in spark.read.parquet(f"{out}/run_params").where("key = 'batch_size'").collect()}
    assert sizes == {r["run_name"]: r["batch_size"] for r in rows}
    assert next_version(spark, f"{out}/models", training.MODEL_NAME) == 2


def test_triage_model_has_two_classes_and_an_example(spark, small, tmp_path):
    metrics = training.train_hazard_triage(spark, small, str(tmp_path))
    steps = sorted(r["step"] for r in metrics.where("key = 'val_loss'").collect())
    assert steps == list(range(len(steps))) and 1 <= len(steps) <= training.MAX_EPOCHS
    model = load_model(spark, f"{tmp_path}/models", "models:/hazard_triage/1")
    assert model.num_classes == 2
    texts = read_table(spark, small, "labelled_claims").select("text")
    example = spark.read.parquet(f"{version_files(spark, f'{tmp_path}/models', 'models:/hazard_triage/1')}/settings").first()["input_example"]
    assert texts.where(texts["text"] == example).count() > 0
    missing = read_table(spark, small, "labelled_claims").where("text IS NULL OR target_class IS NULL")
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == missing.dropDuplicates(["example_id"]).count()
