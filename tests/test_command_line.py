"""Training and scoring on a caller's own tables, from the command line."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsift.__main__ import main
from claimsift.operators.registry import version_files
from claimsift.sources.tables import read_table


def test_train_then_score_twice_into_one_table(spark, small, tmp_path):
    labelled = read_table(spark, small, "labelled_claims")
    own = labelled.select(F.col("example_id").alias("id"), F.col("text").alias("words"), F.col("target_class").alias("kind"))
    own.write.parquet(f"{tmp_path}/labelled")
    out = f"{tmp_path}/training"
    assert main([
        "train", "--source", f"{tmp_path}/labelled", "--vocabulary", f"{small}/vocabulary.parquet", "--out", out, "--id-col", "id",
        "--text-col", "words", "--label-col", "kind", "--name", "own", "--max-epochs", "2", "--batch-size", "8",
    ]) == 0
    logged = {r["key"]: r["value"] for r in spark.read.parquet(f"{out}/run_params").collect()}
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert logged["batch_size"] == "8" and logged["num_epochs"] == "2" and logged["n_quarantined"] == str(quarantined)
    assert spark.read.parquet(f"{out}/test_report").count() > 0
    example = spark.read.parquet(f"{version_files(spark, f'{out}/models', 'models:/own/1')}/settings").first()["input_example"]
    assert own.where(F.col("words") == example).count() > 0

    feed = read_table(spark, small, "claim_narratives")
    recent = feed.where("rec_create_date >= date'2026-06-23'").count()
    for run in (1, 2):
        assert main([
            "score", "--source", f"{small}/claim_narratives.parquet", "--target", f"{tmp_path}/predictions", "--registry", f"{out}/models",
            "--model", "models:/own/1", "--as-of", "2026-06-30",
        ]) == 0
        stored = spark.read.parquet(f"{tmp_path}/predictions")
        assert recent > 0 and stored.count() == run * recent
    assert {r["rec_create_by"] for r in stored.select("rec_create_by").distinct().collect()} == {"models:/own/1"}
