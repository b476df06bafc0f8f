"""Run one job from the command line.

    python -m claimsift train --source /data/labelled --vocabulary /data/vocabulary --out /data/training
    python -m claimsift score --source /data/feed --target /data/predictions \\
        --registry /data/training/models --model models:/hazard_type_classifier/1
    python -m claimsift --list
    python -m claimsift score_recent_claims --tables /data/tables --out /data/out/recent
    python -m claimsift top_tokens --tables /data/tables --show 20

``train`` and ``score`` work on any catalog table or Parquet path; ``score``
appends to its target, so a daily run keeps one lasting table. Every other job
reads the Parquet tables under ``--tables``; its result is written as Parquet to
``--out`` (a new folder) or shown. The session comes from
``spark-submit`` settings, or is a local one when none is configured.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    """Every job of the form ``job(spark, tables)`` in the plans and streaming modules."""
    from claimsift.plans import feed, ingest, labelled, model_review, prediction_log, predictor, runs, scoring, steps, training
    from claimsift.streaming import feed_streams

    found = {}
    for mod in (feed, ingest, labelled, model_review, prediction_log, predictor, runs, scoring, steps, training, feed_streams):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables"]
                    and returns in ("DataFrame", "DataFrame | None")):
                found[name] = fn
    return found


def session():
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    from claimsift.session import ensure_checkpoint_dir, local_session

    spark = SparkSession.getActiveSession()
    if spark is None:
        # Under spark-submit the master is configured; a plain run gets a local session.
        spark = SparkSession.builder.getOrCreate() if SparkConf().contains("spark.master") else local_session()
    ensure_checkpoint_dir(spark)
    return spark


def train(argv: list[str]) -> None:
    """Train on a labelled table and save the model as the next version."""
    from claimsift.plans import training
    from claimsift.sources.sinks import read_target

    parser = argparse.ArgumentParser(prog="python -m claimsift train", description=inspect.getdoc(train))
    parser.add_argument("--source", required=True, help="labelled table or path")
    parser.add_argument("--vocabulary", required=True, help="table or path with token and token_id")
    parser.add_argument("--out", required=True, help="folder for run tables and the model registry")
    parser.add_argument("--id-col", default="example_id")
    parser.add_argument("--text-col", default="text")
    parser.add_argument("--label-col", default="target_class")
    parser.add_argument("--name", default=training.MODEL_NAME, help="model name")
    parser.add_argument("--max-epochs", type=int, default=training.MAX_EPOCHS)
    parser.add_argument("--patience", type=int, default=training.PATIENCE)
    parser.add_argument("--batch-size", type=int)
    parser.add_argument("--learning-rate", type=float)
    args = {k: v for k, v in vars(parser.parse_args(argv)).items() if v is not None}
    spark = session()
    labelled, vocabulary = (read_target(spark, args.pop(k)) for k in ("source", "vocabulary"))
    training.train_classifier(spark, labelled, vocabulary, **args).show(200, truncate=False)


def score(argv: list[str]) -> None:
    """Score the recent rows of a table with a saved model and append them to another table."""
    from claimsift.operators.registry import load_model
    from claimsift.plans import scoring

    parser = argparse.ArgumentParser(prog="python -m claimsift score", description=inspect.getdoc(score))
    parser.add_argument("--source", required=True, help="input table or path")
    parser.add_argument("--target", required=True, help="table or path that the predictions are appended to")
    parser.add_argument("--registry", required=True, help="folder of saved models")
    parser.add_argument("--model", required=True, help="model URI, such as models:/name/3")
    parser.add_argument("--text-col", default="Narrative")
    parser.add_argument("--date-col", default="rec_create_date")
    parser.add_argument("--lookback-days", type=int, default=scoring.LOOKBACK_DAYS)
    parser.add_argument("--as-of", help="run date, YYYY-MM-DD (default: today, UTC)")
    args = vars(parser.parse_args(argv))
    spark = session()
    model = load_model(spark, args.pop("registry"), args.pop("model"))
    print(f"{scoring.score_table(spark, model, **args).count()} rows appended")


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("train", "score"):
        {"train": train, "score": score}[argv[0]](argv[1:])
        return 0
    parser = argparse.ArgumentParser(prog="python -m claimsift", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in available or not args.tables:
        parser.error("unknown job or missing --tables")
    spark = session()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
