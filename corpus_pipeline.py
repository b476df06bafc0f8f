"""The corpus pipeline: from raw documents to a mixed, tokenised training set.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame;
``run`` writes every stage's result as Parquet in the shared work folder and
reads it back for the next one. All stages but the last keep the columns of the
documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm import jobs, language_id, piece_lattice, quality_rules, simhash_join
from claimsift.llm.texts import saved
from claimsift.session import work_dir
from claimsift.sources.tables import read_table

# Clean texts score above 0.99, texts in languages that the model has not learned mostly below 0.7.
LEAST_LANGUAGE_SCORE = 0.8


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.apply_rules(docs, counts=()).where("kept").select(*docs.columns)


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the model learns from the documents' own language column.

    A text in a language that the model does not know resembles several a little, so its best one is unsure.
    """
    model = language_id.train(docs, "lang")
    scored = language_id.add_language(docs, model)
    sure = (F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous") & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return scored.where(sure).select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    Documents are told apart by id and text, so different texts under one id are
    judged on their own, and of repeated rows one stays. Null ids come last.
    """
    unnamed = F.col("doc_id").isNull()
    row = F.struct(unnamed.alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("digest"))
    keyed = docs.withColumn("__row", row)
    groups = simhash_join.near_duplicates(keyed, key="__row", shingle=3, distance=3)
    # Only ids are shuffled: most texts just pass, and few rows are repeated.
    found = saved(groups.groupBy("__row").agg(
        F.max(F.col("__row") != F.col("component_id")).alias("spare"), (F.count(F.lit(1)) > 1).alias("repeated")
    ).where("spare or repeated"))
    single = keyed.join(found.select("__row"), "__row", "left_anti")
    repeated = keyed.join(found.where("not spare").select("__row"), "__row").dropDuplicates(["__row"])
    return single.select(*docs.columns).unionAll(repeated.select(*docs.columns))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the target weights of domains, languages and sources."""
    return jobs.mix_documents(docs).select(*docs.columns)


def pieces_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into subword pieces: the best segmentation and the two next best."""
    model = piece_lattice.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_lattice.add_pieces(docs.select("doc_id", "text", "lang", "source"), model, n=3).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_stage),
    ("language", language_stage),
    ("near duplicates", near_duplicate_stage),
    ("mixing", mixing_stage),
    ("pieces", pieces_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
