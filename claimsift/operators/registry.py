"""Versioned model storage: save a linear model under name and version, load it by URI.

A version lives in ``<registry>/<name>/<version>/`` as three Parquet tables:
``settings`` (one row), ``vocabulary`` and ``weights``. It is published in one
step after all three are written. Until then it cannot be loaded, does not
count as a version and is in nobody's way: the same version can be saved again.
A published version never changes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators.model import LinearTextModel, ModelSettings
from claimsift.sources.sinks import TargetExists, new_files, numbered_folders, publish, published, write_once
from claimsift.sources.tables import MODEL_VERSIONS

URI_PATTERN = re.compile(r"^models:/([^/]+)/([0-9]+)$")


def model_uri(name: str, version: int) -> str:
    return f"models:/{name}/{version}"


def parse_uri(uri: str) -> tuple[str, int]:
    m = URI_PATTERN.match(uri)
    if not m:
        raise ValueError(f"not a model URI: {uri!r}")
    return m.group(1), int(m.group(2))


def version_path(registry: str, uri: str) -> str:
    name, version = parse_uri(uri)
    return f"{registry.rstrip('/')}/{name}/{version}"


def version_files(spark: SparkSession, registry: str, uri: str) -> str:
    """The folder with the tables of a complete version."""
    files = published(spark, version_path(registry, uri))
    if files is None:
        raise KeyError(f"{uri}: no complete version in {registry}")
    return files


def next_version(spark: SparkSession, registry: str, name: str) -> int:
    """One above the highest complete version of ``name`` (1 for a new name)."""
    return max(numbered_folders(spark, f"{registry.rstrip('/')}/{name}"), default=0) + 1


def save_model(
    spark: SparkSession, model: LinearTextModel, registry: str, name: str, version: int,
    input_example: str | None = None,
) -> DataFrame:
    """Save ``model`` as ``models:/name/version``; fail if that version exists.

    Returns one summary row: URI, version, settings and table sizes.
    """
    uri = model_uri(name, version)
    root = version_path(registry, uri)
    if published(spark, root):
        raise TargetExists(f"{uri} already exists at {root}")
    files = new_files(root)
    s = model.settings
    weights = model.weights.select(F.lit(uri).alias("model_uri"), "token_id", "class_id", "weight")
    write_once(model.vocabulary, f"{files}/vocabulary")
    write_once(weights, f"{files}/weights")
    settings = spark.createDataFrame(
        [(uri, name, version, s.num_classes, s.max_length, s.bos_id, s.pad_id, s.eos_id, s.unk_id, None,
          input_example)],
        MODEL_VERSIONS,
    ).withColumns({
        "registered_at": F.localtimestamp(),
        "features": F.lit(s.features),
        "bias": F.lit(None).cast("array<double>") if s.bias is None
        else F.array(*[F.lit(float(b)) for b in s.bias]),
    })
    write_once(settings, f"{files}/settings")
    publish(spark, root, files)
    return saved_summary(spark, registry, uri)


def saved_summary(spark: SparkSession, registry: str, uri: str) -> DataFrame:
    """The summary row of a saved version, read back from its files."""
    root = version_files(spark, registry, uri)
    settings = spark.read.parquet(f"{root}/settings")
    n_weights = spark.read.parquet(f"{root}/weights").agg(F.count(F.lit(1)).alias("n_weights"))
    n_tokens = spark.read.parquet(f"{root}/vocabulary").agg(F.count(F.lit(1)).alias("n_tokens"))
    # Three single-row tables folded into one row.
    cols = ["model_uri", "version", "num_classes", "max_length", "bos_id", "pad_id", "eos_id", "unk_id"]
    stacked = settings.select(*cols).unionByName(n_weights, allowMissingColumns=True).unionByName(
        n_tokens, allowMissingColumns=True
    )
    return stacked.agg(*[F.max(c).alias(c) for c in [*cols, "n_weights", "n_tokens"]])


def load_model(spark: SparkSession, registry: str, uri: str) -> LinearTextModel:
    """Load a pinned version saved by ``save_model``."""
    root = version_files(spark, registry, uri)
    r = spark.read.parquet(f"{root}/settings").first().asDict()
    bias = r.get("bias")
    settings = ModelSettings(uri, r["num_classes"], r["max_length"], r["bos_id"], r["pad_id"], r["eos_id"],
                             r["unk_id"], r.get("features") or "sum", tuple(bias) if bias is not None else None)
    return LinearTextModel(settings, spark.read.parquet(f"{root}/vocabulary"), spark.read.parquet(f"{root}/weights"))
