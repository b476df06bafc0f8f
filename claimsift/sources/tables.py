"""Typed reads of the tables the classifier works on.

Every table is read with a declared schema so that a file whose columns or
types drift fails loudly instead of flowing on with the wrong types. The
schemas double as documentation of the data model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The raw claim feed: one row per delivered claim version.
CLAIM_NARRATIVES = _schema(
    ("claim_id", T.LongType()),
    ("source", T.StringType()),
    ("model_code", T.StringType()),
    ("dealer_code", T.StringType()),
    ("country", T.StringType()),
    ("mileage", T.LongType()),
    ("Narrative", T.StringType()),
    ("rec_create_date", T.DateType()),
    ("ingest_ts", T.TimestampNTZType()),
)

# Human-labelled training examples.
LABELLED_CLAIMS = _schema(
    ("example_id", T.LongType()),
    ("claim_id", T.LongType()),
    ("text", T.StringType()),
    ("target_class", T.LongType()),
    ("annotator", T.StringType()),
    ("labelled_at", T.TimestampNTZType()),
)

PREDICTOR_OUTPUT = _schema(("label", T.StringType()), ("score", T.FloatType()))

# Answers of an external batch predictor.
RAW_PREDICTIONS = _schema(
    ("call_id", T.LongType()),
    ("claim_id", T.LongType()),
    ("model_uri", T.StringType()),
    ("output", PREDICTOR_OUTPUT),
    ("scored_at", T.TimestampNTZType()),
)

# The append-only log written by daily scoring runs.
PREDICTION_LOG = _schema(
    ("claim_id", T.LongType()),
    ("source", T.StringType()),
    ("model_code", T.StringType()),
    ("country", T.StringType()),
    ("ingest_ts", T.TimestampNTZType()),
    ("label", T.IntegerType()),
    ("score", T.FloatType()),
    ("rec_create_date", T.DateType()),
    ("rec_create_by", T.StringType()),
)

RUN_PARAMS = _schema(
    ("run_name", T.StringType()),
    ("key", T.StringType()),
    ("value", T.StringType()),
    ("logged_at", T.TimestampNTZType()),
)

RUN_METRICS = _schema(
    ("run_name", T.StringType()),
    ("key", T.StringType()),
    ("step", T.IntegerType()),
    ("value", T.DoubleType()),
    ("logged_at", T.TimestampNTZType()),
)

VOCABULARY = _schema(("token", T.StringType()), ("token_id", T.IntegerType()))

MODEL_WEIGHTS = _schema(
    ("model_uri", T.StringType()),
    ("token_id", T.IntegerType()),
    ("class_id", T.IntegerType()),
    ("weight", T.DoubleType()),
)

MODEL_VERSIONS = _schema(
    ("model_uri", T.StringType()),
    ("model_name", T.StringType()),
    ("version", T.IntegerType()),
    ("num_classes", T.IntegerType()),
    ("max_length", T.IntegerType()),
    ("bos_id", T.IntegerType()),
    ("pad_id", T.IntegerType()),
    ("eos_id", T.IntegerType()),
    ("unk_id", T.IntegerType()),
    ("registered_at", T.TimestampNTZType()),
    ("input_example", T.StringType()),
)

HAZARD_CLASSES = _schema(
    ("class_id", T.IntegerType()),
    ("class_name", T.StringType()),
    ("model_label", T.StringType()),
    ("description", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "claim_narratives": CLAIM_NARRATIVES,
    "labelled_claims": LABELLED_CLAIMS,
    "raw_predictions": RAW_PREDICTIONS,
    "prediction_log": PREDICTION_LOG,
    "run_params": RUN_PARAMS,
    "run_metrics": RUN_METRICS,
    "vocabulary": VOCABULARY,
    "model_weights": MODEL_WEIGHTS,
    "model_versions": MODEL_VERSIONS,
    "hazard_classes": HAZARD_CLASSES,
}


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` in a folder of Parquet tables.

    A table is either one file ``<name>.parquet`` or a folder ``<name>``; the
    file form wins when it exists. With a session, existence is asked through
    Hadoop's file system, so object stores and HDFS work too.
    """
    direct = os.path.join(root, f"{name}.parquet")
    if spark is not None:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(direct)
        exists = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
    else:
        exists = os.path.exists(direct.removeprefix("file:"))
    return direct if exists else os.path.join(root, name)


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in found.fields] == [
            (f.name, f.dataType.simpleString()) for f in declared.fields
        ]
    return found.simpleString() == declared.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless ``found`` has exactly the declared columns and types."""
    got = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(c for c in set(want) & set(got) if not _same_type(got[c], want[c]))
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{name}: missing={missing} extra={extra} "
            f"wrong_types={[(c, got[c].simpleString(), want[c].simpleString()) for c in wrong]}"
        )


def check_files(df: DataFrame, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every file behind ``df`` has the declared columns and types.

    Tasks read the footers; only files that differ reach the driver, ten at most.
    """
    files = df.inputFiles()
    if len(files) < 2:  # the schema of a single file is that of the table
        return

    def differing(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs
        from pyspark.sql.pandas.types import from_arrow_type

        want = {f.name: f.dataType.simpleString() for f in declared.fields}
        for batch in batches:
            bad = []
            for uri in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as source:
                    schema = pq.read_schema(source)
                got = {f.name: from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString() for f in schema}
                if got != want:
                    bad.append(uri)
            yield pa.RecordBatch.from_arrays([pa.array(bad, pa.string())], ["file"])

    listed = df.sparkSession.createDataFrame([(f,) for f in files], "file string")
    wrong = [r["file"] for r in listed.mapInArrow(differing, "file string").limit(10).collect()]
    if wrong:
        raise SchemaMismatch(f"{name}: other columns or types in {wrong}")


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema.

    With ``strict`` the footer schema of every file is compared with the
    declaration first (a metadata-only check) and any difference fails the
    read; otherwise the declared schema is applied directly, which also prunes
    unknown columns.
    """
    path = table_path(root, name, spark)
    declared = SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if strict:
        found = spark.read.parquet(path)
        check_schema(found.schema, declared, name)
        check_files(found, declared, name)
    return spark.read.schema(declared).parquet(path)

