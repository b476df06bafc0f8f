"""Shared helpers: Arrow functions over a text column, hashing by id, and saved intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimsift.session import ensure_checkpoint_dir, ship_package

# Upper-case ASCII letters to lower-case ones, for bytes.translate.
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def add_columns(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of ``struct``; same-named input columns are replaced."""
    taken = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, struct.alias("__made")).select(*kept, *[F.col(f"__made.{n}").alias(n) for n in names])


def score_texts(
    df: DataFrame, text: str, fields: dict[str, pa.DataType], make: Callable[[], Callable[[list], list[tuple]]]
) -> DataFrame:
    """Add one column per entry of ``fields``, computed from the whole text of each row.

    ``make`` runs once per Python task and returns a function from a list of
    UTF-8 texts (bytes, None for null) to one tuple per text. Only the text
    column travels to Python. The function counts as non-deterministic so that
    later filters on its result do not run it a second time.
    """
    ship_package(df.sparkSession)
    names = list(fields)

    @arrow_udf(_ddl(pa.struct(list(fields.items()))))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = make()
        for batch in batches:
            rows = run(batch.cast(pa.binary()).to_pylist())
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, fields.values())], names
            )

    return add_columns(df, score.asNondeterministic()(F.col(f"`{text}`")), names)


def _ddl(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"array<{_ddl(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return f"struct<{', '.join(f'{f.name}: {_ddl(f.type)}' for f in kind)}>"
    return {"int64": "bigint", "int32": "int", "double": "double", "float": "float", "string": "string",
            "bool": "boolean", "binary": "binary"}[str(kind)]


def id_fold(key: str, folds: int) -> Column:
    """crc32 of a key's text modulo ``folds``: a split that depends on nothing but the key (null: fold 0 of '')."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession) -> int:
    """Partitions for a keyed exchange: the session's own setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, label: str, most: int, key: str) -> DataFrame:
    """About ``most`` rows of each label value at most, drawn by a hash of ``key`` (all rows where there are fewer)."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    keep = F.lit(False)
    for value, n in counts.items():
        if value is not None:
            share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(min(1.0, most / n) * (1 << 30))
            keep = keep | ((F.col(label) == F.lit(value)) & share)
    return df.where(keep)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int, text: str, key: str) -> DataFrame:
    """(y, text) for about ``most`` rows of each class 0 and 1; the bounded sample of keys is what gets broadcast."""
    few = bounded_sample(labels.where(F.col(label).isin(0, 1)), label, most, key).select(key, F.col(label).cast("int").alias("y"))
    return documents.select(key, F.col(text).alias("text")).join(F.broadcast(few), key).select("y", "text")
