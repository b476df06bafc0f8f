"""Table sinks: append, partition overwrite, write-once and merge-by-key.

A target is either a catalog table name or a storage path (anything with a
'/' or a scheme). Paths are written as Parquet. These are the only places the
library writes data, and each one keeps a rerun from changing the result
where the job's semantics call for that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TargetExists(FileExistsError):
    """A write-once target is already there."""


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a storage path exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


MARK = "_published"


def new_files(root: str) -> str:
    """A new folder below ``root`` for files that count only once ``publish`` names them."""
    return f"{root}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, files: str) -> None:
    """Make ``files`` the content of ``root``; fail if it has one.

    The mark that names them is written last and only if there is none. What a
    run leaves behind that stops before that is never read.
    """
    if published(spark, root):
        raise TargetExists(root)
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{root}/{MARK}")
    fs = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A mark without a name comes from a run that stopped while writing it.
    out = fs.create(mark, fs.exists(mark))
    out.write(bytearray(files.rsplit("/", 1)[1].encode()))
    out.close()


def published(spark: SparkSession, root: str) -> str | None:
    """The folder whose files are the content of ``root``, or None if nothing was published there."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{root}/{MARK}")
    fs = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(mark):
        return None
    source = fs.open(mark)
    name = jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return f"{root}/{name}" if name else None


def numbered_folders(spark: SparkSession, root: str) -> list[int]:
    """The numbers that are names of folders below ``root`` and have published content, ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n) for n in names if n.isdigit() and published(spark, f"{root}/{n}"))


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target) if _is_path(target) else spark.table(target)


def append_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append rows, creating the target on first use. No deduplication."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched.

    An empty ``df`` names no partition, so nothing is written.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
        if _is_path(target):
            writer.parquet(target)
        else:
            if spark.catalog.tableExists(target):
                df.select(*spark.table(target).columns).write.insertInto(target, overwrite=True)
            else:
                writer.saveAsTable(target)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def empty_partitions(spark: SparkSession, target: str, partitions: list[dict[str, str]]) -> None:
    """Replace the rows of single partitions of a stored table by none; other partitions stay untouched."""
    stored = spark.read.parquet(target)
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for values in partitions:
        folder = "/".join(f"{name}={escape(value)}" for name, value in values.items())
        nothing = spark.createDataFrame([], stored.drop(*values).schema)
        nothing.write.mode("overwrite").parquet(f"{target}/{folder}")


def write_once(df: DataFrame, target: str) -> None:
    """Write a new target; fail if it already exists."""
    if _is_path(target):
        if path_exists(df.sparkSession, target):
            raise TargetExists(target)
        df.write.mode("errorifexists").parquet(target)
    else:
        df.write.mode("errorifexists").saveAsTable(target)


BUCKET_COL = "bucket"
# A stored bucket value is the table's bucket count times this, plus the bucket's number.
BUCKET_BASE = 100_000


class BucketMismatch(ValueError):
    """A merge names another bucket count than the table was made with."""


def merge_latest(
    incoming: DataFrame, target: str, key: list[str], order_col: str, buckets: int = 64,
    union_sets: tuple[str, ...] = (),
) -> None:
    """Merge ``incoming`` into the table at ``target``, keeping per key the greatest ``order_col``.

    A stored row is replaced only by a strictly later one, so replaying a
    batch, or merging batches in any order, gives the same table. The table
    is partitioned into ``buckets`` hash buckets of the key; a merge reads and
    rewrites only the buckets the batch touches (dynamic partition
    overwrite), never the whole table. The merged buckets are checkpointed
    before the overwrite so the job does not read the files it replaces.
    Array columns named in ``union_sets`` are merged as sorted set unions
    instead (for example the versions seen per key). Every merge into a table
    must name the same number of buckets.
    """
    spark = incoming.sparkSession
    if incoming.isEmpty():
        return
    cols = incoming.columns
    inc = incoming.withColumn(BUCKET_COL, (F.pmod(F.xxhash64(*key), F.lit(buckets)) + buckets * BUCKET_BASE).cast("int"))
    merged = inc
    if path_exists(spark, target):
        one = spark.read.parquet(target).select(BUCKET_COL).first()
        if one is not None and one[0] // BUCKET_BASE != buckets:
            raise BucketMismatch(f"{target} has {one[0] // BUCKET_BASE} buckets, not {buckets}")
        # At most ``buckets`` values reach the driver.
        touched = [r[0] for r in inc.select(BUCKET_COL).distinct().collect()]
        stored = spark.read.parquet(target).filter(F.col(BUCKET_COL).isin(touched))
        merged = stored.select(*cols, BUCKET_COL).unionByName(inc)
    others = [c for c in cols if c not in key and c != order_col and c not in union_sets]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others], F.col(BUCKET_COL)))
    sets = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in union_sets]
    # Reduce per key first (map-side partial aggregation collapses a hot key), then
    # gather each bucket; adaptive execution splits a large one over several tasks.
    reduced = merged.groupBy(BUCKET_COL, *key).agg(best.alias("_b"), *sets).select(
        *key, *[F.col(f"_b.{c}").alias(c) for c in [order_col, *others, BUCKET_COL]], *union_sets
    ).select(*cols, BUCKET_COL).hint("rebalance", F.col(BUCKET_COL))
    from claimsift.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    overwrite_partitions(reduced.checkpoint(eager=True), target, [BUCKET_COL])


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """A merged table without its bucket column."""
    return spark.read.parquet(target).drop(BUCKET_COL)
