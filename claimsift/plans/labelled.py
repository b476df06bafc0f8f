"""Jobs over the labelled training table: checks, split, encoding and batches.

The split and batch order are seeded MD5 hashes of the example id, ranked;
the SQL constants state the same ranking so the membership itself is checked,
not just the sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators import prepare as ops
from claimsift.operators import text_stats
from claimsift.session import work_dir
from claimsift.sources.tables import read_table

BATCH_EPOCHS = [0, 1, 2]


def _labelled(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labelled_claims")


def validate_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of unusable rows and whether the classes form 0..K-1."""
    return ops.validate_training_table(_labelled(spark, tables))


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled examples per hazard class with name, share and rank."""
    return ops.class_distribution(_labelled(spark, tables), read_table(spark, tables, "hazard_classes"))


def label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Texts labelled with more than one class."""
    return ops.label_conflicts(_labelled(spark, tables))


def top_tokens_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens most typical of each labelled class, by lift."""
    return text_stats.top_tokens_by_class(_labelled(spark, tables))


def split_train_val_test(spark: SparkSession, tables: str) -> DataFrame:
    """Usable examples assigned to train, val or test with exact 50/25/25 sizes."""
    return ops.split_train_val_test(ops.usable_examples(_labelled(spark, tables))).select("example_id", "split")


def tokenize_words(spark: SparkSession, tables: str) -> DataFrame:
    """Vocabulary ids of each labelled text, with token and unknown counts."""
    rows = ops.distinct_examples(_labelled(spark, tables)).filter(F.col("text").isNotNull())
    ids = ops.token_ids(rows, ["example_id"], "text", read_table(spark, tables, "vocabulary"))
    return ids.select(
        "example_id",
        "token_ids",
        F.size("token_ids").cast("int").alias("n_tokens"),
        F.size(F.filter("token_ids", lambda i: i == ops.UNK_ID)).cast("int").alias("n_unknown"),
    )


def pad_and_mask(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed-length ids and attention mask of each labelled text."""
    rows = ops.distinct_examples(_labelled(spark, tables)).filter(F.col("text").isNotNull())
    ids = ops.token_ids(rows, ["example_id"], "text", read_table(spark, tables, "vocabulary"))
    enc = ops.pad_and_mask(F.col("token_ids"))
    return ids.select("example_id", *[v.alias(k) for k, v in enc.items()])


def assign_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Mini-batches of 16 per split for epochs 0-2."""
    split = ops.split_train_val_test(ops.usable_examples(_labelled(spark, tables)))
    return ops.assign_batches(split, BATCH_EPOCHS)


def prepare_training_examples(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Encoded train/val/test examples of length 256.

    Writes three tables under ``out``: the ``examples`` for all epochs, the
    ``quarantine`` of unusable rows with their reasons, and ``sizes`` with the
    rows per split and quarantined.
    """
    out = out or work_dir(spark, "training_examples")
    prepared = ops.prepare_training_examples(_labelled(spark, tables), read_table(spark, tables, "vocabulary"))
    prepared.examples.write.parquet(f"{out}/examples")
    prepared.examples.unpersist()
    prepared.quarantine.write.parquet(f"{out}/quarantine")
    sizes = [*prepared.sizes.items(), ("quarantined", prepared.n_quarantined)]
    spark.createDataFrame(sizes, "split string, n_rows long").write.parquet(f"{out}/sizes")
    return spark.read.parquet(f"{out}/examples")


_USABLE = """(SELECT DISTINCT * FROM labelled_claims WHERE text IS NOT NULL AND target_class IS NOT NULL)"""
_TOKENS = "list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f\\v]+'), lambda x: x <> '')"

VALIDATE_TRAINING_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM labelled_claims),
s AS (SELECT count(*) AS n_distinct,
             count(*) FILTER (WHERE text IS NULL) AS null_text,
             count(*) FILTER (WHERE regexp_full_match(text, '[ \\t\\n\\r\\f\\v]*')) AS blank_text,
             count(*) FILTER (WHERE target_class IS NULL) AS null_class,
             count(DISTINCT target_class) AS num_classes, min(target_class) AS min_class,
             max(target_class) AS max_class FROM d),
c AS (SELECT count(*) AS conflicting_texts FROM (
        SELECT text FROM d WHERE text IS NOT NULL AND target_class IS NOT NULL
        GROUP BY text HAVING count(DISTINCT target_class) > 1))
SELECT (SELECT count(*) FROM labelled_claims) AS n_rows, n_distinct, null_text, blank_text, null_class, num_classes,
       min_class, max_class,
       coalesce(min_class = 0 AND max_class = num_classes - 1 AND num_classes >= 2, false) AS classes_ok,
       conflicting_texts
FROM s, c
"""

CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT target_class, count(*) AS n FROM (SELECT DISTINCT * FROM labelled_claims)
           WHERE target_class IS NOT NULL GROUP BY target_class)
SELECT c.target_class, h.class_name, c.n AS n_examples, c.n / sum(c.n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY c.n DESC, c.target_class) AS INTEGER) AS rank
FROM c LEFT JOIN hazard_classes h ON h.class_id = c.target_class
"""

LABEL_CONFLICTS_SQL = f"""
WITH u AS {_USABLE},
pc AS (SELECT text, target_class, count(*) AS n FROM u GROUP BY ALL)
SELECT text, sum(n)::BIGINT AS n_examples, list(target_class ORDER BY target_class) AS classes,
       (list(target_class ORDER BY n DESC, target_class))[1] AS majority_class
FROM pc GROUP BY text HAVING count(*) >= 2
"""

TOP_TOKENS_BY_CLASS_SQL = f"""
WITH u AS {_USABLE},
d AS (SELECT DISTINCT example_id, target_class, unnest({_TOKENS}) AS token FROM u),
dc AS (SELECT target_class, token, count(*) AS df FROM d GROUP BY ALL),
da AS (SELECT token, count(*) AS df_all FROM d GROUP BY token),
nc AS (SELECT target_class, count(*) AS n_class FROM u GROUP BY target_class),
s AS (SELECT dc.target_class, dc.token, dc.df, da.df_all,
             (dc.df / nc.n_class) / (da.df_all / (SELECT count(*) FROM u)) AS lift
      FROM dc JOIN da USING (token) JOIN nc USING (target_class) WHERE dc.df >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY target_class ORDER BY df / df_all DESC, df DESC, token) AS rank FROM s)
SELECT target_class, CAST(rank AS INTEGER) AS rank, token, df, lift FROM r WHERE rank <= 20
"""

# Exact split sizes over the seeded MD5 ranking of usable examples.
_SPLIT = f"""
u AS {_USABLE},
n AS (SELECT count(*) AS n, ceil(0.5 * count(*)) AS h FROM u),
sz AS (SELECT n, h, ceil(h / 2) AS test, h - ceil(h / 2) AS val, n - h AS train FROM n),
r AS (SELECT example_id, row_number() OVER (ORDER BY md5('42:' || example_id), example_id) AS r FROM u),
split AS (SELECT example_id,
                 CASE WHEN r <= (SELECT train FROM sz) THEN 'train'
                      WHEN r <= (SELECT train + val FROM sz) THEN 'val' ELSE 'test' END AS split FROM r)
"""

SPLIT_TRAIN_VAL_TEST_SQL = f"WITH {_SPLIT} SELECT example_id, split FROM split"

_IDS = f"""
e AS (SELECT DISTINCT example_id, text FROM labelled_claims WHERE text IS NOT NULL),
tk AS (SELECT example_id, {_TOKENS} AS toks FROM e),
p AS (SELECT example_id, toks[i] AS token, i FROM (SELECT *, generate_subscripts(toks, 1) AS i FROM tk)),
ids AS (SELECT e.example_id,
               coalesce(list(coalesce(v.token_id, 3) ORDER BY p.i) FILTER (WHERE p.i IS NOT NULL), []::INTEGER[])
                 AS token_ids
        FROM e LEFT JOIN p ON p.example_id = e.example_id LEFT JOIN vocabulary v ON v.token = p.token
        GROUP BY e.example_id)
"""

TOKENIZE_WORDS_SQL = f"""
WITH {_IDS}
SELECT example_id, token_ids, len(token_ids)::INTEGER AS n_tokens,
       len(list_filter(token_ids, lambda i: i = 3))::INTEGER AS n_unknown
FROM ids
"""

_PADDED = """
c AS (SELECT example_id, token_ids, [0] || token_ids[1:254] || [2] AS c FROM ids),
padded AS (SELECT example_id, list_resize(c, 256, 1) AS input_ids,
                  list_resize(list_transform(c, lambda x: 1), 256, 0) AS attention_mask,
                  (len(c) - 2)::INTEGER AS n_kept, len(token_ids) > 254 AS truncated FROM c)
"""

PAD_AND_MASK_SQL = f"WITH {_IDS}, {_PADDED} SELECT * FROM padded"

ASSIGN_BATCHES_SQL = f"""
WITH {_SPLIT},
ep AS (SELECT s.example_id, s.split, e.epoch::INTEGER AS epoch,
              CASE WHEN s.split = 'train' THEN md5('42:' || e.epoch || ':' || s.example_id)
                   ELSE md5('42:' || s.example_id) END AS h
       FROM split s, (VALUES (0), (1), (2)) e(epoch)),
rb AS (SELECT *, row_number() OVER (PARTITION BY split, epoch ORDER BY h, example_id) AS pos FROM ep)
SELECT example_id, epoch, split, ((pos - 1) // 16)::INTEGER AS batch_id FROM rb
"""

PREPARE_TRAINING_EXAMPLES_SQL = f"""
WITH {_SPLIT}, {_IDS.replace("WHERE text IS NOT NULL", "WHERE text IS NOT NULL AND target_class IS NOT NULL")},
{_PADDED}
SELECT p.example_id, s.split, u.target_class AS labels, p.input_ids, p.attention_mask
FROM padded p JOIN split s USING (example_id) JOIN u USING (example_id)
"""


def tokenize_bpe(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Byte-level BPE ids of each labelled text, plus the 256-long padded input and mask."""
    from claimsift.operators import bpe

    rows = ops.distinct_examples(_labelled(spark, tables)).filter(F.col("text").isNotNull())
    ids = rows.select("example_id", bpe.bpe_ids(spark, F.col("text"), tokenizer_path).alias("token_ids"))
    enc = ops.pad_and_mask(F.col("token_ids"), ops.MAX_LENGTH, bpe.BPE_BOS_ID, bpe.BPE_PAD_ID, bpe.BPE_EOS_ID)
    return ids.select(
        "example_id", "token_ids", F.size("token_ids").cast("int").alias("n_tokens"),
        enc["input_ids"].alias("input_ids"), enc["attention_mask"].alias("attention_mask"),
        enc["truncated"].alias("truncated"),
    )
