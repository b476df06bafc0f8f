"""Jobs over the predictions log: read the tables from a folder, run one report.

Each job takes the session and the folder holding the Parquet tables. The SQL
constants beside them state the same results in plain SQL over views named
after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import predictions as ops
from claimsift.session import work_dir
from claimsift.sources import sinks
from claimsift.sources.tables import read_table

MODEL_A = "models:/hazard_type_classifier/15"
MODEL_B = "models:/hazard_type_classifier/16"


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "prediction_log")


def _latest(spark: SparkSession, tables: str) -> DataFrame:
    return ops.latest_prediction_per_claim(_log(spark, tables))


def latest_prediction_per_claim(spark: SparkSession, tables: str) -> DataFrame:
    """Each claim's most recent prediction from the append-only log."""
    return _latest(spark, tables)


def dedupe_prediction_log(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One row per claim version and model, the first run's answer, written as the new table ``out``."""
    out = out or work_dir(spark, "deduped_prediction_log")
    sinks.write_once(ops.dedupe_prediction_log(_log(spark, tables)), out)
    return sinks.read_target(spark, out)


def daily_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mix of predicted classes, each claim version and model once per run date."""
    return ops.daily_class_mix(_log(spark, tables))


def sentinel_rate_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Daily share of sentinel (unscorable) predictions per claim source."""
    return ops.sentinel_rate_by_source(_log(spark, tables))


def class_mix_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each predicted class among each country's claims."""
    return ops.class_mix_by_country(_latest(spark, tables))


def hazard_rate_by_model_code(spark: SparkSession, tables: str) -> DataFrame:
    """Product models ranked by the share of claims predicted as a hazard."""
    return ops.hazard_rate_by_model_code(_latest(spark, tables))


def top_model_codes_per_class(spark: SparkSession, tables: str) -> DataFrame:
    """The five product models with the most claims in each predicted class."""
    return ops.top_model_codes_per_class(_latest(spark, tables), read_table(spark, tables, "hazard_classes"))


def low_confidence_review_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Claims with a low-confidence latest prediction, least confident first."""
    return ops.low_confidence_review_queue(_latest(spark, tables))


def score_histogram_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score distribution per model version in twenty bins."""
    return ops.score_histogram_by_model(ops.dedupe_prediction_log(_log(spark, tables)))


def model_version_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Label agreement of model versions 15 and 16 on the claim versions both scored."""
    return ops.model_version_agreement(_log(spark, tables), MODEL_A, MODEL_B)


def class_drift_psi(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly population stability index of the predicted class mix."""
    return ops.class_drift_psi(_log(spark, tables))


def approx_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate score quantiles per model version."""
    return ops.approx_score_quantiles(_log(spark, tables))


def production_accuracy_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly accuracy of logged predictions against later human labels."""
    labels = ops.latest_label_per_claim(read_table(spark, tables, "labelled_claims").dropDuplicates(["example_id"]))
    return ops.production_accuracy_by_month(_latest(spark, tables), labels)


def hazard_claims_by_dealer(spark: SparkSession, tables: str) -> DataFrame:
    """Dealers ranked by claims whose latest prediction is fire or fuel leak."""
    from claimsift.operators.feed import current_claims

    claims = current_claims(read_table(spark, tables, "claim_narratives"), ["dealer_code"])
    return ops.hazard_claims_by_dealer(_latest(spark, tables), claims)


def hazard_surges_by_model_code(spark: SparkSession, tables: str) -> DataFrame:
    """Product models and hazard classes ranked each week by how far new claims exceed their recent average."""
    return ops.hazard_surges_by_model_code(_log(spark, tables))


# Latest prediction per claim, shared by several reports below.
LATEST_CTE = """
latest AS (
  SELECT l.claim_id, source, model_code, country, ingest_ts, label, score, rec_create_date, rec_create_by, r.n_runs
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY claim_id
      ORDER BY rec_create_date DESC, CAST(regexp_extract(rec_create_by, '([0-9]+)$', 1) AS INTEGER) DESC,
               ingest_ts DESC) AS rn
    FROM prediction_log) l
  JOIN (SELECT claim_id, count(DISTINCT rec_create_date) AS n_runs FROM prediction_log GROUP BY claim_id) r
    ON l.claim_id = r.claim_id
  WHERE rn = 1
)
"""

LATEST_PREDICTION_PER_CLAIM_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

DEDUPE_PREDICTION_LOG_SQL = """
SELECT claim_id, ingest_ts, rec_create_by, source, model_code, country, label, score,
       first_run, last_run, n_rows
FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id, ingest_ts, rec_create_by ORDER BY rec_create_date) AS rn,
         min(rec_create_date) OVER w AS first_run, max(rec_create_date) OVER w AS last_run,
         count(*) OVER w AS n_rows
  FROM prediction_log
  WINDOW w AS (PARTITION BY claim_id, ingest_ts, rec_create_by)
) WHERE rn = 1
"""

DAILY_CLASS_MIX_SQL = """
WITH t AS (SELECT DISTINCT rec_create_date, claim_id, ingest_ts, rec_create_by, label FROM prediction_log),
c AS (SELECT rec_create_date, label, count(*) AS n_rows, count(DISTINCT claim_id) AS n_claims
      FROM t GROUP BY rec_create_date, label)
SELECT rec_create_date, label, n_rows, n_claims,
       n_rows / sum(n_rows) OVER (PARTITION BY rec_create_date) AS share
FROM c
"""

SENTINEL_RATE_BY_SOURCE_SQL = """
SELECT rec_create_date, source, count(*) AS n_rows, count(*) FILTER (WHERE label = 99) AS n_sentinel,
       (count(*) FILTER (WHERE label = 99)) / count(*) AS sentinel_share
FROM (SELECT DISTINCT * FROM prediction_log)
GROUP BY rec_create_date, source
"""

CLASS_MIX_BY_COUNTRY_SQL = f"""
WITH {LATEST_CTE}
SELECT country, label, count(*) AS n_claims,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM latest GROUP BY country, label
"""

HAZARD_RATE_BY_MODEL_CODE_SQL = f"""
WITH {LATEST_CTE},
a AS (
  SELECT model_code, count(*) AS n_claims,
         count(*) FILTER (WHERE label BETWEEN 1 AND 7) AS n_hazard,
         count(*) FILTER (WHERE label = 99) AS n_unscorable
  FROM latest GROUP BY model_code)
SELECT model_code, n_claims, n_hazard, n_unscorable,
       CASE WHEN n_claims - n_unscorable = 0 THEN NULL ELSE n_hazard / (n_claims - n_unscorable) END AS hazard_rate,
       CAST(row_number() OVER (ORDER BY CASE WHEN n_claims - n_unscorable = 0 THEN NULL
                                  ELSE n_hazard / (n_claims - n_unscorable) END DESC NULLS LAST,
                               model_code) AS INTEGER) AS rank
FROM a
"""

TOP_MODEL_CODES_PER_CLASS_SQL = f"""
WITH {LATEST_CTE},
c AS (SELECT label, model_code, count(*) AS n_claims FROM latest WHERE label BETWEEN 0 AND 7 GROUP BY label, model_code),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n_claims DESC, model_code) AS rank FROM c)
SELECT r.label, CAST(r.rank AS INTEGER) AS rank, h.class_name, r.model_code, r.n_claims
FROM r LEFT JOIN hazard_classes h ON h.class_id = r.label
WHERE r.rank <= 5
"""

LOW_CONFIDENCE_REVIEW_QUEUE_SQL = f"""
WITH {LATEST_CTE}
SELECT row_number() OVER (ORDER BY score, rec_create_date DESC, claim_id) AS queue_pos,
       claim_id, model_code, label, score, rec_create_date, rec_create_by
FROM latest WHERE score < 0.5 AND label <> 99
"""

SCORE_HISTOGRAM_BY_MODEL_SQL = f"""
WITH d AS ({DEDUPE_PREDICTION_LOG_SQL}),
b AS (SELECT rec_create_by, least(floor(round(CAST(score AS DOUBLE) * 1000) / 50), 19)::INTEGER AS bin
      FROM d WHERE label <> 99)
SELECT rec_create_by, bin, bin / 20.0 AS bin_start, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY rec_create_by) AS share
FROM b GROUP BY rec_create_by, bin
"""

MODEL_VERSION_AGREEMENT_SQL = f"""
WITH d AS ({DEDUPE_PREDICTION_LOG_SQL}),
p AS (SELECT a.label AS label_a, b.label AS label_b
      FROM d a JOIN d b ON a.claim_id = b.claim_id AND a.ingest_ts = b.ingest_ts
      WHERE a.rec_create_by = '{MODEL_A}' AND b.rec_create_by = '{MODEL_B}')
SELECT label_a, label_b, count(*) AS n, count(*) / sum(count(*)) OVER () AS share, label_a = label_b AS agree
FROM p GROUP BY label_a, label_b
"""

CLASS_DRIFT_PSI_SQL = """
WITH r AS (SELECT DISTINCT * FROM prediction_log WHERE label <> 99),
w AS (SELECT date_trunc('week', rec_create_date)::DATE AS week_start, label FROM r),
n AS (SELECT week_start, count(*) AS n_rows FROM w GROUP BY week_start),
g AS (SELECT n.week_start, n.n_rows, c.c FROM n CROSS JOIN range(0, 8) c(c)),
k AS (SELECT g.*, (SELECT count(*) FROM w WHERE w.week_start = g.week_start AND w.label = g.c) AS k FROM g),
s AS (SELECT *, k / n_rows + 0.0001 AS a FROM k),
b AS (SELECT c, a AS b, k AS bk, n_rows AS bn FROM s WHERE week_start = (SELECT min(week_start) FROM n)),
j AS (SELECT s.week_start, s.n_rows, s.c, s.a, b.b, abs(k * bn - bk * s.n_rows) AS shift FROM s JOIN b ON s.c = b.c)
SELECT week_start, any_value(n_rows) AS n_rows, sum((a - b) * ln(a / b)) AS psi,
       CAST((list(c ORDER BY shift DESC, c))[1] AS INTEGER) AS top_shift_class
FROM j GROUP BY week_start
"""

PRODUCTION_ACCURACY_BY_MONTH_SQL = f"""
WITH {LATEST_CTE},
lab AS (
  SELECT claim_id, target_class FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY labelled_at DESC, example_id) AS rn
    FROM (SELECT DISTINCT * FROM labelled_claims) WHERE claim_id IS NOT NULL AND target_class IS NOT NULL)
  WHERE rn = 1),
p AS (SELECT date_trunc('month', l.rec_create_date)::DATE AS month, l.label, b.target_class
      FROM latest l JOIN lab b ON l.claim_id = b.claim_id WHERE l.label <> 99),
pc AS (SELECT month, target_class, count(*) AS n, count(*) FILTER (WHERE label = target_class) AS hit
       FROM p GROUP BY month, target_class)
SELECT month, sum(n)::BIGINT AS n, sum(hit) / sum(n) AS accuracy, avg(hit / n) AS macro_recall
FROM pc GROUP BY month
"""

HAZARD_CLAIMS_BY_DEALER_SQL = f"""
WITH {LATEST_CTE},
cur AS (SELECT claim_id, dealer_code FROM (
          SELECT claim_id, dealer_code, row_number() OVER (PARTITION BY claim_id ORDER BY ingest_ts DESC) AS rn
          FROM claim_narratives) WHERE rn = 1),
c AS (SELECT cur.dealer_code, count(*) FILTER (WHERE l.label = 1) AS n_fire,
             count(*) FILTER (WHERE l.label = 7) AS n_fuel
      FROM latest l JOIN cur ON l.claim_id = cur.claim_id
      WHERE l.label IN (1, 7) AND cur.dealer_code IS NOT NULL
      GROUP BY cur.dealer_code)
SELECT dealer_code, n_fire, n_fuel, n_fire + n_fuel AS n_total,
       CAST(row_number() OVER (ORDER BY n_fire + n_fuel DESC, dealer_code) AS INTEGER) AS rank
FROM c
"""

HAZARD_SURGES_BY_MODEL_CODE_SQL = f"""
WITH {LATEST_CTE},
f AS (SELECT claim_id, date_trunc('week', min(rec_create_date))::DATE AS week_start FROM prediction_log GROUP BY claim_id),
c AS (SELECT f.week_start, l.model_code, l.label, count(*) AS n_claims
      FROM latest l JOIN f ON f.claim_id = l.claim_id WHERE l.label BETWEEN 1 AND 7 GROUP BY ALL),
b AS (SELECT c.*, coalesce((SELECT sum(p.n_claims) FROM c p WHERE p.model_code = c.model_code AND p.label = c.label
        AND p.week_start < c.week_start AND p.week_start >= c.week_start - INTERVAL 56 DAY), 0) / 8 AS baseline
      FROM c WHERE c.week_start >= (SELECT min(week_start) FROM f) + INTERVAL 56 DAY)
SELECT week_start, model_code, label, n_claims, baseline, n_claims - baseline AS excess,
       row_number() OVER (PARTITION BY week_start ORDER BY n_claims - baseline DESC, n_claims DESC, model_code, label)::INTEGER AS rank
FROM b
"""
