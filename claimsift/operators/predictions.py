"""Analytics over the append-only predictions log.

Daily scoring runs append every claim dated within their look-back window, so
one claim version is logged up to eight times per model and reruns add exact
copies. These operators reduce the log to the answers that matter (latest per
claim, first per claim version and model) and summarise them. Each reduction
is one hash aggregation keyed on the claim, so repeated rows of a hot claim
collapse in the map-side partial aggregate before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.distributed import bounded_broadcast, global_rank
from claimsift.functions.scoring import SENTINEL_LABEL, model_version

LOG_KEY = ["claim_id", "ingest_ts", "rec_create_by", "rec_create_date"]
LOG_COLUMNS = [
    "claim_id", "source", "model_code", "country", "ingest_ts",
    "label", "score", "rec_create_date", "rec_create_by",
]
HAZARD_LABELS = list(range(1, 8))
FIRE_LABEL = 1
FUEL_LEAK_LABEL = 7


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """The log with exact repeats removed (rows equal on the log key are copies)."""
    return log.dropDuplicates(LOG_KEY)


def latest_prediction_per_claim(log: DataFrame) -> DataFrame:
    """Each claim's most recent logged prediction, plus its number of run dates.

    Latest means the greatest run date, then the highest model version, then
    the latest claim version; rows still tied are identical copies.
    """
    rest = [c for c in LOG_COLUMNS if c not in ("claim_id", "rec_create_date", "ingest_ts")]
    best = F.max(
        F.struct(
            F.col("rec_create_date"),
            model_version("rec_create_by").alias("_version"),
            F.col("ingest_ts"),
            *[F.col(c) for c in rest],
        )
    )
    # A claim's run dates are bounded by its days in the log; counting their
    # set keeps the reduction in one hash aggregate and one shuffle.
    agg = log.groupBy("claim_id").agg(
        best.alias("_b"), F.size(F.collect_set("rec_create_date")).cast("long").alias("n_runs")
    )
    return agg.select(
        "claim_id",
        *[F.col(f"_b.{c}").alias(c) for c in LOG_COLUMNS if c != "claim_id"],
        "n_runs",
    )


def dedupe_prediction_log(log: DataFrame) -> DataFrame:
    """One row per claim version and model with the first run's answer and run span."""
    first = F.min(
        F.struct("rec_create_date", "source", "model_code", "country", "label", "score")
    )
    agg = log.groupBy("claim_id", "ingest_ts", "rec_create_by").agg(
        first.alias("_f"),
        F.max("rec_create_date").alias("last_run"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "claim_id", "ingest_ts", "rec_create_by",
        "_f.source", "_f.model_code", "_f.country", "_f.label", "_f.score",
        F.col("_f.rec_create_date").alias("first_run"),
        "last_run", "n_rows",
    )


def daily_class_mix(log: DataFrame) -> DataFrame:
    """Per run date and label: claim versions and claims, and their share of the date."""
    triples = log.select("rec_create_date", "label", "claim_id", "ingest_ts", "rec_create_by").dropDuplicates(
        ["rec_create_date", "claim_id", "ingest_ts", "rec_create_by"]
    )
    counts = triples.groupBy("rec_create_date", "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("claim_id").alias("n_claims")
    )
    # At most one row per class per date: a bounded window.
    per_date = Window.partitionBy("rec_create_date")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(per_date))


def sentinel_rate_by_source(log: DataFrame) -> DataFrame:
    """Daily share of logged rows that fell back to the sentinel class, per source."""
    return (
        distinct_log_rows(log)
        .groupBy("rec_create_date", "source")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("label") == SENTINEL_LABEL).alias("n_sentinel"),
        )
        .withColumn("sentinel_share", F.col("n_sentinel") / F.col("n_rows"))
    )


def class_mix_by_country(latest: DataFrame) -> DataFrame:
    """Share of each predicted class among a country's claims (latest predictions)."""
    counts = latest.groupBy("country", "label").agg(F.count(F.lit(1)).alias("n_claims"))
    per_country = Window.partitionBy("country")
    return counts.withColumn("share", F.col("n_claims") / F.sum("n_claims").over(per_country))


def hazard_rate_by_model_code(latest: DataFrame) -> DataFrame:
    """Share of each product model's scorable claims predicted as a hazard, ranked."""
    agg = latest.groupBy("model_code").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(F.col("label").isin(HAZARD_LABELS)).alias("n_hazard"),
        F.count_if(F.col("label") == SENTINEL_LABEL).alias("n_unscorable"),
    )
    rated = agg.withColumn(
        "hazard_rate",
        F.try_divide(F.col("n_hazard"), (F.col("n_claims") - F.col("n_unscorable")).cast("double")),
    )
    ranked = global_rank(rated, [F.col("hazard_rate").desc_nulls_last(), F.col("model_code").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_model_codes_per_class(latest: DataFrame, classes: DataFrame, k: int = 5) -> DataFrame:
    """For each class 0..7, the ``k`` product models with the most claims."""
    counts = (
        latest.filter(F.col("label").between(0, 7))
        .groupBy("label", "model_code")
        .agg(F.count(F.lit(1)).alias("n_claims"))
    )
    # A per-class row_number with a rank filter: Spark applies the limit per
    # partition before the window's shuffle, so a class with many models
    # sends only its local top k.
    order = Window.partitionBy("label").orderBy(F.col("n_claims").desc(), F.col("model_code").asc())
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = bounded_broadcast(classes.select(F.col("class_id").alias("label"), "class_name"))
    return top.join(names, "label", "left").select(
        "label", F.col("rank").cast("int").alias("rank"), "class_name", "model_code", "n_claims"
    )


def low_confidence_review_queue(latest: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Claims whose latest prediction is below ``threshold``, least confident first."""
    low = latest.filter((F.col("score") < threshold) & (F.col("label") != SENTINEL_LABEL))
    ranked = global_rank(
        low,
        [F.col("score").asc(), F.col("rec_create_date").desc(), F.col("claim_id").asc()],
        name="queue_pos",
    )
    return ranked.select(
        "queue_pos", "claim_id", "model_code", "label", "score", "rec_create_date", "rec_create_by"
    )


def score_histogram_by_model(deduped: DataFrame, bins: int = 20) -> DataFrame:
    """Scores of each model version in ``bins`` equal bins over [0, 1]."""
    width = 1000 // bins
    m = F.round(F.col("score").cast("double") * 1000).cast("int")
    binned = deduped.filter(F.col("label") != SENTINEL_LABEL).select(
        "rec_create_by", F.least(F.floor(m / width), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("rec_create_by", "bin").agg(F.count(F.lit(1)).alias("n"))
    per_model = Window.partitionBy("rec_create_by")
    return counts.select(
        "rec_create_by",
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
        "n",
        (F.col("n") / F.sum("n").over(per_model)).alias("share"),
    )


def model_version_agreement(log: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Label pairs of two model versions on the claim versions both scored.

    Both models' first answers come out of one aggregation keyed on the claim
    version, so no self-join is needed.
    """
    def first_of(uri: str):
        return F.min(F.when(F.col("rec_create_by") == uri, F.struct("rec_create_date", "label")))

    pairs = (
        log.filter(F.col("rec_create_by").isin(model_a, model_b))
        .groupBy("claim_id", "ingest_ts")
        .agg(first_of(model_a).alias("_a"), first_of(model_b).alias("_b"))
        .filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
        .select(F.col("_a.label").alias("label_a"), F.col("_b.label").alias("label_b"))
    )
    counts = pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("n"))
    # At most (K + 1)^2 label pairs: a bounded window.
    everything = Window.partitionBy()
    return counts.select(
        "label_a",
        "label_b",
        "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        (F.col("label_a") == F.col("label_b")).alias("agree"),
    )


def class_drift_psi(log: DataFrame, num_classes: int = 8, floor: float = 0.0001) -> DataFrame:
    """Weekly population stability index of the predicted class mix against the first week."""
    rows = distinct_log_rows(log).filter(F.col("label") != SENTINEL_LABEL)
    weekly = rows.select(F.date_trunc("week", "rec_create_date").cast("date").alias("week_start"), "label")
    counts = weekly.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("label") == c).alias(f"_n{c}") for c in range(num_classes)],
    )
    shares = counts.select(
        "week_start",
        "n_rows",
        F.array(*[F.col(f"_n{c}") / F.col("n_rows") + floor for c in range(num_classes)]).alias("a"),
        F.array(*[F.col(f"_n{c}").cast("decimal(19,0)") for c in range(num_classes)]).alias("n"),
    )
    # One row per week: a bounded window to find the baseline week's mix.
    by_week = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_base = shares.withColumns({"b": F.first("a").over(by_week), "m": F.first("n").over(by_week), "m_rows": F.first("n_rows").over(by_week)})
    # Shares of two weeks compare exactly as whole numbers: each count times the other week's total.
    total, base_total = F.col("n_rows").cast("decimal(19,0)"), F.col("m_rows").cast("decimal(19,0)")
    diffs = F.zip_with("n", "m", lambda n, m: F.abs(n * base_total - m * total))
    psi = F.aggregate(
        F.zip_with("a", "b", lambda a, b: (a - b) * F.log(a / b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return with_base.select(
        "week_start",
        "n_rows",
        psi.alias("psi"),
        (F.array_position(diffs, F.array_max(diffs)) - 1).cast("int").alias("top_shift_class"),
    )


def approx_score_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per model version.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges summaries map-side, so a model with most of the rows does not
    pull its scores into one task.
    """
    rows = distinct_log_rows(log).filter(F.col("label") != SENTINEL_LABEL)
    agg = rows.groupBy("rec_create_by").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "rec_create_by",
        "n",
        F.col("_q")[0].cast("float").alias("p50"),
        F.col("_q")[1].cast("float").alias("p90"),
        F.col("_q")[2].cast("float").alias("p99"),
    )


def latest_label_per_claim(labelled: DataFrame) -> DataFrame:
    """Each claim's most recent human label (ties to the lowest example id)."""
    usable = labelled.filter(F.col("claim_id").isNotNull() & F.col("target_class").isNotNull())
    best = F.max(F.struct(F.col("labelled_at"), (-F.col("example_id")).alias("_neg_id"), F.col("target_class")))
    return usable.groupBy("claim_id").agg(best.alias("_b")).select(
        "claim_id", F.col("_b.target_class").alias("target_class")
    )


def production_accuracy_by_month(latest: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly accuracy and macro recall of logged predictions against later labels."""
    pairs = (
        latest.filter(F.col("label") != SENTINEL_LABEL)
        .select("claim_id", "label", F.trunc("rec_create_date", "month").alias("month"))
        .join(labels, "claim_id")
    )
    per_class = pairs.groupBy("month", "target_class").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("label") == F.col("target_class")).alias("_hit"),
    )
    return per_class.groupBy("month").agg(
        F.sum("_n").alias("n"),
        (F.sum("_hit") / F.sum("_n")).alias("accuracy"),
        F.avg(F.col("_hit") / F.col("_n")).alias("macro_recall"),
    )


def hazard_claims_by_dealer(latest: DataFrame, current_claims: DataFrame) -> DataFrame:
    """Dealers ranked by claims whose latest prediction is fire or fuel leak."""
    hazards = latest.filter(F.col("label").isin(FIRE_LABEL, FUEL_LEAK_LABEL)).select("claim_id", "label")
    dealers = current_claims.filter(F.col("dealer_code").isNotNull()).select("claim_id", "dealer_code")
    counts = (
        hazards.join(dealers, "claim_id")
        .groupBy("dealer_code")
        .agg(
            F.count_if(F.col("label") == FIRE_LABEL).alias("n_fire"),
            F.count_if(F.col("label") == FUEL_LEAK_LABEL).alias("n_fuel"),
        )
        .withColumn("n_total", F.col("n_fire") + F.col("n_fuel"))
    )
    ranked = global_rank(counts, [F.col("n_total").desc(), F.col("dealer_code").asc()])
    return ranked.select("dealer_code", "n_fire", "n_fuel", "n_total", F.col("rank").cast("int"))


def hazard_surges_by_model_code(log: DataFrame, weeks: int = 8) -> DataFrame:
    """Product models and hazard classes ranked each week by how far new claims exceed their recent average.

    A claim is new in the week of its first run. The average covers the
    ``weeks`` weeks before; weeks without claims count 0, and the first
    ``weeks`` weeks of the log are left out, since their average is not whole.
    """
    start = log.agg(F.to_date(F.date_trunc("week", F.min("rec_create_date"))).alias("week")).first()["week"]
    first_run = log.groupBy("claim_id").agg(F.min("rec_create_date").alias("first_run"))
    claims = latest_prediction_per_claim(log).where(F.col("label").isin(HAZARD_LABELS)).join(first_run, "claim_id")
    counts = claims.groupBy(
        F.to_date(F.date_trunc("week", "first_run")).alias("week_start"), "model_code", "label"
    ).agg(F.count(F.lit(1)).alias("n_claims"))
    day = F.unix_date("week_start")
    before = Window.partitionBy("model_code", "label").orderBy(day).rangeBetween(-7 * weeks, -1)
    order = [F.col("excess").desc(), F.col("n_claims").desc(), "model_code", "label"]
    return (
        counts.withColumn("baseline", F.coalesce(F.sum("n_claims").over(before), F.lit(0)) / F.lit(float(weeks)))
        .where(F.col("week_start") >= F.date_add(F.lit(start).cast("date"), 7 * weeks))
        .withColumn("excess", F.col("n_claims") - F.col("baseline"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("week_start").orderBy(*order)))
        .select("week_start", "model_code", "label", "n_claims", "baseline", "excess", "rank")
    )
