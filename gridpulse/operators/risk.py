"""Next-hour risk: training tables, logistic models, registry scoring and evaluation.

Models are logistic regressions on six unscaled features.  A model in the
registry is a row (version, feature names, coefficients, intercept), so
scoring is a plain column expression evaluated next to the data: the model row
is joined to the feature rows and its coefficients are zipped with the
feature values, all inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import floor_hour, logistic, risk_band_probability, risk_band_score, time_key
from gridpulse.operators.features import (
    ROLLING6_FEATURES,
    SNAPSHOT_FEATURES,
    rolling_features_6,
    rolling_features_24,
    trailing_snapshot,
)
from gridpulse.operators.joins import bounded_broadcast
from gridpulse.operators.quantiles import exact_percentiles


def training_rows(h: DataFrame, min_row: int = 12) -> DataFrame:
    """Rolling 6-row features with the next row's total as target; complete rows only."""
    feats = rolling_features_6(h)
    kept = feats.where((F.col("row_number") >= min_row) & F.col("next_total_activity").isNotNull())
    complete = kept.dropna(subset=list(ROLLING6_FEATURES))
    return complete.select(
        "grid_id", "timestamp", F.to_date("timestamp").alias("date"), *ROLLING6_FEATURES, "next_total_activity"
    )


def split_rows_v1(h: DataFrame) -> DataFrame:
    """Complete rolling 24-row features with the next row's total as target, split by date.

    The dates are counted over all cell-hours before incomplete rows go: growth
    needs 48 rows, so the first dates may lose all their rows, and counting
    afterwards would push the training days into the test day.
    """
    feats = rolling_features_24(h, with_next=True).withColumn("date", F.to_date("timestamp"))
    complete = chronological_split(feats).dropna(subset=[*SNAPSHOT_FEATURES, "next_total_activity"])
    return complete.select("grid_id", "timestamp", "date", "split", *SNAPSHOT_FEATURES, "next_total_activity")


def chronological_split(rows: DataFrame, train_days: int = 6, test_days: int = 1) -> DataFrame:
    """Adds ``split`` = train for the first ``train_days`` distinct dates, test for the next ones.

    The ranking window runs over distinct dates only.
    """
    dates = rows.select("date").distinct()
    ranked = dates.withColumn("_d", F.dense_rank().over(Window.orderBy("date")))
    labelled = ranked.select(
        "date",
        F.when(F.col("_d") <= train_days, "train").when(F.col("_d") <= train_days + test_days, "test").alias("split"),
    ).where(F.col("split").isNotNull())
    return rows.join(F.broadcast(labelled), "date")


def check_no_overlap(split: DataFrame) -> None:
    """Raise when a date lands in both the train and the test part."""
    both = split.groupBy("date").agg(F.countDistinct("split").alias("_k")).where(F.col("_k") > 1)
    if both.limit(1).count() > 0:
        raise ValueError("train and test dates overlap")


def label_threshold(train: DataFrame, q: float, target: str = "next_total_activity") -> DataFrame:
    """One-row frame: the exact interpolated ``q`` quantile of training targets."""
    return exact_percentiles(train, target, [q]).select(F.col("value").alias("threshold"))


def approx_label_threshold(train: DataFrame, q: float = 0.95, accuracy: int = 10_000,
                           target: str = "next_total_activity") -> DataFrame:
    """Approximate threshold with the resulting class balance, in one row."""
    agg = train.agg(F.percentile_approx(target, q, accuracy).alias("threshold"), F.count(F.lit(1)).alias("train_rows"))
    with_pos = train.crossJoin(F.broadcast(agg)).agg(
        F.first("threshold").alias("threshold"),
        F.first("train_rows").alias("train_rows"),
        F.count_if(F.col(target) > F.col("threshold")).alias("positives"),
    )
    return with_pos.withColumn("base_rate", F.try_divide(F.col("positives"), F.col("train_rows")))


def add_label(rows: DataFrame, threshold: DataFrame, target: str = "next_total_activity") -> DataFrame:
    labelled = rows.crossJoin(F.broadcast(threshold))
    return labelled.withColumn("label", (F.col(target) > F.col("threshold")).cast("double"))


def fit_logistic(train: DataFrame, features, max_iter: int = 1000, tol: float = 1e-10):
    """Fit an unscaled L2 logistic regression; returns a fitted ``PipelineModel``.

    Minimises half the squared weight norm plus the summed log-loss with an
    unpenalised intercept: Spark's objective is the mean log-loss plus
    ``regParam / 2 * |w|^2``, so ``regParam = 1 / n`` gives the same optimum.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec")
    lr = LogisticRegression(
        featuresCol="features_vec",
        labelCol="label",
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return Pipeline(stages=[assembler, lr]).fit(train)


def coefficient_table(spark: SparkSession, model, features) -> DataFrame:
    """One row per term (features in order, then the intercept)."""
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def ranked_coefficients(coefs: DataFrame) -> DataFrame:
    """Feature coefficients ranked by magnitude, with a sign label."""
    feats = coefs.where(F.col("term") != "intercept")
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("term").asc())
    return feats.select(
        "term",
        "coefficient",
        F.when(F.col("coefficient") > 0, "raises risk").when(F.col("coefficient") < 0, "lowers risk").otherwise("neutral").alias("effect"),
        F.row_number().over(w).alias("rank"),
    )


def predict_with(model, rows: DataFrame) -> DataFrame:
    """Model probabilities (class 1) and predictions for labelled rows."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(rows)
    return out.withColumn("probability_high", vector_to_array("probability")[1]).drop("features_vec", "rawPrediction", "probability")


def evaluate_classifier(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion matrix, accuracy, precision, recall (0 on a zero divisor) and base rate."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    counts = pred.agg(
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(y & p).alias("tp"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    return counts.select(
        "tn", "fp", "fn", "tp",
        ratio(tp + tn, total).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        (tp + fn).alias("positives"),
        (tn + fp).alias("negatives"),
        ratio(tp + fn, total).alias("base_rate"),
    )


def usable_models(registry: DataFrame) -> DataFrame:
    """Registry rows that can score: coefficients present, one per feature, and an intercept."""
    return registry.where(
        F.col("coefficients").isNotNull()
        & F.col("intercept").isNotNull()
        & (F.size("coefficients") == F.size("features"))
    )


def model_catalog(registry: DataFrame) -> DataFrame:
    """The models that can serve predictions, with the default flagged."""
    return usable_models(registry).select(
        "model_version",
        "model_type",
        "feature_family",
        F.size("features").cast("int").alias("feature_count"),
        "label_threshold",
        "trained_at",
        (F.col("status") == "active").alias("is_default"),
    )


def require_version(registry: DataFrame, version: str) -> DataFrame:
    """The registry row of ``version`` (exact match); unknown versions raise ``KeyError``."""
    row = usable_models(registry).where(F.col("model_version") == version)
    if row.limit(1).count() == 0:
        raise KeyError(f"model version {version!r} is not in the registry")
    return row


def with_new_model(registry: DataFrame, model: DataFrame) -> DataFrame:
    """The registry with ``model`` (one row) added as its only active version.

    The version that was active becomes retired; nothing else changes.
    """
    version = model.first()["model_version"]
    check_new_version(registry, version)
    retired = F.when(F.col("status") == "active", "retired").otherwise(F.col("status"))
    return registry.withColumn("status", retired).unionByName(
        model.select(*[F.col(f.name).cast(f.dataType) for f in registry.schema.fields])
    )


def check_new_version(registry: DataFrame, version: str) -> None:
    """Raise when the registry already has ``version``, usable or not (exact match)."""
    if registry.where(F.col("model_version") == version).limit(1).count() > 0:
        raise ValueError(f"model version {version!r} is already in the registry")


def model_terms(registry: DataFrame) -> DataFrame:
    """One row per usable version and term: each feature's coefficient, then the intercept."""
    paired = F.arrays_zip(F.col("features").alias("term"), F.col("coefficients").alias("coefficient"))
    last = F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"))
    terms = usable_models(registry).withColumn("_t", F.explode(F.concat(paired, F.array(last))))
    return terms.select(
        "model_version", "_t.term", "_t.coefficient", "feature_family", "label_threshold", "threshold_percentile", "status"
    )


def active_model(registry: DataFrame) -> DataFrame:
    """The single active, usable model (checked: exactly one row)."""
    active = usable_models(registry).where(F.col("status") == "active")
    n = active.limit(2).count()
    if n != 1:
        raise ValueError(f"expected exactly one active model, found {n}")
    return active


def linear_by_name(features_col: Column, coefs_col: Column, intercept: Column, values: dict[str, Column]) -> Column:
    """intercept + sum of coefficient x value, pairing coefficients with feature names."""
    lookup = F.create_map(*[x for name, col in values.items() for x in (F.lit(name), col.cast("double"))])
    pairs = F.arrays_zip(features_col.alias("f"), coefs_col.alias("c"))
    return intercept + F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + p["c"] * F.element_at(lookup, p["f"]))


def score_with_model(rows: DataFrame, model: DataFrame, time: str = "timestamp") -> DataFrame:
    """0-100 next-hour risk and its level for rolling feature rows; ``model`` is one registry row.

    Coefficients are paired with features once, on the model's row, so a
    feature row costs plain sums only.  A model with an unknown feature gives no score.
    """
    pairs = F.arrays_zip(F.col("features").alias("f"), F.col("coefficients").alias("c"))
    known = F.forall(pairs, lambda p: F.coalesce(p["f"].isin(*ROLLING6_FEATURES), F.lit(False)))

    def coefficient(name: str) -> Column:
        return F.aggregate(F.filter(pairs, lambda p: p["f"] == name), F.lit(0.0), lambda total, p: total + p["c"])

    model = model.select(
        "model_version", F.when(known, F.col("intercept")).alias("_b"), *[coefficient(c).alias(f"_b_{c}") for c in ROLLING6_FEATURES]
    )
    joined = rows.crossJoin(F.broadcast(model))
    total = F.lit(0.0)
    for c in ROLLING6_FEATURES:
        total = total + F.col(f"_b_{c}") * F.col(c).cast("double")
    z = F.col("_b") + total
    scored = joined.withColumn("risk_score", F.lit(100.0) * logistic(z))
    return scored.select("grid_id", time, "risk_score", risk_band_score(F.col("risk_score")).alias("risk_level"), "model_version")


def score_risk_batch(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """0-100 next-hour risk of complete rolling feature rows with the active model."""
    complete = rows.dropna(subset=list(ROLLING6_FEATURES))
    scored = score_with_model(complete, active_model(registry), "feature_timestamp")
    return scored.withColumn("feature_timestamp", time_key("feature_timestamp").cast("bigint"))


def model_backtest(h: DataFrame, registry: DataFrame, high: float = 50.0) -> DataFrame:
    """Confusion counts of every servable model with a label threshold over the stored history.

    Both feature families are computed once and joined by cell and hour.  The
    models are a handful of rows, so each cell-hour meets them in place and all
    versions are scored and counted in one pass without a further shuffle of
    the rows.  A model of an unknown family has no features here and no rows.
    """
    hours = rolling_features_6(h).where((F.col("row_number") >= 12) & F.col("next_total_activity").isNotNull())
    six = F.create_map(*[x for c in ROLLING6_FEATURES for x in (F.lit(c), F.col(c).cast("double"))])
    snap = F.create_map(*[x for c in SNAPSHOT_FEATURES for x in (F.lit(c), F.col(c).cast("double"))])
    rolling = hours.select("grid_id", "timestamp", "next_total_activity", six.alias("rolling_6"))
    trailing = trailing_snapshot(h).select("grid_id", "timestamp", snap.alias("snapshot_24"))
    rows = rolling.join(trailing, ["grid_id", "timestamp"])

    models = bounded_broadcast(
        usable_models(registry)
        .where(F.col("label_threshold").isNotNull())
        .select("model_version", "feature_family", "features", "coefficients", "intercept", "label_threshold")
    )
    family = F.when(F.col("feature_family") == "rolling_6", F.col("rolling_6")).when(
        F.col("feature_family") == "snapshot_24", F.col("snapshot_24")
    )
    values = F.transform("features", lambda name: F.try_element_at(family, name))
    terms = F.zip_with("coefficients", values, lambda c, v: c * v)
    # A missing feature makes the whole sum NULL, and with it the score.
    z = F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    predicted, actual = F.lit(100.0) * logistic(z) >= high, F.col("next_total_activity") > F.col("label_threshold")
    scored = rows.crossJoin(models).select("model_version", predicted.alias("p"), actual.alias("y"))
    counted = scored.where(F.col("p").isNotNull()).groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("p") & F.col("y")).alias("true_positives"),
        F.count_if(F.col("p") & ~F.col("y")).alias("false_positives"),
        F.count_if(~F.col("p") & F.col("y")).alias("false_negatives"),
        F.count_if(~F.col("p") & ~F.col("y")).alias("true_negatives"),
    )
    # A model without any complete row still answers, with zeros.
    every = models.select("model_version").join(counted, "model_version", "left").fillna(0)

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    tp, fp, fn, tn = (F.col(f"{kind}_{what}s") for kind, what in (
        ("true", "positive"), ("false", "positive"), ("false", "negative"), ("true", "negative")))
    return every.select(
        "model_version", "rows", "true_positives", "false_positives", "false_negatives", "true_negatives",
        share(tp + tn, F.col("rows")).alias("accuracy"),
        share(tp, tp + fp).alias("precision"),
        share(tp, tp + fn).alias("recall"),
        share(tp + fn, F.col("rows")).alias("base_rate"),
    )


def risk_level_counts(risk: DataFrame) -> DataFrame:
    return risk.groupBy("risk_level").agg(F.count(F.lit(1)).alias("rows"))


def risk_timestamp(col: str = "feature_timestamp") -> Column:
    """The ``yyyyMMddHH`` integer key back to an hour timestamp."""
    return F.to_timestamp_ntz(F.col(col).cast("string"), F.lit("yyyyMMddHH"))


def align_next_hour(risk: DataFrame, rule: DataFrame, high: float = 50.0) -> DataFrame:
    """Each prediction at t with the actual activity and rule flag of the cell at t + 1 hour."""
    pred = risk.select("grid_id", risk_timestamp().alias("timestamp"), "risk_score")
    nxt = rule.select(
        "grid_id",
        (F.col("timestamp") - F.expr("INTERVAL 1 HOUR")).alias("timestamp"),
        F.col("total_activity").alias("next_total_activity"),
        F.col("rule_flag").alias("next_rule_flag"),
    )
    joined = pred.join(nxt, ["grid_id", "timestamp"])
    return joined.select(
        "grid_id", "timestamp", "risk_score", (F.col("risk_score") >= high).alias("predicted_high"),
        "next_total_activity", "next_rule_flag",
    )


def model_vs_rule(aligned: DataFrame) -> DataFrame:
    """AGREE, ML_ONLY and RULE_ONLY counts and percentages."""
    cat = (
        F.when(F.col("predicted_high") == F.col("next_rule_flag"), "AGREE")
        .when(F.col("predicted_high"), "ML_ONLY")
        .otherwise("RULE_ONLY")
    )
    per = aligned.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).alias("rows"))
    # At most three categories, so the total window is tiny.
    return per.select("category", "rows", (100.0 * F.col("rows") / F.sum("rows").over(Window.partitionBy(F.lit(0)))).alias("pct"))


def signal_agreement(aligned: DataFrame, scores: DataFrame) -> DataFrame:
    """Counts of each (model, anomaly, rule) combination with shares and mean scores."""
    s = scores.select(
        "grid_id", F.col("feature_timestamp").alias("timestamp"), "anomaly_flag", "anomaly_score"
    )
    joined = aligned.join(s, ["grid_id", "timestamp"])
    per = joined.groupBy(
        F.col("predicted_high").alias("model"), F.col("anomaly_flag").alias("anomaly"), F.col("next_rule_flag").alias("rule")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.avg("anomaly_score").alias("mean_anomaly_score"),
    )
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return per.select("model", "anomaly", "rule", "rows", share.alias("share"), "mean_risk_score", "mean_anomaly_score")


def risk_attention_report(risk: DataFrame, k: int = 20) -> DataFrame:
    """The highest-risk cell-hours, each with a reason for its level."""
    from gridpulse.operators.ranking import check_k, top_k

    check_k(k)
    reason = (
        F.when(F.col("risk_level") == "HIGH", "Model expects next-hour activity above the high-activity threshold")
        .when(F.col("risk_level") == "MEDIUM", "Model sees a moderate chance of high next-hour activity")
        .otherwise("Model expects ordinary next-hour activity")
    )
    shaped = risk.select("grid_id", "feature_timestamp", "risk_score", "risk_level", "model_version", reason.alias("reason"))
    order = [F.col("risk_score").desc(), F.col("grid_id").asc(), F.col("feature_timestamp").asc()]
    return top_k(shaped, order, k)


# ----------------------------------------------------------------------------- requests

OVERRIDES = SNAPSHOT_FEATURES


def _as_of_features(requests: DataFrame, trailing: DataFrame) -> DataFrame:
    """Snapshot features as of each distinct (cell, hour) asked for: an as-of join.

    Both sides are unioned and each request hour picks up the latest trailing
    snapshot at or before it with ``last(..., ignorenulls)``; requests are
    reduced to distinct (cell, hour) pairs first, so a popular cell adds at
    most one row per distinct hour to its partition.
    """
    asked = requests.where(F.col("_at").isNotNull()).select("grid_id", F.col("_at").alias("timestamp")).distinct()
    feats = F.struct(*[F.col(c) for c in SNAPSHOT_FEATURES])
    side_a = trailing.select("grid_id", "timestamp", F.lit(0).alias("_req"), feats.alias("_f"))
    side_b = asked.select("grid_id", "timestamp", F.lit(1).alias("_req"), F.lit(None).cast(side_a.schema["_f"].dataType).alias("_f"))
    w = (
        Window.partitionBy("grid_id")
        .orderBy("timestamp", "_req")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = side_a.unionByName(side_b).withColumn("_asof", F.last("_f", ignorenulls=True).over(w))
    return carried.where(F.col("_req") == 1).select("grid_id", F.col("timestamp").alias("_at"), F.col("_asof").alias("_fa"))


def predict_risk(
    requests: DataFrame,
    dim: DataFrame,
    registry: DataFrame,
    snapshot: DataFrame,
    trailing: DataFrame,
    latest_scores: DataFrame | None = None,
) -> DataFrame:
    """Answer every risk request, or give the first error that applies.

    ``snapshot`` holds one stored feature row per cell; ``trailing`` holds
    snapshot features as of every cell-hour (for requests with ``as_of``).
    """
    r = requests.withColumn("_at", floor_hour("as_of"))
    invalid = (
        F.coalesce(F.col("avg_activity") < 0, F.lit(False))
        | F.coalesce(F.col("peak_ratio") < 0, F.lit(False))
        | F.coalesce(F.col("variability") < 0, F.lit(False))
        | F.coalesce((F.col("active_hours") < 0) | (F.col("active_hours") > 24), F.lit(False))
        | F.coalesce((F.col("internet_share") < 0) | (F.col("internet_share") > 1), F.lit(False))
    )
    r = r.withColumn("_invalid", invalid)
    known = dim.select("grid_id", F.lit(True).alias("_known")).distinct()
    r = r.join(known, "grid_id", "left")
    models = usable_models(registry)
    active = models.where(F.col("status") == "active").select(F.col("model_version").alias("_default")).limit(1)
    r = r.join(F.broadcast(active), F.lit(True), "left").withColumn(
        "_version", F.coalesce(F.col("model_version"), F.col("_default"))
    )
    chosen = bounded_broadcast(
        models.select(
            F.col("model_version").alias("_version"),
            F.col("features").alias("_feats"),
            F.col("coefficients").alias("_coefs"),
            F.col("intercept").alias("_b"),
        )
    )
    r = r.join(chosen, "_version", "left")
    stored = snapshot.select("grid_id", F.struct(*[F.col(c) for c in SNAPSHOT_FEATURES]).alias("_fs"))
    r = r.join(stored, "grid_id", "left")
    r = r.join(_as_of_features(r, trailing), ["grid_id", "_at"], "left")
    resolved = F.when(F.col("_at").isNotNull(), F.col("_fa")).otherwise(F.col("_fs"))
    values = [F.coalesce(F.col(c).cast("double"), resolved[c].cast("double")) for c in SNAPSHOT_FEATURES]
    r = r.withColumn("_vals", F.array(*values))
    missing = F.exists("_vals", lambda v: v.isNull())
    error = (
        F.when(F.col("_invalid"), "INVALID_REQUEST")
        .when(F.col("_known").isNull(), "UNKNOWN_GRID")
        .when(F.col("_coefs").isNull(), "UNKNOWN_MODEL")
        .when(missing, "NO_FEATURES")
    )
    r = r.withColumn("error", error)
    terms = F.zip_with("_coefs", "_vals", lambda c, v: c * v)
    z = F.col("_b") + F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
    prob = F.when(F.col("error").isNull(), logistic(z))
    r = r.withColumn("risk_score", prob)
    if latest_scores is not None:
        ls = latest_scores.select("grid_id", F.col("direction").alias("_dir"))
        r = r.join(ls, "grid_id", "left")
    else:
        r = r.withColumn("_dir", F.lit(None).cast("string"))
    top_i = F.array_position(
        F.transform("_coefs", lambda c: F.abs(c)), F.array_max(F.transform("_coefs", lambda c: F.abs(c)))
    )
    top_feature = F.get(F.col("_feats"), (top_i - 1).cast("int"))
    note = F.when(F.col("error").isNotNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(
            "; ",
            F.concat(F.lit("largest weight: "), top_feature),
            F.when(F.col("_dir").isNotNull(), F.concat(F.lit("latest anomaly: "), F.col("_dir"))).otherwise(
                F.lit("no anomaly score on record")
            ),
        )
    )
    return r.select(
        "request_id",
        "grid_id",
        F.when(F.col("error").isNull(), F.col("_version")).alias("model_version"),
        "risk_score",
        F.when(F.col("error").isNull(), risk_band_probability(F.col("risk_score"))).alias("risk_level"),
        "error",
        note.alias("note"),
    )
