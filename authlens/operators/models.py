"""Learned views of authentication behaviour: a compromise classifier,
per-account anomaly scores and behavioural role clusters.

Features are built with joins and partial aggregations (account and
host statistics are aggregated first and joined back by key), and the
models are Spark ML estimators, so training and scoring run as
distributed jobs over all events.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.lines import integer_time
from authlens.functions.windows import check_width, tumbling_start
from authlens.operators.sketches import approx_distinct
from authlens.session import materialize

DAY = 86_400
HOUR = 3_600
# Values that get a feature of their own; any other counts as none of them.
CATEGORIES = {
    "auth_type": ("Kerberos", "Negotiate", "NTLM", "MICROSOFT_AUTHENTICATION_PACKAGE_V1_0"),
    "logon_type": (
        "Network", "Service", "Batch", "Interactive", "RemoteInteractive", "Unlock", "NetworkCleartext",
        "CachedInteractive", "NewCredentials",
    ),
    "orientation": ("LogOn", "LogOff", "TGS", "TGT", "AuthMap", "ScreenLock", "ScreenUnlock"),
    "status": ("Success", "Fail"),
}
FIT_ROWS = 40_000
NUMERIC = (
    "machine_account",
    "self_logon",
    "user_mismatch",
    "hour",
    "no_time",
    "log_account_events",
    "log_pair_events",
    "log_host_accounts",
)


def event_features(events: DataFrame) -> DataFrame:
    """Every event with its tick ``t`` (null when not an integer) and numeric context features.

    The statistics are written before they are joined back, so both sides of
    each join have a shuffle of their own and a hot account or host can be split.
    """
    ev = events.withColumn("t", integer_time("time"))
    acct = materialize(ev.groupBy("src_user").agg(F.count(F.lit(1)).alias("_acct_n")), "account_events")
    pair = materialize(ev.groupBy("src_user", "dst_host").agg(F.count(F.lit(1)).alias("_pair_n")), "pair_events")
    host = materialize(pair.groupBy("dst_host").agg(F.count(F.lit(1)).alias("_host_accts")), "host_accounts")
    f = ev.join(acct, "src_user").join(pair, ["src_user", "dst_host"]).join(host, "dst_host")
    return f.select(
        *events.columns,
        "t",
        F.col("src_user").contains("$").cast("double").alias("machine_account"),
        (F.col("src_host") == F.col("dst_host")).cast("double").alias("self_logon"),
        (F.col("src_user") != F.col("dst_user")).cast("double").alias("user_mismatch"),
        F.coalesce(F.pmod("t", F.lit(DAY)) / HOUR, F.lit(0.0)).cast("double").alias("hour"),
        F.col("t").isNull().cast("double").alias("no_time"),
        F.log1p("_acct_n").alias("log_account_events"),
        F.log1p("_pair_n").alias("log_pair_events"),
        F.log1p("_host_accts").alias("log_host_accounts"),
    )


def label_marked(features: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``label`` = 1.0 for events matching an analyst mark (time, account, hosts)."""
    keys = marks.select(
        F.col("time").alias("t"), "src_user", "src_host", "dst_host", F.lit(1.0).alias("label")
    ).distinct()
    return features.join(keys, ["t", "src_user", "src_host", "dst_host"], "left").fillna(0.0, ["label"])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge logistic regression, the last one for the constant, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * beta
        beta += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(beta)), slope)
    return beta


def train_compromise_classifier(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Every event with ``split`` ('train' or 'test'), ``label`` and ``score``, its chance of being malicious.

    A fifth of the events, chosen by a hash of their content, is held out.  Of
    the others about ``fit_rows`` marked and as many unmarked ones are fitted,
    with both classes weighted alike.  The score is plain column arithmetic.
    """
    columns = [F.col(n) for n in NUMERIC] + [(F.col(c) == v).cast("double") for c, vs in CATEGORIES.items() for v in vs]
    chance = F.pmod(F.xxhash64("time", "src_user", "dst_user", "src_host", "dst_host", *CATEGORIES), F.lit(1_000_000))
    split = F.when(chance < 200_000, F.lit("test")).otherwise(F.lit("train"))
    data = materialize(labelled.withColumn("split", split), "classifier_rows")
    train = data.where("split = 'train'")
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return data.withColumn("score", F.lit(float(max(sizes, default=0.0))))
    share = {k: min(1.0, fit_rows / n) for k, n in sizes.items()}
    bound = F.when(F.col("label") > 0, F.lit(share[1.0])).otherwise(F.lit(share[0.0]))
    chosen = train.where((chance - 200_000) / 800_000 < bound).select("label", *(c.alias(f"f{i}") for i, c in enumerate(columns)))
    rows = np.array(chosen.collect(), dtype=float)
    y, x = rows[:, 0], rows[:, 1:]
    weight = np.where(y > 0, 0.5 * len(y) / max(y.sum(), 1), 0.5 * len(y) / max((1 - y).sum(), 1))
    *beta, constant = fit_logistic(x, y, weight).tolist()
    score = F.lit(constant)
    for c, b in zip(columns, beta):
        score = score + c * b
    return data.withColumn("score", 1 / (1 + F.exp(-score)))


def behaviour_anomalies(
    events: DataFrame, baseline_ticks: int = 7 * DAY, width: int = DAY
) -> DataFrame:
    """Per account and window after the baseline period: departures from the account's baseline.

    The baseline is what the account did before ``baseline_ticks``: its
    destination hosts, auth types and hours of day.  Each later event is
    checked against it with key joins (no per-account collection), and
    the window score is the share of novel aspects over all events.
    """
    w = check_width(width)
    ev = events.withColumn("t", integer_time("time")).where(F.col("t").isNotNull())
    # Reduce the events once to (account, window, baseline?, host, auth type,
    # hour) counts; the baseline sets and the scored rows all come from it.
    keyed = ev.select(
        F.col("src_user").alias("account"),
        tumbling_start("t", w).alias("window_start"),
        (F.col("t") < baseline_ticks).alias("_base"),
        "dst_host",
        "auth_type",
        F.floor(F.pmod("t", F.lit(DAY)) / HOUR).alias("hour"),
    )
    reduced = materialize(
        keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n")), "behaviour_counts"
    )
    base = reduced.where(F.col("_base"))
    flagged = reduced.where(~F.col("_base"))
    for col, flag in (("dst_host", "_new_host"), ("auth_type", "_new_auth"), ("hour", "_new_hour")):
        seen = base.select("account", col).distinct().withColumn(flag, F.lit(0))
        flagged = flagged.join(seen, ["account", col], "left").fillna(1, [flag])
    known = base.select("account").distinct().withColumn("_known", F.lit(True))
    flagged = flagged.join(known, "account", "left")
    agg = flagged.groupBy("account", "window_start").agg(
        F.sum("_n").alias("events"),
        F.sum(F.col("_new_host") * F.col("_n")).alias("new_hosts"),
        F.sum(F.col("_new_auth") * F.col("_n")).alias("new_auth_types"),
        F.sum(F.col("_new_hour") * F.col("_n")).alias("new_hours"),
        F.max(F.coalesce("_known", F.lit(False))).alias("has_baseline"),
    )
    return agg.select(
        "account",
        "window_start",
        (F.col("window_start") + w).alias("window_end"),
        F.col("events").cast("long"),
        F.col("new_hosts").cast("long"),
        F.col("new_auth_types").cast("long"),
        F.col("new_hours").cast("long"),
        "has_baseline",
        ((F.col("new_hosts") + F.col("new_auth_types") + F.col("new_hours")) / (3.0 * F.col("events"))).alias("score"),
    )


PROFILE = (
    "log_events",
    "log_dst_hosts",
    "log_src_hosts",
    "fail_share",
    "network_share",
    "interactive_share",
    "kerberos_share",
    "ntlm_share",
    "logon_share",
    "ticket_share",
    "self_share",
    "night_share",
    "machine_account",
)


def account_profiles(events: DataFrame) -> DataFrame:
    """One numeric behaviour profile per source account (shares and log-scaled counts)."""
    ev = events.withColumn("t", integer_time("time"))
    hour = F.floor(F.pmod("t", F.lit(DAY)) / HOUR)

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    return ev.groupBy(F.col("src_user").alias("account")).agg(
        F.log1p(F.count(F.lit(1))).alias("log_events"),
        F.log1p(approx_distinct("dst_host", 12)).alias("log_dst_hosts"),
        F.log1p(approx_distinct("src_host", 12)).alias("log_src_hosts"),
        share(F.lower("status") == "fail").alias("fail_share"),
        share(F.col("logon_type") == "Network").alias("network_share"),
        share(F.col("logon_type").isin("Interactive", "RemoteInteractive", "CachedInteractive")).alias(
            "interactive_share"
        ),
        share(F.col("auth_type") == "Kerberos").alias("kerberos_share"),
        share(F.col("auth_type") == "NTLM").alias("ntlm_share"),
        share(F.col("orientation") == "LogOn").alias("logon_share"),
        share(F.col("orientation").isin("TGS", "TGT")).alias("ticket_share"),
        share(F.col("src_host") == F.col("dst_host")).alias("self_share"),
        share(hour.isNotNull() & ((hour < 6) | (hour >= 22))).alias("night_share"),
        F.max(F.col("src_user").contains("$").cast("double")).alias("machine_account"),
    )


def role_clusters(profiles: DataFrame, k: int = 6, seed: int = 11):
    """K-means roles on standardised profiles.  Returns ``(model, assigned)`` with column ``role``."""
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROFILE), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="role", k=k, seed=seed, maxIter=50),
        ]
    )
    profiles = materialize(profiles, "account_profiles")
    model = pipe.fit(profiles)
    return model, model.transform(profiles)
