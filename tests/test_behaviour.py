"""Behavioural analytics against brute-force versions and held-out accuracy."""

import collections

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from authlens.operators import models, movement
from authlens.plans import behaviour
from authlens.plans.core import events_of
from tests.conftest import sf_dir


def _events(spark, hops):
    """Successful remote logons; accounts and hosts are made up for the test."""
    rows = [("U1", a, b, str(t), "LogOn", "Success") for a, b, t in hops]
    return spark.createDataFrame(rows, "src_user string, src_host string, dst_host string, time string, orientation string, status string")


def test_long_chain_and_fan_out_stay_whole(spark):
    line = [(f"H{i}", f"H{i + 1}", 100 * i) for i in range(12)]
    got = movement.movement_chains(_events(spark, line)).toPandas().sort_values("step")
    assert got["step"].tolist() == list(range(12)) and set(got["start_host"]) == {"H0"}
    tree = [("A", "B", 10), ("B", "C", 20), ("B", "D", 30), ("D", "E", 40), ("X", "Y", 10), ("E", "F", 9000)]
    got = movement.movement_chains(_events(spark, tree)).toPandas()
    assert {(r.src_host, r.dst_host): r.step for r in got.itertuples()} == {("A", "B"): 0, ("B", "C"): 1, ("B", "D"): 1, ("D", "E"): 2}


def test_previous_hops_match_brute_force(spark):
    hops = movement.logon_hops(events_of(spark, sf_dir("sf0.01")))
    got = {tuple(r.hop): r.before and tuple(r.before) for r in movement.previous_hops(hops, 3600).collect()}
    arrivals = collections.defaultdict(list)
    for account, src, dst, t in got:
        arrivals[account, dst].append((t, src))
    for (account, src, dst, t), before in got.items():
        near = [x for x in arrivals[account, src] if t - 3600 <= x[0] < t]
        assert before == ((account, max(near)[1], src, max(near)[0]) if near else None)


def test_classifier_held_out_auc(spark):
    df = behaviour.compromise_event_classifier(spark, sf_dir("sf0.1"))
    test = df.where(F.col("split") == "test").withColumn("label", F.col("label").cast("double"))
    assert test.where(F.col("label") == 1).count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)
    assert auc > 0.8


def test_anomalies_match_brute_force(spark):
    ev = events_of(spark, sf_dir("sf0.01"))
    got = models.behaviour_anomalies(ev, baseline_ticks=7 * 86400, width=86400).toPandas()
    e = ev.toPandas()
    e = e[e.time.str.fullmatch(r"-?[0-9]+")].copy()
    e["t"] = e.time.astype("int64")
    e["hour"] = (e.t % 86400) // 3600
    base = e[e.t < 7 * 86400]
    later = e[e.t >= 7 * 86400].copy()
    later["window_start"] = later.t // 86400 * 86400
    seen = {c: set(zip(base.src_user, base[c])) for c in ("dst_host", "auth_type", "hour")}
    for c, flag in (("dst_host", "nh"), ("auth_type", "na"), ("hour", "nr")):
        later[flag] = [int((u, v) not in seen[c]) for u, v in zip(later.src_user, later[c])]
    exp = later.groupby(["src_user", "window_start"]).agg(
        events=("t", "size"), new_hosts=("nh", "sum"), new_auth_types=("na", "sum"), new_hours=("nr", "sum")
    ).reset_index()
    m = got.merge(exp, left_on=["account", "window_start"], right_on=["src_user", "window_start"], suffixes=("", "_x"))
    assert len(m) == len(got) == len(exp)
    for c in ("events", "new_hosts", "new_auth_types", "new_hours"):
        assert (m[c] == m[f"{c}_x"]).all()


def test_roles_are_nearest_centres(spark):
    profiles = models.account_profiles(events_of(spark, sf_dir("sf0.01")))
    model, assigned = models.role_clusters(profiles, k=5)
    centres = np.array(model.stages[-1].clusterCenters())
    rows = assigned.select("role", "features").toPandas()
    feats = np.stack(rows["features"].map(lambda v: v.toArray()))
    nearest = np.argmin(((feats[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    assert (nearest == rows["role"].to_numpy()).all()
    assert len(rows) == profiles.count()
    assert isinstance(pd.Series(rows["role"]).nunique(), int)
