"""Behavioural analytics: lateral movement chains, compromise scoring, anomalies, roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators import models, movement
from authlens.plans.core import events_of
from authlens.sources.tables import read_table
from authlens.schema import EVENT_FIELDS


def lateral_movement_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hop of chains of successful logons that move on from host to host within an hour."""
    marks = read_table(spark, data_dir, "compromise_marks")
    return movement.movement_chains(events_of(spark, data_dir), marks, max_gap=3600)


def compromise_event_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event scored by a classifier trained on marked versus unmarked events."""
    feats = models.event_features(events_of(spark, data_dir))
    labelled = models.label_marked(feats, read_table(spark, data_dir, "compromise_marks"))
    scored = models.train_compromise_classifier(labelled)
    return scored.select(*EVENT_FIELDS, "split", F.col("label").cast("int").alias("label"), "score")


def user_behavior_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures of each account from its first-week baseline, with directory context."""
    scores = models.behaviour_anomalies(events_of(spark, data_dir))
    d = read_table(spark, data_dir, "account_directory").select("account", "kind", "department")
    return scores.join(d, "account", "left")


def account_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts clustered into behavioural roles, with their directory kind and department."""
    _, assigned = models.role_clusters(models.account_profiles(events_of(spark, data_dir)))
    d = read_table(spark, data_dir, "account_directory").select("account", "kind", "department")
    return assigned.select("account", "role", *models.PROFILE).join(d, "account", "left")
