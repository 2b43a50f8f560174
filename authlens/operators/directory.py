"""Applying the account change feed to the directory snapshot.

Changes apply in (changed_at, change_id) order.  ``upsert`` sets each
non-null attribute it carries (adding the account if unknown); ``delete``
removes the account, and a later upsert brings it back as a new,
unlisted account.  Operation names are read trimmed and case-insensitively;
others are skipped.

Rather than replaying changes one by one per account (which would put
all of a busy account's changes in one task), the final state is derived
with order-insensitive aggregates: the last delete per account, then the
latest non-null department and enabled flag among the upserts after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.operators.ordered import BLOCK, in_blocks, with_latest
from authlens.schema import DIRECTORY_SCHEMA
from authlens.session import materialize

DIRECTORY_COLUMNS = [f.name for f in DIRECTORY_SCHEMA.fields]


def apply_changes(directory: DataFrame, changes: DataFrame) -> DataFrame:
    """The directory after all changes, one row per present account."""
    order = F.struct("changed_at", "change_id")
    ch = changes.withColumn("_op", F.lower(F.trim(F.col("op")))).withColumn("_order", order)
    ch = ch.where(F.col("_op").isin("upsert", "delete"))
    last_delete = ch.where(F.col("_op") == "delete").groupBy("account").agg(
        F.max("_order").alias("_last_delete")
    )
    upserts = ch.where(F.col("_op") == "upsert").join(last_delete, "account", "left")
    upserts = upserts.where(F.col("_last_delete").isNull() | (F.col("_order") > F.col("_last_delete")))
    latest = upserts.groupBy("account").agg(
        F.count(F.lit(1)).alias("_upserts"),
        F.max(F.when(F.col("department").isNotNull(), F.struct("_order", "department"))).alias("_dep"),
        F.max(F.when(F.col("enabled").isNotNull(), F.struct("_order", "enabled"))).alias("_ena"),
    )
    base = directory.select(*DIRECTORY_COLUMNS).withColumn("_listed", F.lit(True))
    state = base.join(last_delete, "account", "full").join(latest, "account", "full")
    deleted = F.col("_last_delete").isNotNull()
    has_upserts = F.coalesce(F.col("_upserts"), F.lit(0)) > 0
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    present = F.when(deleted, has_upserts).otherwise(listed | has_upserts)
    keeps_base = listed & ~deleted
    return state.where(present).select(
        "account",
        F.when(keeps_base, F.col("kind")).alias("kind"),
        F.coalesce(F.col("_dep.department"), F.when(keeps_base, F.col("department"))).alias("department"),
        F.coalesce(F.col("_ena.enabled"), F.when(keeps_base, F.col("enabled"))).alias("enabled"),
        F.when(keeps_base, F.col("tags")).alias("tags"),
        F.when(keeps_base, F.col("created_at")).alias("created_at"),
    )


def account_states(directory: DataFrame, changes: DataFrame) -> DataFrame:
    """What is known of each account after the snapshot and after every change to it.

    Columns ``account, changed_at, change_id, present, department, enabled``;
    the snapshot has a null ``changed_at``.  An attribute holds the latest value
    that an upsert set since the account was last deleted.  The rows stay in
    blocks of :mod:`authlens.operators.ordered`.
    """
    order = ["changed_at", "change_id"]
    listed = directory.select(
        "account", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
        F.lit(True).alias("present"), "department", "enabled",
    )
    op = F.lower(F.trim("op"))
    told = changes.where(op.isin("upsert", "delete")).select(
        "account", "changed_at", F.col("change_id").cast("long").alias("change_id"), (op == "upsert").alias("present"), "department", "enabled"
    )
    rows = in_blocks(listed.unionByName(told), "account", ["changed_at"])
    for name in ("department", "enabled"):
        # A deletion hides all earlier values; an upsert without a value leaves them.
        told = F.when(~F.col("present"), F.struct(F.lit(None).cast(rows.schema[name].dataType).alias("v")))
        told = told.otherwise(F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("v"))))
        rows = with_latest(rows, "account", order, told, f"_{name}")
    return rows.select("account", *order, "present", *(F.col(f"_{n}.v").alias(n) for n in ("department", "enabled")), BLOCK)


def account_history(directory: DataFrame, changes: DataFrame) -> DataFrame:
    """``account, department, enabled, valid_from, valid_to``: each longest period in one state.

    ``valid_from`` is null for a state that the snapshot had, ``valid_to`` for
    one that still holds.  Of changes at one moment only their joint outcome
    counts, and periods without the account have no row.
    """
    states = account_states(directory, changes)
    last = Window.partitionBy("account", BLOCK, "changed_at").orderBy(F.desc("change_id"))
    states = states.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n", "change_id")
    states = materialize(states, "account_states")
    state = F.struct("present", "department", "enabled")
    before = with_latest(states, "account", ["changed_at"], state, "_before", own=False)
    turns = before.where(~state.eqNullSafe(F.col("_before"))).drop("_before")
    turns = materialize(turns, "account_turns")
    ended = with_latest(turns, "account", ["changed_at"], F.col("changed_at"), "valid_to", own=False, ahead=True)
    return ended.where("present").select("account", "department", "enabled", F.col("changed_at").alias("valid_from"), "valid_to")
