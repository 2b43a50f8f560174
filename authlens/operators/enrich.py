"""Events joined with the asset inventory, the account directory and analyst marks.

The event side is always aggregated down to its join key before the
join, so the join moves one row per key instead of one per event, and a
hot account or host cannot skew it.  The inventory, directory and mark
tables grow with the domain, so no side is broadcast by hand; adaptive execution broadcasts a
side at run time only when its measured size is under the session's
broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.lines import integer_time
from authlens.operators.directory import account_states
from authlens.operators.feed import seconds_since_zero
from authlens.operators.ordered import in_blocks, with_latest
from authlens.operators.windows import with_tick
from authlens.session import materialize



def host_mentions(events: DataFrame) -> DataFrame:
    """Events per host named on either side (an event naming it twice counts once)."""
    hosts = events.select(F.explode(F.array_distinct(F.array("src_host", "dst_host"))).alias("host"))
    return hosts.groupBy("host").agg(F.count(F.lit(1)).alias("events"))


def orphan_hosts(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Hosts seen in the log that the inventory does not list (exact text)."""
    listed = inventory.select("host")
    return host_mentions(events).join(listed, "host", "left_anti")


def access_counts_by_site(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Events and distinct accounts by the site and role of their source host."""
    pre = events.groupBy("src_host", "src_user").agg(F.count(F.lit(1)).alias("_n"))
    inv = inventory.select(F.col("host").alias("_host"), "site", "role")
    joined = pre.join(inv, pre["src_host"] == inv["_host"], "left")
    matched = inv["_host"].isNotNull()
    return joined.groupBy(
        F.when(matched, F.col("site")).alias("site"),
        F.when(matched, F.col("role")).alias("role"),
        matched.alias("matched"),
    ).agg(F.sum("_n").cast("long").alias("events"), F.countDistinct("src_user").alias("accounts"))


def disabled_account_activity(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Successful logons by accounts the directory marks disabled."""
    logons = events.where((F.col("orientation") == "LogOn") & (F.col("status") == "Success"))
    ticked = logons.withColumn("_t", integer_time("time"))
    per = ticked.groupBy(F.col("src_user").alias("account")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("_t").alias("first_time"),
        F.max("_t").alias("last_time"),
        F.countDistinct("dst_host").alias("dst_hosts"),
    )
    disabled = directory.where(F.col("enabled") == F.lit(False)).select("account")
    return per.join(disabled, "account", "left_semi")


def activity_by_department(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Events and active accounts per directory department and account kind."""
    per = events.groupBy(F.col("src_user").alias("_acct")).agg(F.count(F.lit(1)).alias("_n"))
    d = directory.select(F.col("account").alias("_dir"), "department", "kind")
    joined = per.join(d, per["_acct"] == d["_dir"], "left")
    listed = d["_dir"].isNotNull()
    return joined.groupBy(
        F.when(listed, F.col("department")).alias("department"),
        F.when(listed, F.col("kind")).alias("kind"),
        listed.alias("listed"),
    ).agg(F.sum("_n").cast("long").alias("events"), F.count(F.lit(1)).alias("accounts"))


MARK_KEY = ("time", "src_user", "src_host", "dst_host")


def marked_activity_summary(events: DataFrame, marks: DataFrame) -> DataFrame:
    """Per tactic: marks, marks matching an event, events matching a mark, distinct accounts."""
    ev = (
        with_tick(events)
        .groupBy(F.col("_t").alias("time"), "src_user", "src_host", "dst_host")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    keys = list(MARK_KEY)
    per_mark = marks.join(ev, keys, "left")
    mark_stats = per_mark.groupBy("tactic").agg(
        F.count(F.lit(1)).alias("marks"),
        F.count("_n").alias("matched_marks"),
        F.countDistinct("src_user").alias("accounts"),
    )
    event_stats = (
        marks.select("tactic", *keys)
        .distinct()
        .join(ev, keys)
        .groupBy("tactic")
        .agg(F.sum("_n").alias("matched_events"))
    )
    return mark_stats.join(event_stats, "tactic", "left").select(
        "tactic",
        "marks",
        "matched_marks",
        F.coalesce(F.col("matched_events"), F.lit(0)).cast("long").alias("matched_events"),
        "accounts",
    )


def enriched_events(events: DataFrame, inventory: DataFrame, directory: DataFrame, changes: DataFrame) -> DataFrame:
    """Every event with the site and role of both hosts and its account's state at that moment.

    Adds ``src_site, src_role, dst_site, dst_role, department, enabled``, null
    where nothing matches.  Events and directory states are put in one order by
    account and time, and each event takes the latest state before it; this
    order is cut into blocks of like size, so a hot account covers many tasks.
    """
    fields = events.columns
    first = F.lit(-(1 << 63))
    states = account_states(directory, changes)
    # A change counts from the first whole second that is not before it.
    since = F.ceil(seconds_since_zero("changed_at"))
    points = states.select(
        F.col("account").alias("src_user"), F.coalesce(since.cast("long"), first).alias("_t"), "changed_at", "change_id",
        F.struct("present", "department", "enabled").alias("_state"),
    )
    rows = events.withColumn("_t", integer_time("time")).unionByName(points, allowMissingColumns=True)
    # At one tick, changes come before the events that they hold for.
    rows = rows.withColumn("_event", F.col("_state").isNull())
    rows = in_blocks(rows, "src_user", ["_t", "_event"])
    placed = with_latest(rows, "src_user", ["_t", "_event", "changed_at", "change_id"], F.col("_state"), "_now").where("_event")
    known = F.col("_now.present") & F.col("_t").isNotNull()
    out = placed.select(*fields, *(F.when(known, F.col(f"_now.{n}")).alias(n) for n in ("department", "enabled")))
    for side in ("src", "dst"):
        host = inventory.select(F.col("host").alias(f"{side}_host"), F.col("site").alias(f"{side}_site"), F.col("role").alias(f"{side}_role"))
        out = out.join(host, f"{side}_host", "left")
    return out.select(*fields, "src_site", "src_role", "dst_site", "dst_role", "department", "enabled")


def department_peer_access(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Per account and destination host: events, and how many colleagues of its department use that host.

    ``peers`` are other accounts of the department with an event to the host,
    ``peer_share`` their share of all other active ones (null if there are none).
    Accounts are counted per department and host, never paired with each other.
    """
    used = events.groupBy(F.col("src_user").alias("account"), "dst_host").agg(F.count(F.lit(1)).alias("events"))
    member = directory.where(F.col("department").isNotNull()).select("account", "department")
    # Written, so that the joins below can split the rows of a department or host that many accounts share.
    used = materialize(used.join(member, "account"), "department_access")
    users = materialize(used.groupBy("department", "dst_host").agg(F.count(F.lit(1)).alias("_users")), "department_hosts")
    active = materialize(used.groupBy("department").agg(F.countDistinct("account").alias("_active")), "departments")
    peers = F.col("_users") - 1
    return (
        used.join(users, ["department", "dst_host"])
        .join(active, "department")
        .select("account", "dst_host", "department", "events", peers.alias("peers"), F.try_divide(peers, F.col("_active") - 1).alias("peer_share"))
    )
