"""Part 2: per-account connection and authentication-outcome graphs.

Each report is a ``pair_counts`` edge list under report column names,
plus its node list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from authlens.operators.relations import node_list, pair_counts


def project_rename(events: DataFrame) -> DataFrame:
    """Narrow events to ``account, src_host, dst_host``."""
    return events.select(events["src_user"].alias("account"), "src_host", "dst_host")


def user_connection_counts(events: DataFrame) -> DataFrame:
    """Events per account and ``src_host-dst_host`` connection."""
    return pair_counts(events, "src_user", "src_host", "dst_host", names=("account", "connection"))


def user_connection_nodes(events: DataFrame) -> DataFrame:
    """Accounts and connections of the account-connection graph."""
    return node_list(user_connection_counts(events), "account", "connection")


def user_auth_counts(events: DataFrame) -> DataFrame:
    """Events per account and ``orientation-status`` outcome."""
    return pair_counts(events, "src_user", "orientation", "status", names=("account", "outcome"))


def user_auth_nodes(events: DataFrame) -> DataFrame:
    """Accounts and outcomes of the account-outcome graph."""
    return node_list(user_auth_counts(events), "account", "outcome")
