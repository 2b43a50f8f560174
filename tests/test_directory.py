"""Directory merge against a literal, change-by-change replay."""

import os

import pandas as pd
import pytest

from authlens.plans import feed
from tests.conftest import sf_dir


def replay(directory: pd.DataFrame, changes: pd.DataFrame) -> dict:
    state = {}
    for r in directory.itertuples(index=False):
        state[r.account] = {
            "kind": r.kind, "department": r.department, "enabled": r.enabled,
            "tags": None if r.tags is None else list(r.tags), "created_at": r.created_at,
        }
    ordered = changes.sort_values(["changed_at", "change_id"], kind="stable")
    for c in ordered.itertuples(index=False):
        op = c.op.strip().lower()
        if op == "delete":
            state.pop(c.account, None)
        elif op == "upsert":
            row = state.setdefault(
                c.account, {"kind": None, "department": None, "enabled": None, "tags": None, "created_at": None}
            )
            if c.department is not None and not pd.isna(c.department):
                row["department"] = c.department
            if c.enabled is not None and not pd.isna(c.enabled):
                row["enabled"] = bool(c.enabled)
    return state


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return list(v)
    if hasattr(v, "tolist") and not isinstance(v, pd.Timestamp):
        return list(v.tolist())
    if pd.isna(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_equals_replay(spark, sf, tmp_out):
    d = sf_dir(sf)
    directory = pd.read_parquet(os.path.join(d, "account_directory.parquet"))
    changes = pd.read_parquet(os.path.join(d, "account_changes.parquet"))
    directory = directory.astype(object).where(directory.notna(), None)
    changes = changes.astype(object).where(changes.notna(), None)
    want = replay(directory, changes)
    got_df = feed.account_directory_merge(spark, d, out=os.path.join(tmp_out, "dir")).toPandas()
    got = {
        r["account"]: {k: _norm(r[k]) for k in ("kind", "department", "enabled", "tags", "created_at")}
        for _, r in got_df.iterrows()
    }
    assert got.keys() == want.keys()
    for acct, row in want.items():
        exp = {k: _norm(v) for k, v in row.items()}
        assert got[acct] == exp, acct
