"""Sessions split by idle gaps, checked against a brute-force version, blocks much smaller than sessions."""

import random

import pandas as pd
import pytest

from authlens.operators import activity
from authlens.operators.ingest import parse_events


def brute_sessions(rows, gap):
    df = pd.DataFrame(rows, columns=["src_user", "t", "dst_host"])
    out = []
    for acct, g in df.sort_values("t", kind="stable").groupby("src_user"):
        start = prev = None
        hosts, n = set(), 0
        for t, h in zip(g.t, g.dst_host):
            if prev is not None and t - prev > gap:
                out.append((acct, start, prev, n, len(hosts)))
                start, hosts, n = None, set(), 0
            if start is None:
                start = t
            hosts.add(h)
            n += 1
            prev = t
        out.append((acct, start, prev, n, len(hosts)))
    return sorted(out)


@pytest.mark.parametrize("chunk", [7, 25, 1000])
def test_sessions_match_brute_force(spark, chunk):
    rnd = random.Random(5)
    rows = []
    t = 0
    for _ in range(600):  # one made-up account holds most of the rows
        t += rnd.choice([0, 1, 3, 10, 10, 11, 40])
        rows.append(("hot", t, f"H{rnd.randint(1, 4)}"))
    for a in range(5):
        t = rnd.randint(-50, 50)
        for _ in range(40):
            t += rnd.choice([0, 2, 9, 10, 11, 30])
            rows.append((f"acct{a}", t, f"H{rnd.randint(1, 6)}"))
    gap = 10
    lines = [(f"{t},{u},{u},src,{h},Kerberos,Network,LogOn,Success",) for u, t, h in rows]
    lines += [("x,hot,hot,src,H1,Kerberos,Network,LogOn,Success",)]  # non-integer time: ignored
    events = spark.createDataFrame(lines, "line string")
    got = activity.account_sessions(parse_events(events), gap=gap, chunk=chunk)
    got = sorted(tuple(r) for r in got.select("account", "session_start", "session_end", "events", "dst_hosts").collect())
    assert got == brute_sessions(rows, gap)
