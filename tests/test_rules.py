"""Log rules on small built logs: golden results and edge cases."""

import pytest
from pyspark.sql import functions as F

from authlens.operators import access as acc
from authlens.operators import activity, ingest, relations, reports, windows
from tests.test_plans import plan

# Made-up log lines for the test (accounts, hosts and times are invented).
GOLDEN = [
    "1,U1@DOM1,U1@DOM1,C1,C2,Kerberos,Network,LogOn,Success",
    "2,U1@DOM1,U1@DOM1,C1,C2,Kerberos,Network,LogOn,Success",
    "3,U1@DOM1,U2@DOM1,C1,C3,NTLM,Network,LogOn,Fail",
    "4,U2@DOM1,U2@DOM1,C2,C2,?,Network,LogOff,Success",
    "5,U2@DOM1,U2@DOM1,C2,C3,Kerberos,Service,LogOn,Success",
    "6,C4$@DOM1,C4$@DOM1,C4,C2,Negotiate,Service,LogOn,Success",
    "7,C4$@DOM1,C4$@DOM1,C4,C2,Negotiate,Service,LogOff,Success",
    "8,U3@DOM1,U3@DOM1,C5,C5,?,?,TGT,Success",
    "9,U2@DOM1,U2@DOM1,C1,C2,Kerberos,Network,LogOn,Success",
    "12,U1@DOM1,U1@DOM1,C1,C2,Kerberos,Network,LogOff,Success",
]


def lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def events(spark, rows):
    return ingest.parse_events(lines(spark, rows))


def times(df):
    return sorted(int(r["time"]) for r in df.select("time").collect())


def test_golden_access_counts_and_top(spark):
    counts = acc.access_counts(lines(spark, GOLDEN))
    top = [(r["access"], r["count"]) for r in acc.top_accesses(counts).collect()]
    assert top == [("[U1@DOM1-C1]", 4), ("[C4$@DOM1-C4]", 2), ("[U2@DOM1-C1]", 1), ("[U2@DOM1-C2]", 1)]


def test_golden_horizon_and_windows(spark):
    ev = events(spark, GOLDEN)
    assert windows.time_horizon(ev).first()["horizon"] == 9
    assert times(windows.time_slice(ev, 3, 7)) == [5, 6]
    strict = windows.assign_windows(ev, 3, "strict")
    got = sorted((r["window_start"], int(r["time"])) for r in strict.collect())
    assert got == [(0, 1), (0, 2), (3, 5)]
    half = windows.assign_windows(ev, 3, "half_open")
    got = sorted((r["window_start"], int(r["time"])) for r in half.collect())
    assert got == [(0, 1), (0, 2), (3, 3), (3, 5), (6, 6), (6, 7), (9, 9), (12, 12)]


def test_question_mark_anywhere_drops_the_line(spark):
    rows = ["1,U?1,u,a,b,k,n,o,s", "1,u,u,a,b,k,n,o,s,?", "1,?", "1,u,u,a,b,k,n,o,s"]
    assert ingest.drop_incomplete(lines(spark, rows)).count() == 1
    assert events(spark, rows).count() == 1


def test_split_keeps_empties_quotes_and_extra_tokens(spark):
    rows = [
        "1,u,,a,b,k,n,o,s",
        "2,u,u,a,b,k,n,o,s,extra",
        '3,"u,v",a,b,k,n,o,s',
        "4,u,u,a,b,k,n,o,s,,,\r",
        "5,u,u,a,b,k,n,o,\r",
        "",
    ]
    got = {r["time"]: r for r in events(spark, rows).collect()}
    assert set(got) == {"1", "2", "3", "4"}
    assert got["1"]["dst_user"] == ""
    assert got["2"]["status"] == "s"
    assert got["3"]["src_user"] == '"u' and got["3"]["dst_user"] == 'v"'
    assert got["4"]["status"] == "s"
    outcomes = {r["line"]: r["outcome"] for r in ingest.classify_lines(lines(spark, rows)).collect()}
    assert outcomes["5,u,u,a,b,k,n,o,\r"] == "malformed" and outcomes[""] == "malformed"
    assert acc.access_counts(lines(spark, ["5,u,u,a,b,k,n,o,\r"])).count() == 1


def test_malformed_lines_can_fail_the_job(spark):
    with pytest.raises(Exception):
        ingest.parse_events(lines(spark, ["1,u,u,a"]), on_malformed="fail").collect()
    assert ingest.parse_events(lines(spark, ["1,?"]), on_malformed="fail").count() == 0


def test_node_list_keeps_a_value_on_both_sides_twice(spark):
    ev = events(spark, ["1,a-b,u,a,b,k,n,o,s"])
    nodes = sorted(r["node"] for r in reports.user_connection_nodes(ev).collect())
    assert nodes == ["a-b", "a-b"]


@pytest.mark.parametrize(
    "ts,width,kept",
    [
        (["1", "9", "11", "30"], 5, [1]),
        (["0", "1", "3", "4", "9"], 3, [1, 4]),
        (["0", "1", "3", "4", "9"], 1, []),
        (["1", "4", "6"], 3, [1]),
        (["1", "x", "5.5", "9"], 3, [1]),
    ],
)
def test_strict_window_losses(spark, ts, width, kept):
    ev = events(spark, [f"{t},u,u,a,b,k,n,o,s" for t in ts])
    assert times(windows.assign_windows(ev, width, "strict")) == kept


def test_extreme_ticks_count_where_their_window_fits(spark):
    late, last, early = 9 * 10**18 + 1, 2**63 - 1, -(2**63)
    ev = events(spark, [f"{t},u,u,a,b,k,n,o,Fail" for t in (late, last, early, "9" * 30, 5)])
    half = {r.window_start: r["count"] for r in windows.window_counts(ev, 3600, "half_open").collect()}
    assert half == {late // 3600 * 3600: 1, 0: 1}
    seen = activity.first_seen_user_host(ev).first()
    assert (seen.first_time, seen.last_time, seen.events) == (early, last, 4)
    per = activity.access_counts_per_window(ev, 3600)
    assert {r.window_start: r["count"] for r in per.collect()} == half
    assert activity.failed_logon_bursts(ev, 3600, 1).count() == 2
    assert activity.sliding_access_counts(ev, 3600, 1800).count() == 4
    assert activity.account_sessions(ev).count() == 4
    strict = windows.assign_windows(ev, 3600, "strict")
    assert times(strict) == [5, late]
    assert windows.window_counts(ev, 3600, "strict").count() == 2


@pytest.mark.parametrize("ts", [["0", "1", "3", "4", "9"], ["1", "x", "5.5", "9"], ["-5", "-1"], ["7"], ["x"]])
def test_strict_counts_equal_strict_events(spark, ts):
    ev = events(spark, [f"{t},u,u,a,b,k,n,o,s" for t in ts])
    want = windows.assign_windows(ev, 3, "strict").groupBy("window_start", "window_end").count().collect()
    assert sorted(want) == sorted(windows.window_counts(ev, 3, "strict").collect())


def test_width_and_empty_log(spark):
    ev = events(spark, GOLDEN)
    with pytest.raises(ValueError):
        windows.assign_windows(ev, 0, "strict")
    empty = events(spark, [])
    assert windows.window_counts(empty, 3, "strict").count() == 0
    assert windows.time_horizon(empty).count() == 0


def test_top_ties_by_key(spark):
    rows = [f"1,u{i:02d},x,h,b" for i in range(12)]
    top = [r["access"] for r in acc.top_accesses(acc.access_counts(lines(spark, rows))).collect()]
    assert top == [f"[u{i:02d}-h]" for i in range(10)]


def test_pair_counts_and_nodes_small(spark):
    ev = events(spark, GOLDEN)
    pc = relations.pair_counts(ev, "dst_host", "auth_type", "logon_type")
    assert pc.agg(F.sum("count")).first()[0] == 8
    nodes = relations.node_list(pc)
    assert nodes.count() == pc.select("entity").distinct().count() + pc.select("pair").distinct().count()


def test_sliding_windows_equal_a_count_of_each(spark):
    top = (1 << 63) - 1
    ticks = [-top - 1, -top, -7, -1, 0, 0, 3, 5, 6, 20, 21, 29, top - 9, top]  # made-up times
    ev = events(spark, [f"{t},u{i % 2},u,a,b,k,n,o,s" for i, t in enumerate(ticks)])
    width, step, want = 6, 2, {}
    for i, t in enumerate(ticks):
        for k in range(width // step):
            start = (t // step - k) * step
            if -top - 1 <= start <= top - width:
                key = (start, start + width, f"[u{i % 2}-a]")
                want[key] = want.get(key, 0) + 1
    found = activity.sliding_access_counts(ev, width, step)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and {r[:3]: r[3] for r in got} == want
    # Windows are listed last: no task gathers a row per event and window.
    assert "HashAggregate" not in plan(found).split("Generate")[0]
