"""Raw text logs read back exactly as written."""

import os

from authlens.operators import ingest
from authlens.sources.tables import read_text_log

# Made-up log lines for the test, including a carriage return, a blank line and non-ASCII text.
LINES = [
    "1,U1@DOM1,U1@DOM1,C1,C2,Kerberos,Network,LogOn,Success",
    "2,Ü61@DOM5,U1@DOM1,C1,C2,Kerberos,Network,LogOn,Success\r",
    "",
    "3,U1@DOM1,U1@DOM1,C1,C2,?,Network,LogOn,Success",
    "4,U2@DOM1,U2@DOM1,C12-B,C2,NTLM,Network,LogOff,Fail,,",
]


def test_text_log_round_trip(spark, tmp_out):
    path = os.path.join(tmp_out, "log.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(LINES) + "\n")
    back = [r["line"] for r in read_text_log(spark, path).collect()]
    assert sorted(back) == sorted(LINES)
    events = ingest.parse_events(read_text_log(spark, path))
    got = sorted((r["time"], r["src_user"], r["src_host"], r["status"]) for r in events.collect())
    assert got == [
        ("1", "U1@DOM1", "C1", "Success"),
        ("2", "Ü61@DOM5", "C1", "Success"),
        ("4", "U2@DOM1", "C12-B", "Fail"),
    ]
