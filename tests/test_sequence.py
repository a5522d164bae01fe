"""The bucketed previous-row lookup against a plain sort, on made-up rows:
one hot key spread over many day buckets with gaps, plus small keys."""

import datetime as dt
import random

from tagtally.functions.parse import utc_date
from tagtally.operators.sequence import with_previous


def test_previous_rows_match_a_plain_sort(spark):
    rng = random.Random(9)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for key, n, spread in ((1, 400, 60), (2, 5, 3), (3, 1, 1), (4, 30, 200)):
        for i in range(n):
            ts = base + dt.timedelta(days=rng.randrange(spread), seconds=rng.randrange(86400))
            rows.append((key, ts, i, rng.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, seq bigint, v string")
    got = {(r.k, r.seq): (r.prev_seq, r.prev_v) for r in
           with_previous(df, ["k"], ["ts", "seq"], ["v"], utc_date("ts")).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev = None
        for r in ordered:
            want[(key, r[2])] = (prev[2], prev[3]) if prev else (None, None)
            prev = r
    assert got == want
