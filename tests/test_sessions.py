import datetime as dt
import random

from soundtrail.operators.sessions import listening_sessions


def brute_force(rows, idle=30 * 60):
    by_device = {}
    for device, ts, secs in rows:
        by_device.setdefault(device, []).append((ts, secs))
    out = []
    for device, items in by_device.items():
        items.sort(key=lambda item: item[0])
        start = last = items[0][0]
        plays, total = 0, 0
        for ts, secs in items:
            if (ts - last).total_seconds() > idle:
                out.append((device, start, last, plays, total))
                start, plays, total = ts, 0, 0
            last = ts
            plays += 1
            total += secs if secs is not None and secs >= 0 else 0
        out.append((device, start, last, plays, total))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1, 22, 0, 0)
    rows = []
    # One made-up device sends most plays, across hour and day boundaries.
    for i in range(600):
        rows.append(("hot", base + dt.timedelta(seconds=rng.randint(0, 20 * 3600)), rng.choice([30, -5, None, 300])))
    for d in range(20):
        for _ in range(rng.randint(1, 8)):
            rows.append((f"d{d}", base + dt.timedelta(minutes=rng.randint(0, 600)), rng.randint(0, 900)))
    rows.append(("edge", base, 10))
    rows.append(("edge", base + dt.timedelta(minutes=29, seconds=59), 10))
    rows.append(("edge", base + dt.timedelta(minutes=59, seconds=59), 10))
    rows.append(("edge", base + dt.timedelta(minutes=120), 10))
    df = spark.createDataFrame(rows, "device_id string, access_ts timestamp, play_time_s int")
    got = sorted((r.device_id, r.session_start, r.session_end, r.plays, r.play_seconds)
                 for r in listening_sessions(df).collect())
    assert got == brute_force(rows)
