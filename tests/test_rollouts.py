"""Jobs over the course of time against plain scans of small made-up histories."""

import datetime
import os
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from fleetlens import audits
from fleetlens.operators import releases, rollouts
from fleetlens.operators.median import exact_median
from fleetlens.operators.timelines import as_of
from fleetlens.sources import tables

DAY = datetime.datetime(2025, 1, 1)


def at(hours):
    return DAY + datetime.timedelta(hours=hours)


def installs_of(spark, rows):
    """Install reports from (report_id, host_id, product, hours, version, pin, force)."""
    return spark.createDataFrame([(i, h, p, at(t), at(t), v and f"Tool {v}", pin, force, True, True, False, None) for i, h, p, t, v, pin, force in rows], tables.INSTALL_REPORTS)


def captures_of(spark, rows):
    """Successful captures from (response_id, product, hours, version); a null version failed."""
    return spark.createDataFrame([(i, p, at(t), 200 if v else 500, v, "ok" if v else "http_error") for i, p, t, v in rows],
                                 "response_id long, product string, fetched_at timestamp, http_status int, release_version string, outcome string")


def test_median_of_a_hot_group(spark):
    rng = random.Random(1)
    groups = {"hot": [rng.choice([5, 7, rng.randrange(1 << 45)]) for _ in range(4001)], "even": [3, 1 << 40, 9, 4], "one": [0], "ties": [6] * 10, "negative": [-5, -1, -2], "none": []}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g string, v long")
    got = {r.g: r.m for r in exact_median(rows, ["g"], "v", "m").collect()}
    assert got == {g: median(values) for g, values in groups.items() if values}


def test_release_uptake(spark):
    history = releases.release_history(captures_of(spark, [(1, "hot", 10, "v1.0.0"), (2, "hot", 20, "v1.1.0"), (3, "cold", 5, "v1.0.0"), (4, "hot", 30, None)]))
    reports = [(i, i, "hot", 10 + i % 7, "1.0.0", None, None) for i in range(100)]  # most hosts have one product
    reports += [(200, 0, "hot", 400, "1.0.0", None, None), (201, 1, "hot", 19, "v1.1.0", None, None), (202, 2, "hot", 21, "1.1.0", None, None), (203, 3, "hot", 22, "1.1.0", None, None),
                (204, 4, "hot", 9, None, None, None), (205, 4, "hot", 9, "1.1.0-rc", None, None)]
    reports += reports[:40]
    rows = rollouts.release_uptake(history, rollouts.uptake_lags(installs_of(spark, reports), history)).collect()
    got = {(r.product, r.release_version): (r.hosts, r.early_hosts, r.median_lag_seconds) for r in rows}
    assert got == {("hot", "v1.0.0"): (100, 0, 3 * 3600.0), ("hot", "v1.1.0"): (3, 1, 1.5 * 3600), ("cold", "v1.0.0"): (0, 0, None)}


def test_trend_counts_every_host_in_every_month(spark, data_root):
    folder = os.path.join(data_root, "odd")
    reports, captures = tables.install_reports(spark, folder), releases.extract_releases(tables.api_responses(spark, folder)).persist()
    whole = {(r.month, r["product"], r.action): r.hosts for r in rollouts.fleet_action_trend(reports, captures).collect()}
    cut = datetime.datetime(2025, 9, 1)
    early = rollouts.fleet_action_trend(reports.filter(F.col("reported_at") < F.lit(cut)), captures.filter(F.col("fetched_at") < F.lit(cut))).collect()
    assert early and {(r.month, r["product"], r.action): r.hosts for r in early} == {k: n for k, n in whole.items() if k[0] < cut.date()}
    hosts = defaultdict(int)
    for (month, product, _), n in whole.items():
        hosts[product, month] += n
    for product in {p for p, _ in hosts}:
        counts = [n for (p, _), n in sorted(hosts.items()) if p == product]
        assert counts == sorted(counts)
    captures.unpersist()
    assert rollouts.fleet_action_trend(reports.limit(0), captures).collect() == []


def test_as_of_equals_a_lookup(spark):
    rng = random.Random(2)
    history = [(rng.choice("aaab"), at(rng.randrange(300)), i, f"v{i}") for i in range(150)]
    asked = [(i, rng.choice("aaabc"), at(rng.randrange(-5, 310))) for i in range(200)]
    got = as_of(spark.createDataFrame(asked, "i int, k string, t timestamp"), spark.createDataFrame(history, "k string, s timestamp, o int, v string"), ["k"], "t", "s", ["o"], ["v"]).collect()
    plain = {i: max(((s, o, v) for k2, s, o, v in history if k2 == k and s <= t), default=(None,))[-1] for i, k, t in asked}
    assert {r.i: r.v for r in got} == plain and len(got) == len(asked)


def plain_rollbacks(reports):
    out, histories = [], defaultdict(list)
    for i, h, p, t, v, *_ in set(reports):
        if v and v.count(".") == 2:
            histories[h, p].append((t, i, tuple(map(int, v.split("-")[0].split("."))), f"v{v}"))
    for (h, p), rows in histories.items():
        best, run = None, None
        for before, (t, i, key, v) in zip([None, *sorted(rows)], sorted(rows)):
            if best and key < best:
                run = run or [i, at(t), before[3], (key, v)]
                run[3] = min(run[3], (key, v), key=lambda x: x[0])
            elif run:
                out.append((h, p, *run[:3], run[3][1], at(t)))
                run = None
            best = max(best or key, key)
        if run:
            out.append((h, p, *run[:3], run[3][1], None))
    return sorted(out)


def test_rollbacks_equal_a_plain_scan(spark):
    rng = random.Random(4)
    reports = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice(["x", "y"]), rng.randrange(9000), rng.choice(["1.0.0", "1.0.1", "1.10.0", "1.9.0", "1.9.0-rc", "bad", None]), None, None) for i in range(300)]
    got = rollouts.version_rollbacks(installs_of(spark, reports + reports[::3])).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(plain_rollbacks(reports), key=repr)


def plain_blocked(hosts, reports, captures):
    """Judge every host and product at every moment at which anything changes."""
    moments = sorted({t for _, _, t, _ in hosts} | {r[3] for r in reports} | {c[2] for c in captures})
    key = lambda v: tuple(map(int, v.removeprefix("v").split(".")))
    out = []
    for h, p in sorted({(r[1], r[2]) for r in reports}):
        period = None
        for t in moments:
            host = max(((u, i, o) for i, g, u, o in hosts if g == h and u <= t), default=None)
            state = max(((r[3], r[0], r) for r in reports if r[1:3] == (h, p) and r[3] <= t), default=None)
            latest = max(((u, i, v) for i, q, u, v in captures if q == p and u <= t and v), default=None)
            reason = None
            if host and state and latest and host[2] != "ok":
                *_, version, pin, force = state[2]
                if version and not pin and not force and key(latest[2]) > key(version):
                    reason = host[2]
            if period and period[3] != reason:
                out.append((*period[:3], at(t), period[3]))
                period = None
            if reason and not period:
                period = (h, p, at(t), reason)
        if period:
            out.append((*period[:3], None, period[3]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_blocked_periods_never_overlap(spark, data_root, folder):
    periods = defaultdict(list)
    for r in audits.blocked_updates(spark, os.path.join(data_root, folder)).collect():
        periods[r.host_id, r["product"]].append((r.blocked_from, r.blocked_to or datetime.datetime.max, r.reason))
    assert periods
    for rows in periods.values():
        rows.sort()
        assert all(a[1] < b[0] or a[1] == b[0] and a[2] != b[2] for a, b in zip(rows, rows[1:])) and all(a < b for a, b, _ in rows)
