"""Sketch-based jobs against exact answers computed here."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens import audits
from fleetlens.functions import versions
from fleetlens.functions.times import seconds_between, utc_date
from fleetlens.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_daily_reporting_hosts(spark, folder):
    got = {r.day: r.hosts for r in audits.approx_daily_reporting_hosts(spark, folder).collect()}
    exact = {r.day: r.n for r in tables.host_reports(spark, folder)
             .groupBy(utc_date(F.col("reported_at")).alias("day"))
             .agg(F.count_distinct("host_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_version_reach(spark, folder):
    got = {(r.product, r.current_version): r.hosts for r in audits.approx_version_reach(spark, folder).collect()}
    reports = tables.install_reports(spark, folder).filter(F.col("version_banner").isNotNull())
    exact = {(r.product, r.v): r.n for r in reports
             .groupBy("product", versions.banner_version(F.col("version_banner")).alias("v"))
             .agg(F.count_distinct("host_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_capture_lag_quantiles(spark, folder):
    got = {r.product: r for r in audits.approx_capture_lag_quantiles(spark, folder).collect()}
    lags = (tables.api_responses(spark, folder)
            .select("response_id", "product", seconds_between(F.col("fetched_at"), F.col("received_at")).alias("lag"))
            .distinct().collect())
    per_product = {}
    for r in lags:
        per_product.setdefault(r.product, []).append(r.lag)
    assert got.keys() == per_product.keys()
    for product, values in per_product.items():
        values.sort()
        n = len(values)
        assert got[product].captures == n
        for q, est in ((0.5, got[product].p50), (0.95, got[product].p95), (0.99, got[product].p99)):
            exact_rank = next(i for i in range(n) if (i + 1) / n >= q)
            ranks = [i for i, v in enumerate(values) if v == est]
            assert ranks, (product, q)
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1e-9, (product, q)
