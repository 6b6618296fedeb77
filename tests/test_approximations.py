"""Sketch-based answers against brute force on the real tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from campusflow.plans import bikes, devices, employees, fire, flights


def _position_ok(values: np.ndarray, reported, q: float, eps: float) -> bool:
    """Some position of ``reported`` in the sorted values lies within eps*n of q*n."""
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, reported, side="left")
    hi = np.searchsorted(values, reported, side="right")
    if lo == hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= eps * n + 1


CASES = [
    (flights.delay_quantiles_by_origin, "flight_delays", "origin", "delay",
     {"p50": 0.5, "p95": 0.95}, 0.01),
    (fire.response_time_percentiles, "fire_calls", "Neighborhood", "Delay",
     {"p50": 0.5, "p90": 0.9}, 0.01),
    (bikes.trip_duration_quantiles, "bike_trips", "usertype", "tripduration",
     {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.01),
]


@pytest.mark.parametrize("job,table,key,col,qs,eps", CASES, ids=[c[0].__name__ for c in CASES])
def test_percentile_positions(spark, sf_dir, job, table, key, col, qs, eps):
    data = pd.read_parquet(f"{sf_dir}/{table}.parquet")
    got = job(spark, sf_dir).toPandas()
    for _, row in got.iterrows():
        group = data[data[key].isna()] if pd.isna(row[key]) else data[data[key] == row[key]]
        values = group[col].dropna().to_numpy()
        for name, q in qs.items():
            if len(values) == 0:
                assert pd.isna(row[name])
            else:
                assert _position_ok(values, row[name], q, eps), (row[key], name)


def test_salary_quartiles_positions(spark, sf_dir):
    s = pd.read_parquet(f"{sf_dir}/salaries.parquet")
    current = s[s.to_date.astype(str) == "9999-01-01"].salary.to_numpy()
    row = employees.salary_quantiles(spark, sf_dir).collect()[0]
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert _position_ok(current, row[name], q, 0.001)


@pytest.mark.parametrize("job,table,key,col,out", [
    (fire.approx_incidents_by_neighborhood, "fire_calls", "Neighborhood", "IncidentNumber",
     "approx_incidents"),
    (devices.approx_devices_by_country, "device_readings", "cn", "device_id",
     "approx_devices"),
])
def test_distinct_estimates_within_bounds(spark, sf_dir, job, table, key, col, out):
    data = pd.read_parquet(f"{sf_dir}/{table}.parquet")
    exact = data.groupby(data[key].fillna("<null-key>"), dropna=False)[col].nunique()
    got = job(spark, sf_dir).toPandas()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        k = "<null-key>" if pd.isna(row[key]) else row[key]
        truth = exact[k]
        if truth <= 100:
            assert row[out] == truth
        else:
            assert abs(row[out] - truth) <= 0.05 * truth
