"""Graph iterations against brute force, and models against their quality bars."""

from __future__ import annotations

import numpy as np
import pandas as pd

import pytest
from pyspark.sql import functions as F

from campusflow.operators.graph import pagerank, shortest_hops
from campusflow.plans import bikes, devices, fire, flights
from campusflow.sources.tables import load_table


def _exact_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v in edges:
        m[idx[u], idx[v]] += 1
    out = m.sum(1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        r = (1 - d) / n + d * (r @ p + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration_with_dangling_and_loops(spark):
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 5)]  # 5 has no out-edge
    df = spark.createDataFrame([(u, v, 1.0) for u, v in edges], "src BIGINT, dst BIGINT, "
                                                                  "weight DOUBLE")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    exact = _exact_pagerank(edges)
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) / v < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


@pytest.mark.parametrize("damping", [0.85, 0.95])
def test_pagerank_of_networks_that_alternate_between_two_groups(spark, damping):
    star = [(0, i) for i in range(1, 30)] + [(i, 0) for i in range(1, 30)]
    df = spark.createDataFrame([(a, b, 1.0) for a, b in star], "src long, dst long, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(df, damping).collect()}
    hub = (1 + 29 * damping) / (30 * (1 + damping))
    assert got[0] == pytest.approx(hub, rel=1e-4)
    assert got[7] == pytest.approx((1 - hub) / 29, rel=1e-4)
    with pytest.raises(RuntimeError, match="after 10 steps"):
        pagerank(df, damping, max_iter=10)


def test_station_pagerank_on_trips(spark, sf_dir):
    trips = pd.read_parquet(f"{sf_dir}/bike_trips.parquet")
    exact = _exact_pagerank(list(zip(trips.from_station_id, trips.to_station_id)))
    got = {r["station_id"]: r["rank"] for r in bikes.station_pagerank(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert max(abs(got[k] - v) / v for k, v in exact.items()) < 1e-4


def test_hops_match_breadth_first_search(spark, sf_dir):
    got = {r["airport"]: r["hops"] for r in
           flights.route_hops_from_hub(spark, sf_dir, "KVR").collect()}
    legs = pd.read_parquet(f"{sf_dir}/flight_delays.parquet")[["origin", "destination"]]
    adj = legs.groupby("origin").destination.apply(set).to_dict()
    dist, frontier = {"KVR": 0}, ["KVR"]
    while frontier:
        nxt = []
        for a in frontier:
            for b in adj.get(a, ()):
                if b not in dist:
                    dist[b] = dist[a] + 1
                    nxt.append(b)
        frontier = nxt
    assert got == dist


def test_hops_on_a_small_chain(spark):
    df = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("D", "A")], "src STRING, "
                                                                                  "dst STRING")
    got = {r["node"]: r["hops"] for r in shortest_hops(df, "A").collect()}
    assert got == {"A": 0, "B": 1, "C": 2}


def test_usertype_classifier_beats_majority(spark, sf_dir):
    pred = bikes.usertype_classifier(spark, sf_dir).toPandas()
    trips = pd.read_parquet(f"{sf_dir}/bike_trips.parquet").drop_duplicates()
    held = trips[trips.usertype.isin(["Subscriber", "Customer"]) & (trips.trip_id % 5 == 0)]
    held = held[["trip_id", "usertype"]].drop_duplicates()
    m = held.merge(pred, on="trip_id")
    assert len(m) == len(held) == len(pred)
    assert m.probability.between(0, 1).all()
    majority = held.usertype.value_counts(normalize=True).max()
    assert (m.usertype == m.predicted_usertype).mean() >= majority + 0.03


def test_priority_classifier_beats_majority(spark, sf_dir):
    pred = fire.call_priority_classifier(spark, sf_dir).toPandas()
    calls = pd.read_parquet(f"{sf_dir}/fire_calls.parquet").sort_values("RowID")
    first = calls.drop_duplicates("IncidentNumber")
    held = first[first.IncidentNumber % 5 == 0][["IncidentNumber", "FinalPriority"]]
    m = held.merge(pred, on="IncidentNumber")
    assert len(m) == len(held) == len(pred)
    majority = held.FinalPriority.value_counts(normalize=True).max()
    assert (m.FinalPriority == m.predicted_priority).mean() >= majority + 0.1


def test_delay_regression_beats_the_mean(spark, sf_dir):
    pred = flights.flight_delay_regression(spark, sf_dir).toPandas()
    f = load_table(spark, sf_dir, "flight_delays").toPandas().dropna(subset=["delay"])
    f = f.drop_duplicates()
    day = pd.to_numeric(f.date.str[2:4], errors="coerce")
    mean = f[~(day >= 25)].delay.mean()
    assert len(pred) == int((day >= 25).sum())
    rmse = np.sqrt(((pred.delay - pred.predicted_delay) ** 2).mean())
    base = np.sqrt(((pred.delay - mean) ** 2).mean())
    assert rmse <= 0.99 * base


def test_regions_join_across_the_date_line(spark, sf_dir, tmp_path):
    """Devices are moved to two made-up places, one of them on both sides of longitude 180."""
    near = F.when(F.col("device_id") % 2 == 0, F.lit(50.0)).otherwise(F.lit(-17.0))
    side = F.when(F.col("device_id") % 4 == 1, F.lit(179.5)).otherwise(F.lit(-179.5))
    moved = load_table(spark, sf_dir, "device_readings").withColumn("latitude", near).withColumn(
        "longitude", F.when(F.col("device_id") % 2 == 0, F.lit(10.0)).otherwise(side))
    moved.write.parquet(f"{tmp_path}/device_readings.parquet")
    rows = devices.device_location_clusters(spark, str(tmp_path), k=2).collect()
    assert len(rows) == moved.select("device_id").distinct().count()
    clusters = {(r.device_id % 2, r.cluster) for r in rows}
    assert len(clusters) == len({c for _, c in clusters}) == 2
    for r in rows:
        place = (50.0, 10.0) if r.device_id % 2 == 0 else (-17.0, 179.5 if r.device_id % 4 == 1 else -179.5)
        assert (r.latitude, r.longitude) == pytest.approx(place)
        assert abs(r.centre_latitude - place[0]) < 0.1 and (r.device_id % 2 == 0) == (abs(r.centre_longitude - 10) < 0.1)
        assert r.device_id % 2 == 0 or abs(r.centre_longitude) > 179
