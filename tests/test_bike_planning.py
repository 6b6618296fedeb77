"""Bikes needed and trips forecast; trips are made up for the small cases."""

import datetime

import pytest

from campusflow.plans import bike_planning
from tests.conftest import as_bag, duck

DAY = datetime.date(2018, 6, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bikes_needed(spark, sf_dir, name):
    folder = sf_dir.replace("sf0.01", name)
    expected = duck(folder).execute(bike_planning.BIKES_NEEDED_BY_STATION_SQL).fetchall()
    assert as_bag(bike_planning.bikes_needed_by_station(spark, folder).collect()) == as_bag(expected)


def test_bikes_taken_before_others_are_brought_in_the_same_minute(spark):
    trips = [(1, "6/1/2018 8:00", "6/1/2018 8:10", 7, 8), (2, "6/1/2018 8:10", "6/2/2018 0:00", 8, 7), (3, "6/1/2018 8:11", "6/1/2018 8:11", 8, 8)]
    frame = spark.createDataFrame(trips, "trip_id INT, starttime STRING, stoptime STRING, from_station_id INT, to_station_id INT")
    assert as_bag(bike_planning.needed_at_midnight(frame).collect()) == as_bag(
        [(7, DAY, 1, 0, 1), (7, DAY + datetime.timedelta(1), 0, 1, 0), (8, DAY, 2, 2, 1)])


def test_forecast_beats_the_mean_by_a_fifth(spark, sf_dir):
    for folder in (sf_dir, sf_dir.replace("sf0.01", "sf0.001")):
        rows = bike_planning.daily_trips_forecast(spark, folder).collect()
        trips = dict(duck(folder).execute("""
            SELECT CAST(try_strptime(starttime, '%-m/%-d/%Y %-H:%M') AS DATE) AS day, COUNT(DISTINCT trip_id)
            FROM bike_trips GROUP BY 1 HAVING day IS NOT NULL""").fetchall())
        days = [max(trips) - datetime.timedelta(i) for i in range(28)]
        assert sorted((r.day, r.trips) for r in rows) == sorted((d, trips.get(d, 0)) for d in days)
        mean = sum(n for d, n in trips.items() if d < min(days)) / (min(days) - min(trips)).days
        wrong = sum(abs(r.predicted_trips - r.trips) for r in rows)
        assert wrong <= 0.8 * sum(abs(mean - r.trips) for r in rows) and min(r.predicted_trips for r in rows) >= 0


def test_forecast_from_one_day_and_from_none(spark):
    counts = spark.createDataFrame([(DAY, 5)], "day DATE, trips BIGINT")
    rows = bike_planning.forecast_days(counts, 28, 4).collect()
    assert len(rows) == 28 and sum(r.trips for r in rows) == 5 and {r.predicted_trips for r in rows} == {0.0}
    assert bike_planning.forecast_days(counts.limit(0), 28, 4).collect() == []
