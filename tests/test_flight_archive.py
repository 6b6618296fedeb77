"""Flights stored by month; deliveries are made up for the test."""

import os

import pytest

from campusflow.plans import flight_archive

SCHEMA = "date STRING, delay INT, distance INT, origin STRING, destination STRING"


def test_only_the_delivered_month_is_replaced(spark, tmp_path):
    flights = spark.createDataFrame([("03010800", 5, 100, "A", "B")] * 2 + [("04010800", None, 100, "A", "B")] * 3, SCHEMA)
    path = f"{tmp_path}/months"
    flight_archive.store_months(flights, path)
    april = sorted(os.listdir(f"{path}/month=04"))
    for _ in range(2):
        flight_archive.redeliver_month(flights.where("date like '03%'").distinct(), "03", path)
        assert dict(flight_archive.rows_per_month(spark, path).collect()) == {"03": 1, "04": 3}
    flight_archive.redeliver_month(flights.limit(0), "04", path)
    assert dict(flight_archive.rows_per_month(spark, path).collect()) == {"03": 1, "04": 3}
    assert sorted(os.listdir(f"{path}/month=04")) == april
    with pytest.raises(ValueError, match="other months"):
        flight_archive.redeliver_month(flights, "03", path)
