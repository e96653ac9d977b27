"""Streams into tables that already hold rows, and clocks that run ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tierline.plans import layers, models
from tierline.sources.feeds import read_feed


def test_landing_json_of_bikes_has_a_corrupt_column(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"name": "A", "type": "Sports", "rating": "4/5"}')
    raw = layers.run_raw(spark, str(tmp_path), "bike", table="raw_vehicles.bikes_json", landing_format="json")
    assert "_corrupt_record" in raw.columns and raw.count() == 1


def test_models_take_unseen_types_and_electric_cars(spark, sf0001, tmp_path):
    cars = read_feed(spark, sf0001, "car")
    one = cars.where("record_id % 5 = 0 and name is not null and cc is not null").limit(1)
    odd = one.withColumns({"name": F.lit("Made Up One"), "type": F.lit("Hovercraft"), "cc": F.lit("0 cc")})
    many = cars.where("name is not null").limit(200).withColumns(
        {"name": F.concat(F.lit("Fuel "), F.monotonically_increasing_id()), "fuel_type": F.concat(F.lit("f"), "record_id")}
    )
    cars.unionByName(odd).unionByName(many).write.parquet(f"{tmp_path}/car_feed.parquet")
    read_feed(spark, sf0001, "bike").write.parquet(f"{tmp_path}/bike_feed.parquet")
    predicted = models.type_classifier(spark, str(tmp_path)).where("name = 'Made Up One'").collect()
    assert len(predicted) == 1 and predicted[0].predicted is not None
    assert models.mileage_imputation(spark, str(tmp_path)).count() > 0
