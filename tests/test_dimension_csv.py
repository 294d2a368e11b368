"""Reference files read as CSV with a header and declared types."""

from __future__ import annotations

import os

import pytest

from millwatch.schemas import SENSOR_SCHEMA
from millwatch.sources.tables import read_dimension_csv


def test_typed_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sensors.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("sensor_id,measure_type,nominal_min,nominal_max,manufacturer,installed_on,accuracy\n")
        f.write("cpt-1,temperature,10.0,85.5,Acme,2024-01-02,0.1\n")
        f.write("cpt-2,pressure,,12,,,\n")
    rows = {r.sensor_id: r for r in read_dimension_csv(spark, path, SENSOR_SCHEMA).collect()}
    assert rows["cpt-1"].nominal_max == 85.5 and str(rows["cpt-1"].installed_on) == "2024-01-02"
    assert rows["cpt-2"].nominal_min is None and rows["cpt-2"].nominal_max == 12.0


def test_reordered_header_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sensors.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("measure_type,sensor_id,nominal_min,nominal_max,manufacturer,installed_on,accuracy\n")
        f.write("temperature,cpt-1,10.0,85.5,Acme,2024-01-02,0.1\n")
    with pytest.raises(Exception):
        read_dimension_csv(spark, path, SENSOR_SCHEMA).collect()
