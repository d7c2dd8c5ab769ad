"""Loading landed batches into star tables kept in a relational database."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest

from healthstar import jobs


def _without_new_ids(df, last_fact, last_location):
    def old(value, last):
        return value if value <= last else None

    rows = df.collect()
    assert len({r.inspection_id for r in rows}) == len(rows)
    return Counter((old(r.inspection_id, last_fact), r[1], r[2], r[3], old(r.location_id, last_location), *r[5:]) for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_the_load_into_files(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    last_fact = jobs.tables.fact_inspection(spark, tables_dir).agg({"inspection_id": "max"}).first()[0]
    last_location = jobs.tables.dim_location(spark, tables_dir).agg({"location_id": "max"}).first()[0]
    loaded = jobs.jdbc_incremental_load(spark, tables_dir)
    expected = jobs.load_pending_batches(spark, tables_dir)
    assert loaded.dtypes == expected.dtypes
    assert _without_new_ids(loaded, last_fact, last_location) == _without_new_ids(expected, last_fact, last_location)


def _line(key, number, hour, restaurant, name, zipcode, score="5"):
    landed_at = dt.datetime(2025, 1, 1, hour)
    return (key, number, landed_at, restaurant, name, "Riverbend", zipcode, "Thai", "2024-05-01", score, "A", "Cold food", "Critical")
