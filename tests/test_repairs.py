"""Hand-worked cases for page parsing, stored copies, saved models, appended stores and time zones."""

from __future__ import annotations

import datetime as dt

from matchlens.operators.graph import component_roots
from matchlens.plans import models
from matchlens.plans.records import duplicate_stored_matches
from matchlens.sources.sinks import publish_table, read_appended


def test_swapped_nulls_are_different_content(spark):
    schema = "match_id BIGINT, a INT, b INT, picks ARRAY<INT>, provenance ARRAY<STRUCT<start: TIMESTAMP, end: TIMESTAMP>>"
    rows = [(1, 5, None, []), (1, None, 5, []), (2, 1, 1, None), (2, 1, 1, []), (3, 1, None, [1]), (3, 1, None, [1])]
    matches = spark.createDataFrame([(*r, [(dt.datetime(2024, 1, 1), None)]) for r in rows], schema)
    assert {r.match_id: r.same_content for r in duplicate_stored_matches(matches).collect()} == {1: False, 2: False, 3: True}


def test_prediction_uses_the_model_of_its_own_tables(spark, sf001, sf0001):
    models.run_first_blood_fit(spark, sf0001)
    other = models.run_first_blood_fit(spark, sf001).first()
    models.run_first_blood_fit(spark, sf0001)
    row = models.run_first_blood_predict(spark, sf001).first()
    assert abs(row.prediction - (other.intercept + other.slope * row.first_blood_time)) < 1e-6


def test_every_appended_folder_is_read(spark, tmp_path):
    for i in range(2):
        publish_table(spark.range(i, i + 1).selectExpr("id", "'x' AS segment"), str(tmp_path), partition_by=["segment"])
    assert sorted(r.id for r in read_appended(spark, str(tmp_path)).collect()) == [0, 1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a BIGINT, b BIGINT")
    roots = {r.id: r.component for r in component_roots(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 201)}, 501: 500}
