"""The table for researchers holds the right stays, and its keys can't be traced without the key table."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from shelterlens.plans.release import RELEASED_STAYS, TRAITS, research_release
from shelterlens.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_released_stays(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = load_tables(spark, base)
    stays, keys, counts = research_release(t)
    assert_same(stays.drop("animal_key"), base, RELEASED_STAYS)
    assert stays.groupBy(*TRAITS).agg(F.countDistinct("animal_key").alias("n")).filter("n < 10").count() == 0
    assert keys.count() == keys.select("animal_id").distinct().count() == keys.select("animal_key").distinct().count()
    ended = t.visit.filter("outcome_at >= intake_at").join(t.animal, "animal_id", "left_semi").count()
    row = counts.first()
    assert row.released == stays.count() and row.released + row.withheld == ended


def test_later_release_keeps_keys(spark, sf001):
    t = load_tables(spark, sf001)
    some = t.animal.limit(20).select("animal_id", F.concat(F.lit("key "), "animal_id").alias("animal_key"))
    keys = research_release(t, some).keys
    assert keys.filter("animal_key like 'key %'").count() == 20 and keys.count() == t.animal.count()
