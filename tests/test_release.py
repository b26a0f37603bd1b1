"""The published account sessions: places against equivalent SQL, tokens by what they must and must not tell."""

from __future__ import annotations

import oracle
import pytest
from loglift.reports import release


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_places_match_equivalent_sql(spark, scale):
    root = oracle.data_dir(scale)
    out = release.anonymised_sessions(spark, root)
    oracle.assert_same_rows(out.drop("account_token"), oracle.duck(root), release.RELEASED_PLACES_SQL)


def test_rare_places_are_merged_or_left_out(spark):
    people = [(i, "north", "a") for i in range(5)] + [(5, "north", "b"), (6, "south", "c")] + [(i, "south", None) for i in range(7, 11)]
    rows = spark.createDataFrame(people, "gameuserid long, province string, city string")
    shown = {(r.province, r.city): (r.shown_province, r.shown_city) for r in release.coarse_places(rows, 5).collect()}
    # One account in north without its city is too few, and so is one without any place.
    assert shown == {("north", "a"): ("north", "a"), ("south", "c"): ("south", None), ("south", None): ("south", None)}
