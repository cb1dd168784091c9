"""Corrections, drift and content checks on made-up rows, against plain versions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators import deliveries
from strata.plans import queries
from tests.trip_rows import TRIPS, raw_frame


def plain_choice(costs):
    """Best pairing by trying all: most pairs, least cost, then the lowest columns for earlier rows."""
    rows, columns = len(costs), len(costs[0])
    slots = list(range(columns)) + [columns] * max(0, rows - columns)
    tried = {p for p in itertools.permutations(slots, rows)}
    best = min(tried, key=lambda p: (sum(costs[i][j] for i, j in enumerate(p) if j < columns), p))
    return [j if j < columns else -1 for j in best]


def test_pairs_equal_the_best_of_all_choices():
    rng = random.Random(4)
    for _ in range(300):
        rows, columns = rng.randrange(1, 6), rng.randrange(1, 6)
        costs = [[rng.randrange(4) for _ in range(columns)] for _ in range(rows)]
        assert deliveries.cheapest_pairs(costs) == plain_choice(costs)


def test_corrections_add_up_to_the_changes(spark, sf0001):
    changes = queries.delivery_changes(spark, sf0001).collect()
    found = queries.delivery_corrections(spark, sf0001).collect()
    names = changes[0].__fields__[:-2]
    side = lambda row, prefix: tuple(
        row[c] if c in ("VendorID", "tpep_pickup_datetime") else row[f"{prefix}_{c}"] for c in names
    )
    withdrawn = Counter(side(r, "old") for r in found if r.change != "added")
    added = Counter(side(r, "new") for r in found if r.change != "withdrawn")
    assert withdrawn == Counter({tuple(r)[:-2]: r.old_count - r.new_count for r in changes if r.old_count > r.new_count})
    assert added == Counter({tuple(r)[:-2]: r.new_count - r.old_count for r in changes if r.new_count > r.old_count})
    pairs = [r for r in found if r.change == "corrected"]
    assert pairs and all(r.changed_columns for r in pairs)
    assert sum(r.changed_columns == ["tip_amount", "total_amount"] for r in pairs) > len(pairs) / 2


def test_equal_deliveries_have_no_corrections(spark):
    rows = raw_frame(spark, TRIPS).drop("ingested_at", "source_file", "pipeline_year", "pipeline_month")
    assert deliveries.corrections(rows, rows.orderBy(F.rand(1))).isEmpty()


def test_a_changed_cent_is_noticed_and_order_is_not(spark):
    held = raw_frame(spark, TRIPS)
    shuffled = held.orderBy(F.rand(3)).withColumn("VendorID", F.col("VendorID").cast("double"))
    assert all(r.matched for r in deliveries.content_by_day([shuffled], [held]).collect())
    cent = held.withColumn("tip_amount", F.col("tip_amount") + F.when(F.col("VendorID") == 1, 0.01).otherwise(0.0))
    days = {r.pickup_date.day: (r.source_rows, r.bronze_rows, r.matched) for r in deliveries.content_by_day([cent], [held]).collect()}
    assert days == {10: (3, 3, True), 11: (6, 6, False)}


@pytest.mark.parametrize("copies, month", [(1, 1), (3, 1)])
def test_equal_months_do_not_drift(spark, copies, month):
    from strata.operators.standardize import standardize

    january = standardize(raw_frame(spark, TRIPS, 2024, month))
    february = standardize(raw_frame(spark, TRIPS * copies, 2024, month + 1))
    found = deliveries.drift(january.union(february), [(2024, month), (2024, month + 1)]).collect()
    assert len(found) == 16
    assert {r["shift"] for r in found} == {0.0}
