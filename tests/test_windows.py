"""Rolling average over rows, shared ranks and stable top-k, on small made-up tables."""

import datetime as dt

from strata.operators import reporting


def test_rolling_average_counts_rows_not_days(spark):
    # Made-up daily totals with gaps between dates and one NULL total.
    days = [dt.date(2024, 1, d) for d in (1, 2, 5, 6, 9, 12, 13, 20, 21)]
    totals = [10.0, 20.0, 30.0, None, 50.0, 60.0, 70.0, 80.0, 90.01]
    daily = spark.createDataFrame(list(zip(days, totals)), "pickup_date date, total_revenue double")
    got = [r.revenue_7day_avg for r in reporting.revenue_rolling_avg(daily).collect()]
    window = []
    want = []
    for t in totals:
        window = (window + [t])[-7:]
        present = [x for x in window if x is not None]
        want.append(round(sum(present) / len(present) + 1e-9, 2) if present else None)
    assert got == want
    assert got[-1] == 63.34  # (30 + 50 + 60 + 70 + 80 + 90.01) / 6 = 63.335, rounded half up


def test_route_rank_shares_ranks_and_leaves_gaps(spark):
    routes = spark.createDataFrame(
        [(1, 10, 5), (1, 11, 5), (1, 12, 3), (2, 20, 7), (2, 21, 1)],
        "pickup_location_id int, dropoff_location_id int, trip_count bigint",
    )
    ranked = reporting.route_rank(routes)
    got = sorted((r.pickup_location_id, r.dropoff_location_id, r.rank_within_pickup_zone) for r in ranked.collect())
    assert got == [(1, 10, 1), (1, 11, 1), (1, 12, 3), (2, 20, 1), (2, 21, 2)]
    top = [(r.pickup_location_id, r.dropoff_location_id) for r in reporting.top_destinations(ranked, 2).collect()]
    assert top == [(2, 20), (1, 10)]


def test_top_routes_break_ties_by_zone(spark):
    # Made-up trips: four zone pairs with equal counts, NULL zones last.
    rows = [(pu, do, 10.0, 1.0, 0.0) for pu, do in [(5, 1), (None, 1), (3, 9), (3, 2)] for _ in range(2)]
    trips = spark.createDataFrame(
        rows, "pickup_location_id int, dropoff_location_id int, fare_amount double, trip_distance double, "
        "tip_amount double"
    )
    for partitions in (1, 3):
        top = reporting.top_routes(trips.repartition(partitions), top_n=3).collect()
        assert [(r.pickup_location_id, r.dropoff_location_id) for r in top] == [(3, 2), (3, 9), (5, 1)]
