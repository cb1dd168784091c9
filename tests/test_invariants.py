"""Laws that hold for any input: every row is accounted for, and results ignore partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.trips import with_derived_columns
from strata.operators import reporting
from strata.operators.cleaning import REASON, classify, cleaning_audit, drop_duplicate_trips
from strata.operators.standardize import standardize
from tests.trip_rows import raw_frame

AS_OF = "2025-01-01 00:00:00"
BASE = dt.datetime(2024, 1, 1)

# Made-up trips: few vendors and pickup minutes so keys collide, with NULLs and bad values mixed in.
cents = st.one_of(st.none(), st.integers(min_value=-500, max_value=60000))
trips = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=40)),
        st.integers(min_value=-5, max_value=90),
        st.one_of(st.none(), st.integers(min_value=0, max_value=9)),
        cents,
        cents,
        st.sampled_from([0, 1, 2, 3, None]),
        st.integers(min_value=1, max_value=4),
    ),
    min_size=0,
    max_size=30,
)


def to_row(t):
    vendor, minute, length, passengers, fare, tip, payment, zone = t
    pickup = None if minute is None else BASE + dt.timedelta(days=minute % 3, minutes=minute)
    dropoff = None if pickup is None else pickup + dt.timedelta(minutes=length)
    fare_d = None if fare is None else fare / 100
    tip_d = None if tip is None else tip / 100
    total = None if fare is None else (fare + (tip or 0)) / 100
    return (vendor, pickup, dropoff, passengers, 2.5, 1, "N", zone, zone + 1, payment, fare_d, 0.0, 0.5, tip_d,
            0.0, 1.0, total, 2.5)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trips)
def test_every_row_is_kept_rejected_or_a_duplicate(spark, rows):
    df = standardize(raw_frame(spark, [to_row(t) for t in rows]))
    classified = classify(df, AS_OF)
    audit = cleaning_audit(classified).first()
    kept = drop_duplicate_trips(classified.where(F.col(REASON).isNull()).drop(REASON)).count()
    assert audit.bronze_rows == len(rows)
    assert audit.silver_rows == kept
    assert audit.bronze_rows == audit.silver_rows + audit.total_removed + audit.duplicates_removed


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trips)
def test_reporting_ignores_partitioning(spark, rows):
    df = standardize(raw_frame(spark, [to_row(t) for t in rows]))
    valid = classify(df, AS_OF).where(F.col(REASON).isNull()).drop(REASON)
    one = with_derived_columns(drop_duplicate_trips(valid.coalesce(1)), F.lit(BASE))
    many = with_derived_columns(drop_duplicate_trips(valid.repartition(5)), F.lit(BASE))
    for build in (reporting.daily_revenue, reporting.payment_analysis, reporting.distance_bands):
        assert [tuple(r) for r in build(one).collect()] == [tuple(r) for r in build(many).collect()]
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
