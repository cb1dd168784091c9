"""The schema report of the delivered files: present, missing and extra columns with their types."""

from strata.plans import queries


def test_schema_report_of_delivered_files(spark, sf0001):
    rows = {(r.source_file, r.column_name): (r.status, r.data_type)
            for r in queries.schema_contract(spark, sf0001).collect()}
    assert rows[("tripdata_2024_04", "congestion_surcharge")] == ("missing", None)
    assert rows[("tripdata_2024_04", "cbd_congestion_fee")] == ("extra", "double")
    assert rows[("tripdata_2024_03", "airport_fee")] == ("extra", "double")
    assert rows[("tripdata_2024_03", "passenger_count")] == ("present", "double")
    assert rows[("tripdata_2024_02_resent", "VendorID")] == ("present", "bigint")
    assert rows[("tripdata_2024_01", "tpep_pickup_datetime")] == ("present", "timestamp_ntz")
    missing = {f for (f, _), (status, _) in rows.items() if status == "missing"}
    assert missing == {"tripdata_2024_04"}
    per_file = {}
    for (f, _), (status, _) in rows.items():
        per_file.setdefault(f, []).append(status)
    assert all(s.count("present") + s.count("extra") == 19 for s in per_file.values())
