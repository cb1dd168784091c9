"""The command line signals failed checks and gates through its exit code."""

from strata.__main__ import main
from strata.plans.queries import fresh_lake


def test_quality_exit_codes(spark, sf0001):
    lake = fresh_lake(spark, "cli")
    assert main(["full-refresh", "--source", sf0001, "--root", lake.root, "--year", "2024",
                 "--month", "1", "2", "3", "--min-rows", "1000", "--as-of", "2025-01-01 00:00:00"]) == 0
    assert main(["quality", "--root", lake.root, "--layer", "silver"]) == 0
    assert main(["quality", "--root", lake.root, "--layer", "bronze"]) == 1
    assert main(["quality", "--root", lake.root, "--layer", "bronze", "--min-rows", "1000"]) == 0


def test_failed_gate_exit_code(spark, sf0001):
    lake = fresh_lake(spark, "cli")
    assert main(["full-refresh", "--source", sf0001, "--root", lake.root, "--year", "2024", "--month", "1"]) == 1
