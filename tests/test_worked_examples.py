"""Test jobs against hand-calculated results on synthetic data with null groups, ties and an ID in two countries."""

from datetime import timedelta

import pytest

from tests.made_up import MONDAY, write_tables
from tests.support import to_multiset, run_concurrently
from tierhouse.jobs import JOBS

TUESDAY = MONDAY + timedelta(days=1)


def table(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


TABLES = {
    "sales_customers": table(
        "customerid city country continent",
        *[(1, "Port", "Orléa", "AF")] * 2,
        (2, "Port", "Orléa", "AF"),
        (1, "Port", "Vest", "AF"),
        (3, "Hill", "Vest", "EU"),
        (4, None, "Vest", None),
        (5, "Dune", " orle\u0301a", "af"),
        (6, "Dune", None, "AF"),
    ),
    "customer_updates": table(
        "customerid country continent", (3, "Orléa", "AF"), (7, "Orléa", "AS")
    ),
    "sales_franchises": table(
        "franchiseid city country size",
        (10, "Port", "Orléa", "S"),
        (11, "Port", "Orléa", "S"),
        (12, "Cove", "Orléa", None),
        (10, "Hill", "Vest", "L"),
        (None, "Port", "Vest", "S"),
        (13, "Cove", "Nord", "S"),
    ),
    "geo_lookup": table(
        "city country continent",
        *[("Port", "Orléa", "AF")] * 2,
        ("Hill", "Vest", "EU"),
        ("Hill", "Nord", "AS"),
        *[(None, "Vest", "AF")] * 2,
    ),
    "city_sales": table(
        "sale_id city continent amount batch_no",
        *[(1, "Port", "AF", 100, 1)] * 2,
        (1, "Port", "AF", 90, 2),
        (2, "Hill", "EU", None, 1),
        (2, "Hill", "EU", -5, 1),
        (3, "Hill", "AF", 7, 1),
    ),
    "client_feed": table(
        "change_id client_id city changed_at batch_no",
        (1, 1, "New", TUESDAY, 1),
        (2, 1, "Old", MONDAY, 2),
        (3, 2, "Same", TUESDAY, 1),
        (4, 2, "Same", MONDAY, 2),
        (6, 3, "Logged last", MONDAY, 1),
        (5, 3, None, MONDAY, 2),
        (7, None, "Nobody", TUESDAY, 1),
        (8, None, "Nobody else", MONDAY, 2),
    ),
}

EXPECTED = {
    "continent_clients_per_franchise": [
        ("AF", 2, 2, 3, 0.67),
        ("EU", 1, 1, 1, 1.0),
        (None, 1, 1, 1, 1.0),
    ],
    "kpi_by_franchise_size": [
        ("AF", "Orléa", "S", 2, 2, 1.0),
        ("AF", "Orléa", None, 2, 1, 2.0),
        *[(continent, "Vest", "L", 1, 1, 1.0) for continent in ("AF", "EU", None)],
        *[(continent, "Vest", "S", 1, 0, None) for continent in ("AF", "EU", None)],
    ],
    "kpi_by_city": [
        ("Orléa", "Port", 2, 2, 1.0),
        ("Vest", "Port", 1, 0, None),
        ("Vest", "Hill", 1, 1, 1.0),
    ],
    "kpi_normalized_spellings": [
        ("AF", "ORLÉA", 3, 3, 1.0),
        *[(continent, "VEST", 1, 1, 1.0) for continent in ("AF", "EU", None)],
    ],
    "kpi_country_coverage": [
        ("Orléa", "matched", 3, 3, 9),
        ("Vest", "matched", 3, 2, 6),
        (" orle\u0301a", "clients_only", 1, 0, 0),
        ("Nord", "franchises_only", 0, 1, 0),
        (None, "null_country", 1, 0, 0),
    ],
    "country_continent_conflicts": [("Vest", "AF", 1, True), ("Vest", "EU", 1, False)],
    "kpi_changes_after_upsert": [
        ("AF", "Orléa", "changed", 2, 3),
        ("AS", "Orléa", "added", None, 1),
        ("AF", "Vest", "unchanged", 1, 1),
        ("EU", "Vest", "removed", 1, None),
        (None, "Vest", "unchanged", 1, 1),
    ],
    "geo_lookup_conflicts": [("Port", 2, 1, 1, False, 3), ("Hill", 2, 2, 2, True, 3)],
    "geo_lookup_extend": [
        *(tuple(row.values()) for row in TABLES["geo_lookup"]),
        ("Port", "Vest", "AF"),
        ("Dune", " orle\u0301a", "af"),
    ],
    "country_sales_per_franchise": [
        ("Orléa", 3, 290, 3, 96.67),
        ("Vest", 2, -5, 1, -5.0),
    ],
    "feed_stale_overwrites": [(1, 2, 2, 1, 1), (3, 5, 2, 6, 1)],
    "sales_corrections_upsert": [
        (1, "Port", "AF", 90, None, 2),
        (2, "Hill", "EU", -5, None, 1),
        (3, "Hill", "AF", 7, None, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("raw"), TABLES)
    return run_concurrently(
        EXPECTED, lambda name: to_multiset(JOBS[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXPECTED[name])
