"""Test weekly snapshots against hand-calculated results on synthetic data."""

from datetime import date

import pytest

from tests.made_up import append_raw_file, make_change, write_tables
from tests.support import SimulatedCrash, to_multiset, stop_after
from tierhouse.plans.clients.snapshots import gold_weekly_snapshots
from tierhouse.sources.tables import Table

HOURS_PER_WEEK = 7 * 24
LOOKUP = [
    ("Port", "Vest"),
    ("Port", None),
    ("Dale", "Vest"),
    ("Hill", "Ost"),
    ("Twin", "Vest"),
    ("Twin", "Ost"),
]
CLIENTS = [
    (1, "Port"),
    (1, "Port"),
    (1, "Hill"),
    (2, "Port"),
    (3, "Twin"),
    (None, "Port"),
]
FRANCHISES = [
    (1, "Vest"),
    (1, "Vest"),
    (2, "Vest"),
    (3, "Vest"),
    (None, "Ost"),
    (4, None),
]


def make_city_change(
    change_id: int, client_id: int, hour: int, city: str | None, batch_no: int = 5
) -> dict:
    return {**make_change(change_id, hour, None, batch_no, client_id), "city": city}


def collect_weekly_metrics(snapshots_df) -> dict[tuple[int, str], tuple]:
    """Return the total, gained and lost client counts, keyed by (week offset, country)."""
    return {
        ((row.week_start - date(2025, 1, 6)).days // 7, row.country): row[2:5]
        for row in snapshots_df.collect()
    }


def test_late_changes_restate_affected_and_subsequent_weeks(spark, tmp_path, open_lake):
    feed = [
        *[make_city_change(1, 1, 5, "Hill"), make_city_change(2, 1, 5, "Dale")],
        *[
            make_city_change(3, 2, 1, "Hill"),
            make_city_change(4, 2, 2, "Dale"),
            make_city_change(5, 2, 2 * HOURS_PER_WEEK, None),
        ],
        make_city_change(6, None, HOURS_PER_WEEK, "Port"),
        {**make_city_change(7, 3, 0, "Port"), "changed_at": None},
    ]
    tables = {
        "client_feed": feed * 2,
        "geo_lookup": [{"city": city, "country": country} for city, country in LOOKUP],
        "merge_clients": [{"client_id": id_, "city": city} for id_, city in CLIENTS],
        "sales_franchises": [
            {"franchiseid": id_, "country": country} for id_, country in FRANCHISES
        ],
    }
    data_dir = write_tables(tmp_path / "raw", tables)
    initial_df = gold_weekly_snapshots(spark, data_dir, open_lake())
    initial_metrics = {
        (0, "Vest"): (2, 0, 0),
        (0, "Ost"): (0, 0, 1),
        (2, "Vest"): (1, 0, 1),
        (2, "Ost"): (0, 0, 0),
    }
    assert collect_weekly_metrics(initial_df) == initial_metrics
    assert to_multiset(
        initial_df.select("nb_franchises", "clients_par_franchise")
    ) == to_multiset([(3, 0.67), (3, 0.33), *[(0, None)] * 2])

    append_raw_file(
        tmp_path / "raw",
        "client_feed",
        [
            make_city_change(8, 2, HOURS_PER_WEEK + 1, "Hill", 2),
            make_city_change(9, 9, -1, "Port", 2),
        ],
    )
    # Each attempt completes one more write before crashing: first the client weeks, then the flows.
    for _ in range(2):
        with stop_after(Table, "_write_files", calls=1), pytest.raises(SimulatedCrash):
            gold_weekly_snapshots(spark, data_dir, open_lake())
        assert (
            collect_weekly_metrics(open_lake().gold("weekly_client_snapshots").read())
            == initial_metrics
        )
    restated_metrics = collect_weekly_metrics(
        gold_weekly_snapshots(spark, data_dir, open_lake())
    )
    assert [restated_metrics[week, "Vest"] for week in range(-1, 3)] == [
        (3, 1, 0),
        (3, 0, 0),
        (2, 0, 1),
        (2, 0, 0),
    ]
    assert [restated_metrics[week, "Ost"] for week in range(-1, 3)] == [
        (1, 0, 0),
        (0, 0, 1),
        (1, 1, 0),
        (0, 0, 1),
    ]
    with stop_after(Table, "_write_files", calls=0):
        assert (
            collect_weekly_metrics(gold_weekly_snapshots(spark, data_dir, open_lake()))
            == restated_metrics
        )

    append_raw_file(
        tmp_path / "raw", "merge_clients", [{"client_id": 10, "city": "Hill"}]
    )
    append_raw_file(
        tmp_path / "raw", "sales_franchises", [{"franchiseid": 5, "country": "Nord"}]
    )
    final_metrics = collect_weekly_metrics(
        gold_weekly_snapshots(spark, data_dir, open_lake())
    )
    assert (len(final_metrics), final_metrics[2, "Ost"], final_metrics[2, "Nord"]) == (
        12,
        (1, 0, 1),
        (0, 0, 0),
    )
