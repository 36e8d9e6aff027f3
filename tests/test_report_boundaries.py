"""Boundary tests for reports, using synthetic rows and hand-calculated expected results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from emberlake.queries import incidents, inputs, marts, quality, runs
from tests.support import make_feed_rows, rows_of, write_data_folder

TICK = timedelta(microseconds=1)


def june_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 6, day, hour)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        incident_rows = [
            {"id": str(i), **row} for i, row in enumerate(tables.get("incidents", []))
        ]
        return rows_of(
            query(
                spark,
                write_data_folder(tmp_path, **tables | {"incidents": incident_rows}),
            )
        )

    return run_query


def make_run_results(node_name: str, kind: str, *outcomes: dict) -> list[dict]:
    """Build one run result per outcome on consecutive days, with run IDs r1, r2, etc."""
    return [
        {
            "run_id": f"r{day}",
            "node_name": node_name,
            "kind": kind,
            "run_started_at": june_datetime(day),
            **outcome,
        }
        for day, outcome in enumerate(outcomes, start=1)
    ]


def test_peak_open_incidents_uses_half_open_intervals(run):
    intervals = [
        (june_datetime(1, 8), june_datetime(3, 9)),
        (june_datetime(1, 9), june_datetime(1, 10)),
        (june_datetime(1, 10), june_datetime(1, 11)),
    ]
    intervals += [
        (june_datetime(2, 5), june_datetime(2, 5)),
        (june_datetime(3, 9), june_datetime(3, 10)),
        (june_datetime(3, 9), june_datetime(3, 11)),
        (june_datetime(3, 1), june_datetime(3, 2)),
    ]
    rows = [
        {"battalion": "B01", "alarm_dttm": alarm, "close_dttm": close}
        for alarm, close in intervals
    ]
    assert run(
        incidents.peak_open_incidents, incidents=[*rows, rows[0] | {"battalion": None}]
    ) == [
        ("B01", date(2025, 6, 1), 2, june_datetime(1, 9)),
        ("B01", date(2025, 6, 3), 2, june_datetime(3, 1)),
    ]


def test_episode_continues_across_gap_of_exactly_one_day(run):
    calls = [
        ("1 elm\tst", june_datetime(1), "A"),
        (" 1  ELM ST\n", june_datetime(2), "B"),
        ("1 Elm St", june_datetime(2), None),
    ]
    calls += [
        ("1 Elm St", june_datetime(3) + TICK, "C"),
        ("1 Elm St", june_datetime(3, 1), "C"),
    ]
    calls += [
        ("é", june_datetime(1), "D"),
        ("É", june_datetime(1), "E"),
        (" ", june_datetime(1), "F"),
        (" ", june_datetime(1), "G"),
    ]
    rows = [
        dict(zip(("address", "alarm_dttm", "incident_number"), call)) for call in calls
    ]
    assert run(incidents.repeat_address_episodes, incidents=rows) == [
        ("1 ELM ST", june_datetime(1), june_datetime(2), 2, 3)
    ]


def test_diagonally_adjacent_cells_at_hotspot_threshold_are_clustered(run):
    points = ["POINT (-0.005 -0.0001)"] * 3 + [
        '{"type":"Point","coordinates":[0.004999,0]}'
    ] * 3
    points += ["POINT (0.015 0.015)"] * 3 + ["POINT (0.005 0.005)", "POINT (0.01 0.01)"]
    points += ["POINT (5 5)", "POINT (0 0)", "POINT (181 0)"]
    assert run(
        incidents.hotspot_clusters, incidents=[{"point": point} for point in points]
    ) == [
        (-1, -1, 3, -1, -1, 6),
        (0, 0, 3, -1, -1, 6),
        (3, 3, 3, 3, 3, 3),
    ]


def test_spike_must_exceed_three_times_prior_eight_week_mean(run):
    holiday = datetime(2024, 7, 4)
    counts = {
        "equal": [3, 2, 2, 2, 0, 0, 0, 0, 2],
        "above": [3, 2, 2, 2, 0, 0, 0, 0, 1, 2],
        "few": [2],
    }
    rows = [
        {"battalion": battalion, "incident_date": holiday - timedelta(weeks=weeks_ago)}
        for battalion, weekly_counts in counts.items()
        for weeks_ago, count in enumerate(weekly_counts)
        for _ in range(count)
    ]
    assert run(marts.daily_count_spikes, incidents=rows) == [
        ("above", holiday.date(), 3, 0.875, True)
    ]


def test_runtime_regression_must_exceed_twice_median_of_five_prior_builds(run):
    durations = [1.0, 2.0, 3.0, 4.0, 100.0, 0.0, float("nan"), 6.0, 10.0]
    results = make_run_results(
        "m", "model", *({"status": "success", "duration_seconds": s} for s in durations)
    )
    assert run(runs.runtime_regressions, run_results=results * 2) == [
        ("m", "r9", june_datetime(9), 10.0, 4.0, 2.5)
    ]


def test_failure_streak_ignores_skips_and_ends_on_warning(run):
    outcomes = [
        ("fail", 2),
        ("skipped", None),
        ("fail", 7),
        ("warn", 9),
        ("pass", 0),
        ("error", None),
    ]
    results = make_run_results(
        "t", "test", *({"status": s, "failures": n} for s, n in outcomes)
    )
    assert run(runs.check_failure_streaks, run_results=results * 2) == [
        ("t", "r1", june_datetime(1), 2, 7, june_datetime(4)),
        ("t", "r6", june_datetime(6), 1, None, None),
    ]


def test_critical_path_follows_only_dependencies_that_started_earlier(run):
    steps = [
        ("a", 1, 2.0),
        ("slow", 2, 5.0),
        ("quick", 2, 1.0),
        ("z", 3, 3.0),
        ("untimed", 4, 0.0),
    ]
    results = [
        make_run_results(
            node,
            "model",
            {
                "status": "error",
                "started_at": june_datetime(1, hour),
                "duration_seconds": seconds,
            },
        )[0]
        for node, hour, seconds in steps
    ]
    edges = [
        ("slow", "a"),
        ("quick", "a"),
        ("z", "slow"),
        ("z", "quick"),
        ("untimed", "z"),
    ]
    edges += [("quick", "slow"), ("a", "z"), ("z", "slow")]
    assert run(runs.run_critical_path, run_results=results * 2, model_edges=edges) == [
        ("r1", "a", 2.0, 10.0, 10.0),
        ("r1", "quick", 3.0, 6.0, 10.0),
        ("r1", "slow", 7.0, 10.0, 10.0),
        ("r1", "z", 10.0, 10.0, 10.0),
    ]


def test_paging_audit_stops_at_first_partial_page_and_uses_last_valid_retry(run):
    def make_page(*ids) -> str:
        return json.dumps([{"id": key} for key in ids])

    responses = [
        (1, 0, make_page("x")),
        (1, 0, make_page("a", "b")),
        (1, 0, "[{"),
        (1, 4, make_page("b")),
    ]
    responses += [
        (1, 6, make_page("a", "a")),
        (2, 2, make_page(None, None)),
        (3, 0, "[1]"),
        (4, 0, "[]"),
    ]
    pages = [
        (i, pull_id, offset, 2, june_datetime(1), body)
        for i, (pull_id, offset, body) in enumerate(responses)
    ]
    assert run(inputs.paging_audit, backfill_pages=pages) == [
        (1, 5, 1, True, 3, 1, 1),
        (2, 1, 0, False, 2, 0, 1),
        (3, 1, 1, False, 0, 0, 0),
        (4, 1, 0, True, 0, 0, 0),
    ]


def test_overlap_audit_compares_each_deduplicated_record_with_previous_version(run):
    def make_record(key: str, data_as_of: datetime) -> dict:
        return {"id": key, "data_as_of": data_as_of.isoformat()}

    stored_rows = [{"id": "a", "data_as_of": june_datetime(3)}, {"id": "b"}]
    batches = {
        date(2025, 6, 3): [
            make_record("a", june_datetime(4)),
            make_record("a", june_datetime(2)),
            *map(make_record, "bc", [june_datetime(2)] * 2),
        ],
        date(2025, 6, 4): [
            make_record("a", june_datetime(3)),
            make_record("c", june_datetime(2)),
            make_record("d", june_datetime(2) - TICK),
        ],
        date(2025, 6, 9): [make_record("a", june_datetime(3))],
    }
    assert run(
        quality.feed_overlap_audit,
        incidents=stored_rows,
        feed_records=make_feed_rows(batches),
    ) == [
        (date(2025, 6, 3), 1, 1, 0, 1, 1),
        (date(2025, 6, 4), 0, 1, 1, 0, 0),
        (date(2025, 6, 9), 0, 0, 0, 0, 0),
    ]


def test_reconciliation_compares_values_and_ignores_later_batches(run):
    stored_rows = [
        {"id": "same", "ems_units": Decimal(2), "point": "here"},
        {"id": "gone"},
        {"id": "differs"},
    ]
    batches = {
        date(2025, 6, 8): [{"id": "differs", "city": "a"}],
        date(2025, 6, 9): [{"id": "late"}],
    }
    export_rows = [
        {"id": "same", "ems_units": "9"},
        {"id": "same", "ems_units": " 2.0e0", "point": "there", "city": "N/A"},
        {"id": "same", "ems_units": "two"},
        {"id": "gone", "ems_units": "?"},
        {"id": "differs", "city": "A", "box": "1", "data_as_of": "06/08/2025"},
        {"id": "new", "data_as_of": "2025/06/01"},
    ]
    assert run(
        quality.snapshot_reconciliation,
        incidents=stored_rows,
        feed_records=make_feed_rows(batches),
        incident_export=[
            {"row_id": row_id, **row} for row_id, row in enumerate(export_rows)
        ],
    ) == [
        ("differs", "changed", "box,city", june_datetime(8), june_datetime(8)),
        ("gone", "only_stored", None, None, None),
        ("new", "only_export", None, None, june_datetime(1)),
    ]


def test_total_loss_is_exact_at_max_decimal_precision(spark, tmp_path):
    losses = [
        (Decimal("2e28"), Decimal("1e-9")),
        (Decimal("7e28"), None),
        (None, Decimal("-3e-9")),
    ]
    columns = ("incident_number", "estimated_property_loss", "estimated_contents_loss")
    rows = [dict(zip(columns, ("1", *pair))) for pair in losses] + [
        {"incident_number": "2"}
    ]
    rollup_df = incidents.incident_exposure_rollup(
        spark, write_data_folder(tmp_path, incidents=rows)
    )
    assert rows_of(rollup_df, "total_loss") == [
        (None,),
        (Decimal("89999999999999999999999999999.999999998"),),
    ]
