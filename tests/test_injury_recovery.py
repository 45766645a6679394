"""Recovery by injury type must agree with the episodes, their reports and their before-and-after rates."""

from collections import defaultdict

import pytest

from rinkspark import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovery_by_injury_type(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    types = {}
    for row in jobs.injury_snapshots(spark, tables).collect():
        types.setdefault(row.snapshot_date, []).append((row.injury_type or "").strip().lower() or "unknown")
    deltas = {r.episode_id: r.delta for r in jobs.pre_post_metrics(spark, tables).collect()}
    listed = jobs.injury_list_vs_absences(spark, tables).collect()
    found = {r.injury_type: r for r in jobs.reported_injury_recovery(spark, tables).collect()}
    assert sum(r.n_absences for r in found.values()) == len(listed) == len(deltas)
    unreported = [r for r in listed if not r.listed]
    row = found["unreported"]
    known = [deltas[r.episode_id] for r in unreported if deltas[r.episode_id] is not None]
    assert (row.n_absences, row.n_compared) == (len(unreported), len(known))
    assert row.mean_games_missed == pytest.approx(sum(r.n_games_missed for r in unreported) / len(unreported))
    assert row.mean_delta == pytest.approx(sum(known) / len(known))
    # A reported type is one that some snapshot of a matching report's first day gives.
    possible = defaultdict(int)
    for r in listed:
        for name in set(types.get(r.report_opened_on, [])):
            possible[name] += 1
    assert all(r.n_absences <= possible[name] for name, r in found.items() if name != "unreported")
