"""The as-of join against a plain search, and the injury status of games that it gives."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rinkspark import jobs
from rinkspark.operators.asof import latest_before
from rinkspark.session import new_run_dir


def test_latest_before_matches_plain_search(spark):
    """Made-up rows: a key with most rows, null keys and times, equal times, and gaps of many months."""
    chance = random.Random(4)
    day = lambda: chance.choice([None] + [dt.date(2023, 9, 1) + dt.timedelta(days=chance.randrange(700)) for _ in range(30)])
    key = lambda: chance.choice([1, 1, 1, 1, 2, 3, 4, None])
    left = [(i, key(), day()) for i in range(600)]
    right = list({(k, d): (k, d, chance.choice(["a", "b", None]), i) for i, (k, d) in enumerate((key(), day()) for _ in range(150))}.values())
    joined = latest_before(spark.createDataFrame(left, "id int, k int, t date"),
                           spark.createDataFrame(right, "k int, t date, text string, number int"), ["k"], "t", ["text", "number"])
    expected = []
    for i, k, t in left:
        earlier = [r for r in right if k is not None and t and r[0] == k and r[1] and r[1] < t]
        last = max(earlier, key=lambda r: r[1], default=(None,) * 4)
        expected.append((i, k, t, last[2], last[3]))
    assert sorted(map(tuple, joined.collect())) == sorted(expected)


@pytest.fixture(scope="module")
def status(spark, data_root):
    return jobs.game_injury_status(spark, f"{data_root}/sf0.001").collect()


def test_every_appearance_has_a_status(spark, data_root, status):
    games = jobs.player_appearances(spark, f"{data_root}/sf0.001")
    keys = ["player_id", "season", "team_id", "game_id", "game_date", "played"]
    assert sorted(tuple(r)[:6] for r in status) == sorted(map(tuple, games.select(*keys).collect()))
    for r in status:
        assert r.status in ("listed", "cleared") if r.opened_on else r.status == "none" and r.injury_type is None
        assert r.opened_on is None or r.opened_on < r.game_date
    share = lambda played: sum(r.status == "listed" for r in status if r.played == played) / sum(r.played == played for r in status)
    assert share(False) > 5 * share(True)


def test_later_pages_change_no_earlier_game(spark, data_root, status):
    folder, cut = new_run_dir(spark, "cut-tables"), dt.date(2024, 1, 20)
    for name in ("schedule_docs", "game_logs", "team_rosters", "injury_pages"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "injury_pages":
            table = table.where(F.to_date("captured_at") < F.lit(cut))
        table.write.parquet(f"{folder}/{name}.parquet")
    early = jobs.game_injury_status(spark, folder).where(F.col("game_date") <= F.lit(cut)).collect()
    assert sorted(map(str, early)) == sorted(str(r) for r in status if r.game_date <= cut)
