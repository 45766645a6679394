"""Reference SQL (DuckDB) for the injury jobs, used by the tests."""

from rinkspark.plans.sql_common import APPEARANCES, SKATERS, with_


def _decode(x: str) -> str:
    text = f"regexp_replace({x}, '<[^>]+>', '', 'g')"
    for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&apos;", "''"),
                    ("&nbsp;", " "), ("&amp;", "&")]:
        text = f"replace({text}, '{ent}', '{ch}')"
    return f"trim({text})"


def _cell(stat: str) -> str:
    return _decode(f"""regexp_extract(tr, '(?s)<t[hd][^>]*data-stat="{stat}"[^>]*>(.*?)</t[hd]>', 1)""")


_SNAPSHOTS = rf"""
tbl AS (SELECT capture_file, league_code, captured_at,
               regexp_extract(regexp_extract(html, '(?s)<table[^>]*\bid="injuries"[^>]*>(.*?)</table>', 1),
                              '(?s)<tbody[^>]*>(.*?)</tbody>', 1) AS body FROM injury_pages),
trs AS (SELECT capture_file, league_code, captured_at,
               unnest(regexp_extract_all(body, '(?s)<tr[^>]*>(.*?)</tr>', 0)) AS tr FROM tbl),
rows AS (
  SELECT capture_file, league_code, captured_at, CAST(captured_at AS DATE) AS snapshot_date,
         {_decode('''regexp_extract(tr, '<t[hd][^>]*data-stat="player"[^>]*\\bcsk="([^"]*)"', 1)''')} AS player_csk,
         {_cell('player')} AS player_name, {_cell('team_name')} AS team_id,
         CAST(try_strptime(regexp_replace({_cell('date_injury')}, '^\s*[A-Za-z]+,\s*', ''), '%b %-d, %Y') AS DATE)
           AS date_of_injury,
         {_cell('injury_type')} AS injury_type, {_cell('injury_note')} AS injury_note
  FROM trs
),
snaps AS (
  SELECT snapshot_date, player_csk, league_code, player_name, team_id, date_of_injury, injury_type, injury_note
  FROM rows WHERE player_csk <> ''
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, player_csk ORDER BY captured_at DESC, capture_file DESC) = 1
)"""

#: Snapshot rows, one per date and player.
INJURY_SNAPSHOTS_SQL = with_(_SNAPSHOTS) + "SELECT * FROM snaps"

#: Injury episodes over each league's capture dates.
SNAPSHOT_EPISODES_SQL = with_(_SNAPSHOTS) + """,
cap AS (SELECT league_code, d, row_number() OVER (PARTITION BY league_code ORDER BY d) AS idx
        FROM (SELECT DISTINCT league_code, CAST(captured_at AS DATE) AS d FROM injury_pages)),
l AS (SELECT DISTINCT s.league_code, s.player_csk, c.idx, c.d FROM snaps s
      JOIN cap c ON c.league_code = s.league_code AND c.d = s.snapshot_date),
r AS (SELECT *, idx - row_number() OVER (PARTITION BY league_code, player_csk ORDER BY idx) AS island FROM l),
runs AS (SELECT league_code, player_csk, min(d) AS opened_on, max(idx) AS last_idx, count(*) AS n
         FROM r GROUP BY league_code, player_csk, island)
SELECT runs.league_code, player_csk, opened_on, c.d AS closed_on, CAST(n AS INTEGER) AS n_snapshots
FROM runs LEFT JOIN cap c ON c.league_code = runs.league_code AND c.idx = runs.last_idx + 1
"""

#: Outside-list rows resolved to roster players.
LABEL_PLAYER_MATCH_SQL = """
WITH rows AS (SELECT DISTINCT * FROM missed_game_labels),
ids AS (SELECT DISTINCT player_id, season FROM team_rosters),
names AS (SELECT season, nm, count(DISTINCT player_id) AS n, min(player_id) AS only_id FROM (
            SELECT DISTINCT player_id, season,
                   trim(regexp_replace(lower(strip_accents(first_name || ' ' || last_name)), '\\s+', ' ', 'g')) AS nm
            FROM team_rosters) GROUP BY 1, 2)
SELECT r.PlayerId AS player_id, r.PlayerName AS player_name, r.Season AS season_text, r.TeamAbbrev AS team_abbrev,
       r.GamesMissed AS games_missed, r.InjuryType AS injury_type, r.Source AS source,
       CAST(substr(r.Season, 1, 4) AS INTEGER) AS season,
       CASE WHEN i.player_id IS NOT NULL THEN 'id' WHEN n.n = 1 THEN 'name' WHEN n.n > 1 THEN 'ambiguous' ELSE 'none' END AS method,
       CASE WHEN i.player_id IS NOT NULL THEN r.PlayerId WHEN n.n = 1 THEN n.only_id END AS resolved_player_id
FROM rows r
LEFT JOIN ids i ON i.player_id = r.PlayerId AND i.season = CAST(substr(r.Season, 1, 4) AS INTEGER)
LEFT JOIN names n ON n.season = CAST(substr(r.Season, 1, 4) AS INTEGER)
 AND n.nm = trim(regexp_replace(lower(strip_accents(r.PlayerName)), '\\s+', ' ', 'g'))
"""

_CONTROLS = APPEARANCES + """,
prior AS (
  SELECT e.episode_id, a.player_id, avg(a.toi_seconds) AS prior_toi
  FROM episodes e JOIN appearances a ON a.season = e.season AND a.played AND a.game_date < e.first_missed_date
  GROUP BY e.episode_id, a.player_id
),
ep AS (SELECT e.*, s.position, s.birth_date, p.prior_toi FROM episodes e
       JOIN skaters s ON s.player_id = e.player_id AND s.season = e.season AND s.team_id = e.team_id
       JOIN prior p ON p.episode_id = e.episode_id AND p.player_id = e.player_id),
cand AS (SELECT DISTINCT e.episode_id, s.player_id AS control_player_id,
                abs(datediff('day', e.birth_date, s.birth_date)) AS age_gap_days, abs(e.prior_toi - p.prior_toi) AS toi_gap_seconds
         FROM ep e JOIN skaters s ON s.season = e.season AND s.position = e.position AND s.player_id <> e.player_id
         JOIN prior p ON p.episode_id = e.episode_id AND p.player_id = s.player_id
         WHERE e.birth_date IS NOT NULL AND s.birth_date IS NOT NULL AND e.prior_toi IS NOT NULL AND p.prior_toi IS NOT NULL
           AND abs(datediff('day', e.birth_date, s.birth_date)) <= 730 AND abs(e.prior_toi - p.prior_toi) <= 60),
pairs AS (SELECT c.* FROM cand c JOIN episodes e USING (episode_id)
          WHERE NOT EXISTS (SELECT 1 FROM episodes o WHERE o.player_id = c.control_player_id AND o.season = e.season
                            AND o.first_game_no <= e.last_game_no + 3 AND o.last_game_no >= e.first_game_no - 3))"""

#: Matched control pairs.
MATCHED_CONTROLS_SQL = with_(_CONTROLS) + """
SELECT episode_id, control_player_id, CAST(min(age_gap_days) AS INTEGER) AS age_gap_days, min(toi_gap_seconds) AS toi_gap_seconds
FROM pairs GROUP BY 1, 2
"""

#: Control design check per season.
MATCHED_CONTROLS_SUMMARY_SQL = with_(_CONTROLS) + """,
k AS (SELECT episode_id, count(DISTINCT control_player_id) AS k FROM pairs GROUP BY 1)
SELECT e.season, count(*) AS n_episodes, count(k.k) AS n_matched, coalesce(sum(k.k), 0) * 1.0 / count(*) AS mean_controls,
       coalesce(sum(k.k), 0) * 1.0 / count(*) >= 1 AS meets_target
FROM episodes e LEFT JOIN k USING (episode_id) GROUP BY e.season
"""
