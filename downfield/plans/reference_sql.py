"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes the same table as the Spark job of the same name,
written independently (row_number instead of lag, joins instead of carried
columns) so that the two cross-check each other in tests. The SQL runs over
views named after the source tables.
"""

from __future__ import annotations

# Typed export plays: one row per (file_name, game_date, opponent, play_num),
# lowest line_no kept; n/a and empty text become NULL.
TYPED_PLAYS_CTE = r"""
typed_rows AS (
  SELECT
    row_id, line_no,
    NULLIF(NULLIF(NULLIF(file_name, 'n/a'), 'N/A'), '') AS file_name,
    NULLIF(NULLIF(NULLIF(game_date, 'n/a'), 'N/A'), '') AS game_date_raw,
    CAST(try_strptime(NULLIF(NULLIF(NULLIF(game_date, 'n/a'), 'N/A'), ''), '%m/%d/%Y') AS DATE) AS game_date,
    NULLIF(NULLIF(NULLIF(opponent, 'n/a'), 'N/A'), '') AS opponent,
    play_num,
    NULLIF(NULLIF(NULLIF(team, 'n/a'), 'N/A'), '') AS team,
    NULLIF(NULLIF(NULLIF(team_code, 'n/a'), 'N/A'), '') AS team_code,
    season,
    NULLIF(NULLIF(NULLIF(side, 'n/a'), 'N/A'), '') AS side_raw,
    quarter,
    NULLIF(NULLIF(NULLIF(clock, 'n/a'), 'N/A'), '') AS clock,
    CASE series_start WHEN 'YES' THEN TRUE WHEN 'NO' THEN FALSE END AS series_start,
    down AS down_raw,
    NULLIF(NULLIF(NULLIF(regexp_replace(to_gain, '^\s+|\s+$', '', 'g'), 'n/a'), 'N/A'), '') AS to_gain_raw,
    pos,
    NULLIF(NULLIF(NULLIF(play_type, 'n/a'), 'N/A'), '') AS play_type,
    gain,
    NULLIF(NULLIF(NULLIF(player, 'n/a'), 'N/A'), '') AS player,
    NULLIF(NULLIF(NULLIF(passer, 'n/a'), 'N/A'), '') AS passer,
    NULLIF(NULLIF(NULLIF(regexp_replace(detail, '\s+$', ''), 'n/a'), 'N/A'), '') AS detail
  FROM play_exports
),
typed_all AS (
  SELECT *,
    COALESCE(upper(to_gain_raw) = 'GOAL', FALSE) AS goal_literal,
    CASE WHEN upper(to_gain_raw) = 'GOAL' THEN abs(pos) ELSE TRY_CAST(to_gain_raw AS INTEGER) END AS to_gain_n,
    CASE WHEN side_raw IN ('OFFENSE', 'DEFENSE') THEN side_raw END AS side,
    CASE WHEN down_raw BETWEEN 1 AND 4 THEN down_raw END AS down,
    CASE
      WHEN game_date_raw IS NOT NULL AND game_date IS NULL THEN 'game_date'
      WHEN down_raw IS NOT NULL AND NOT (down_raw BETWEEN 1 AND 4) THEN 'down'
      WHEN to_gain_raw IS NOT NULL AND upper(to_gain_raw) <> 'GOAL'
           AND TRY_CAST(to_gain_raw AS INTEGER) IS NULL THEN 'to_gain'
      WHEN side_raw IS NOT NULL AND side_raw NOT IN ('OFFENSE', 'DEFENSE') THEN 'side'
    END AS parse_error,
    row_number() OVER (PARTITION BY file_name, game_date, opponent, play_num
                       ORDER BY line_no, row_id) AS copy_rank
  FROM typed_rows
),
typed AS (SELECT * FROM typed_all WHERE copy_rank = 1)
"""

GRADED_PLAYS_CTE = TYPED_PLAYS_CTE + r""",
flagged AS (
  SELECT *,
    COALESCE(play_type = 'PENALTY ' || team_code, FALSE) AS own_pen,
    COALESCE(play_type = 'PENALTY OPP', FALSE) AS opp_pen,
    COALESCE(play_type = 'OTHER', FALSE) AS is_other,
    COALESCE(upper(detail) LIKE '%NO PLAY%', FALSE) AS no_play,
    COALESCE(gain, 0) AS gain0
  FROM typed
),
with_last AS (
  SELECT *,
    COALESCE(last_value(CASE WHEN down = 1 AND NOT own_pen AND NOT opp_pen AND NOT is_other
                                  AND NOT no_play AND NOT goal_literal THEN gain0 END IGNORE NULLS)
             OVER (PARTITION BY file_name, game_date, opponent ORDER BY play_num
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS last_gain
  FROM flagged
),
with_success AS (
  SELECT *,
    CASE WHEN down = 1 THEN gain0 >= 5
         WHEN down = 2 THEN 2 * gain0 >= last_gain
         WHEN down IN (3, 4) THEN gain0 >= to_gain_n END AS success
  FROM with_last
),
graded AS (
  SELECT *,
    CASE WHEN own_pen THEN 'L'
         WHEN opp_pen THEN 'W'
         WHEN is_other OR no_play OR down IS NULL THEN NULL
         WHEN success IS NULL THEN NULL
         WHEN side = 'OFFENSE' THEN CASE WHEN success THEN 'W' ELSE 'L' END
         WHEN side = 'DEFENSE' THEN CASE WHEN success THEN 'L' ELSE 'W' END
    END AS grade
  FROM with_success
)
"""

TYPED_PLAY_EXPORTS_SQL = "WITH " + TYPED_PLAYS_CTE + """
SELECT file_name, game_date, opponent, play_num, team, team_code, season, side, quarter, clock,
       series_start, down, to_gain_n, goal_literal, pos, play_type, gain, player, passer, detail,
       parse_error
FROM typed
"""

GRADE_EXPORTED_PLAYS_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT file_name, game_date, opponent, play_num, team, season, side, down, gain,
       CAST(last_gain AS INTEGER) AS last_gain, grade
FROM graded
"""

OUTCOME_COUNTS_BY_DOWN_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, season, side, down, grade, CAST(count(*) AS BIGINT) AS n_plays
FROM graded GROUP BY team, season, side, down, grade
"""

DEFENSE_OUTCOMES_BY_OPPONENT_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, opponent, down, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE grade = 'W') AS BIGINT) AS n_won,
       CAST(count(*) FILTER (WHERE grade = 'L') AS BIGINT) AS n_lost
FROM graded WHERE side = 'DEFENSE' GROUP BY team, opponent, down
"""

RED_ZONE_OUTCOMES_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, season, side, grade, CAST(count(*) AS BIGINT) AS n_plays
FROM graded
WHERE (side = 'OFFENSE' AND pos BETWEEN 1 AND 20) OR (side = 'DEFENSE' AND pos BETWEEN -20 AND -1)
GROUP BY team, season, side, grade
"""

WIN_RATE_BY_QUARTER_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, season, side, quarter, CAST(count(*) AS BIGINT) AS n_graded,
       CAST(count(*) FILTER (WHERE grade = 'W') AS BIGINT) AS n_won,
       CAST(count(*) FILTER (WHERE grade = 'W') AS DOUBLE) / count(*) AS win_share
FROM graded WHERE grade IN ('W', 'L') GROUP BY team, season, side, quarter
"""

SERIES_START_OUTCOMES_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, side, series_start, grade, CAST(count(*) AS BIGINT) AS n_plays
FROM graded GROUP BY team, side, series_start, grade
"""

PLAY_TYPE_TENDENCIES_SQL = "WITH " + TYPED_PLAYS_CTE + """
SELECT team, side, down,
       CASE WHEN to_gain_n BETWEEN 1 AND 3 THEN 'short' WHEN to_gain_n BETWEEN 4 AND 7 THEN 'medium'
            WHEN to_gain_n >= 8 THEN 'long' END AS band,
       CASE WHEN play_type = 'PENALTY ' || team_code OR play_type = 'PENALTY OPP' THEN 'PENALTY'
            ELSE play_type END AS kind,
       CAST(count(*) AS BIGINT) AS n_plays, CAST(COALESCE(sum(gain), 0) AS BIGINT) AS total_gain
FROM typed GROUP BY ALL
"""

FOURTH_DOWN_OUTCOMES_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, season, side, play_type, grade, CAST(count(*) AS BIGINT) AS n_plays
FROM graded WHERE down = 4 GROUP BY team, season, side, play_type, grade
"""

PENALTY_SUMMARY_SQL = "WITH " + TYPED_PLAYS_CTE + """
SELECT team, game_date, opponent, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE play_type = 'PENALTY ' || team_code) AS BIGINT) AS own_penalties,
       CAST(count(*) FILTER (WHERE play_type = 'PENALTY OPP') AS BIGINT) AS opp_penalties
FROM typed GROUP BY team, game_date, opponent
"""

PLAYER_PLAY_COUNTS_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, season, regexp_replace(player, '^\\s+|\\s+$', '', 'g') AS player,
       CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE play_type = 'RUN') AS BIGINT) AS n_runs,
       CAST(count(*) FILTER (WHERE play_type = 'PASS') AS BIGINT) AS n_passes,
       CAST(sum(gain0) AS BIGINT) AS total_gain,
       CAST(count(*) FILTER (WHERE grade = 'W') AS BIGINT) AS n_won
FROM graded WHERE side = 'OFFENSE' AND player IS NOT NULL GROUP BY ALL
"""

PASSER_PLAY_COUNTS_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, season, regexp_replace(passer, '^\\s+|\\s+$', '', 'g') AS passer,
       CAST(count(*) AS BIGINT) AS n_passes, CAST(sum(gain0) AS BIGINT) AS total_gain,
       CAST(count(*) FILTER (WHERE grade = 'W') AS BIGINT) AS n_won,
       CAST(count(*) FILTER (WHERE grade = 'L') AS BIGINT) AS n_lost
FROM graded WHERE side = 'OFFENSE' AND play_type = 'PASS' AND passer IS NOT NULL GROUP BY ALL
"""

TEAM_SEASON_SUMMARY_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, season, side, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE grade = 'W') AS BIGINT) AS n_won,
       CAST(count(*) FILTER (WHERE grade = 'L') AS BIGINT) AS n_lost,
       CAST(count(*) FILTER (WHERE grade IS NULL) AS BIGINT) AS n_ungraded,
       CAST(sum(gain0) AS BIGINT) AS total_gain
FROM graded GROUP BY team, season, side
"""

THIRD_DOWN_SUCCESS_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, side,
       CASE WHEN to_gain_n BETWEEN 1 AND 3 THEN 'short' WHEN to_gain_n BETWEEN 4 AND 7 THEN 'medium'
            WHEN to_gain_n >= 8 THEN 'long' END AS band,
       CAST(count(*) AS BIGINT) AS n_graded,
       CAST(count(*) FILTER (WHERE grade = 'W') AS BIGINT) AS n_won,
       CAST(count(*) FILTER (WHERE grade = 'W') AS DOUBLE) / count(*) AS win_share
FROM graded WHERE down = 3 AND grade IN ('W', 'L') GROUP BY ALL
"""

GAME_PLAY_COUNTS_SQL = "WITH " + TYPED_PLAYS_CTE + """
, per_game AS (
  SELECT file_name, game_date, opponent, CAST(count(*) AS BIGINT) AS n_rows FROM typed_all
  GROUP BY file_name, game_date, opponent
)
SELECT t.file_name, t.game_date, t.opponent, any_value(t.team) AS team,
       CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE side = 'OFFENSE') AS BIGINT) AS n_offense,
       CAST(count(*) FILTER (WHERE side = 'DEFENSE') AS BIGINT) AS n_defense,
       CAST(count(*) FILTER (WHERE series_start) AS BIGINT) AS n_series,
       max(play_num) AS max_play_num,
       CAST(any_value(g.n_rows) AS DOUBLE) / count(*) AS n_copies
FROM typed t JOIN per_game g
  ON t.file_name IS NOT DISTINCT FROM g.file_name AND t.game_date IS NOT DISTINCT FROM g.game_date
 AND t.opponent IS NOT DISTINCT FROM g.opponent
GROUP BY t.file_name, t.game_date, t.opponent
"""

SEASON_PLAY_NUMBERS_SQL = "WITH " + TYPED_PLAYS_CTE + """
SELECT team, season, game_date, opponent, play_num, file_name,
       CAST(row_number() OVER (PARTITION BY team, season
            ORDER BY game_date ASC NULLS FIRST, opponent ASC NULLS FIRST, play_num, file_name) - 1
            AS BIGINT) AS season_play_num
FROM typed
"""

GRADE_TOTALS_RANKED_SQL = "WITH " + GRADED_PLAYS_CTE + """
, totals AS (SELECT team, grade, CAST(count(*) AS BIGINT) AS n_plays FROM graded GROUP BY team, grade)
SELECT team, grade, n_plays,
       CAST(dense_rank() OVER (PARTITION BY team ORDER BY n_plays DESC, grade ASC NULLS LAST) AS INTEGER)
         AS grade_rank
FROM totals
"""

SITUATIONAL_OUTCOME_COUNTS_SQL = "WITH " + GRADED_PLAYS_CTE + """
, kept AS (SELECT * FROM graded WHERE gain BETWEEN -22 AND 89 OR gain IS NULL),
groups AS (
  SELECT team, grade, side, down, CAST(count(play_num) AS BIGINT) AS n_plays,
    CASE WHEN count(opponent) = 0 THEN NULL
         WHEN count(DISTINCT opponent) = 1 AND count(opponent) = count(*) THEN CAST(min(opponent) AS VARCHAR)
         ELSE '*' END AS opponent_attr,
    CASE WHEN count(season) = 0 THEN NULL
         WHEN count(DISTINCT season) = 1 AND count(season) = count(*) THEN CAST(min(season) AS VARCHAR)
         ELSE '*' END AS season_attr,
    CASE WHEN count(to_gain_n) = 0 THEN NULL
         WHEN count(DISTINCT to_gain_n) = 1 AND count(to_gain_n) = count(*) THEN CAST(min(to_gain_n) AS VARCHAR)
         ELSE '*' END AS to_gain_attr
  FROM kept GROUP BY team, grade, side, down
),
grade_totals AS (SELECT team, grade, sum(n_plays) AS total FROM groups GROUP BY team, grade),
ranks AS (
  SELECT team, grade,
    CAST(dense_rank() OVER (PARTITION BY team ORDER BY total DESC, grade ASC NULLS LAST) AS INTEGER) AS grade_rank
  FROM grade_totals
)
SELECT g.team, g.grade, g.side, g.down, g.n_plays, g.opponent_attr, g.season_attr, g.to_gain_attr,
       r.grade_rank
FROM groups g JOIN ranks r ON g.team IS NOT DISTINCT FROM r.team AND g.grade IS NOT DISTINCT FROM r.grade
"""

SITUATIONAL_DETAIL_DRILLDOWN_SQL = "WITH " + GRADED_PLAYS_CTE + """
SELECT team, opponent, grade, detail, CAST(count(play_num) AS BIGINT) AS n_plays
FROM graded
WHERE side = 'DEFENSE' AND down = 3 AND (gain BETWEEN -22 AND 89 OR gain IS NULL)
GROUP BY team, opponent, grade, detail
"""

FILTER_DOMAINS_SQL = "WITH " + GRADED_PLAYS_CTE + """
, members AS (
  SELECT team, 'down' AS column_name, CAST(down AS VARCHAR) AS value FROM graded
  UNION ALL SELECT team, 'side', side FROM graded
  UNION ALL SELECT team, 'opponent', opponent FROM graded
  UNION ALL SELECT team, 'play_type', play_type FROM graded
  UNION ALL SELECT team, 'series_start', CASE WHEN series_start THEN 'true'
                                              WHEN NOT series_start THEN 'false' END FROM graded
  UNION ALL SELECT team, 'quarter', CAST(quarter AS VARCHAR) FROM graded
  UNION ALL SELECT team, 'grade', grade FROM graded
  UNION ALL SELECT team, 'season', CAST(season AS VARCHAR) FROM graded
)
SELECT DISTINCT team, column_name, value, CAST(NULL AS INTEGER) AS lo, CAST(NULL AS INTEGER) AS hi
FROM members
UNION ALL
SELECT team, 'gain', NULL, min(gain), max(gain) FROM graded GROUP BY team
UNION ALL
SELECT team, 'pos', NULL, min(pos), max(pos) FROM graded GROUP BY team
UNION ALL
SELECT team, 'to_gain_n', NULL, min(to_gain_n), max(to_gain_n) FROM graded GROUP BY team
"""

RELEVANT_FILTER_VALUES_SQL = "WITH " + GRADED_PLAYS_CTE + """
, looked_at AS (
  SELECT *, COALESCE(season = max(season) OVER (PARTITION BY team), FALSE) AS in_season,
         COALESCE(side = 'DEFENSE', FALSE) AS on_side, COALESCE(down = 3, FALSE) AS on_down
  FROM graded
),
cells AS (
  SELECT team, 'down' AS column_name, CAST(down AS VARCHAR) AS value, in_season AND on_side AS shown, gain FROM looked_at
  UNION ALL SELECT team, 'side', side, in_season AND on_down, gain FROM looked_at
  UNION ALL SELECT team, 'opponent', opponent, in_season AND on_side AND on_down, gain FROM looked_at
  UNION ALL SELECT team, 'play_type', play_type, in_season AND on_side AND on_down, gain FROM looked_at
  UNION ALL SELECT team, 'series_start', CASE WHEN series_start THEN 'true' WHEN NOT series_start THEN 'false' END,
                   in_season AND on_side AND on_down, gain FROM looked_at
  UNION ALL SELECT team, 'quarter', CAST(quarter AS VARCHAR), in_season AND on_side AND on_down, gain FROM looked_at
  UNION ALL SELECT team, 'grade', grade, in_season AND on_side AND on_down, gain FROM looked_at
  UNION ALL SELECT team, 'season', CAST(season AS VARCHAR), on_side AND on_down, gain FROM looked_at
)
SELECT team, column_name, value,
       CAST(count(*) FILTER (WHERE shown AND (gain BETWEEN -22 AND 89 OR gain IS NULL)) AS BIGINT) AS n_plays
FROM cells GROUP BY team, column_name, value
HAVING n_plays > 0 OR column_name <> 'opponent'
"""

SAVED_VIEW_OUTCOME_COUNTS_SQL = "WITH " + GRADED_PLAYS_CTE + """
, views(view_id, by_opponent, lo, hi) AS (VALUES
  (1, TRUE, -22, 89), (2, TRUE, -6, 11), (3, TRUE, -22, 51), (4, TRUE, -22, 89), (5, FALSE, -22, 51), (6, FALSE, -22, 85),
  (7, FALSE, -22, 87), (8, FALSE, -22, 72), (9, FALSE, -22, 76), (10, FALSE, -22, 89), (11, FALSE, -22, 89), (12, FALSE, -22, 76)),
kept AS (
  SELECT view_id, team, CASE WHEN by_opponent THEN opponent END AS opponent, grade, side, down, play_num, season, to_gain_n
  FROM graded JOIN views ON gain BETWEEN lo AND hi OR gain IS NULL
),
groups AS (
  SELECT view_id, team, opponent, grade, side, down, CAST(count(play_num) AS BIGINT) AS n_plays,
    CASE WHEN count(season) = 0 THEN NULL
         WHEN count(DISTINCT season) = 1 AND count(season) = count(*) THEN CAST(min(season) AS VARCHAR)
         ELSE '*' END AS season_attr,
    CASE WHEN count(to_gain_n) = 0 THEN NULL
         WHEN count(DISTINCT to_gain_n) = 1 AND count(to_gain_n) = count(*) THEN CAST(min(to_gain_n) AS VARCHAR)
         ELSE '*' END AS to_gain_attr
  FROM kept GROUP BY ALL
),
totals AS (SELECT *, sum(n_plays) OVER (PARTITION BY view_id, team, opponent, grade) AS total FROM groups)
SELECT view_id, team, opponent, grade, side, down, n_plays, season_attr, to_gain_attr,
       CAST(dense_rank() OVER (PARTITION BY view_id, team, opponent ORDER BY total DESC, grade ASC NULLS LAST) AS INTEGER) AS grade_rank
FROM totals
"""

PLAYER_SEASON_LINES_SQL = "WITH " + GRADED_PLAYS_CTE + r"""
, plays AS (
  SELECT row_id, team, season, play_type, gain0, grade, upper(detail) AS d FROM graded
  WHERE side = 'OFFENSE' AND play_type IN ('RUN', 'PASS') AND detail IS NOT NULL AND NOT starts_with(upper(detail), 'PENALTY')
),
roles AS (
  SELECT *, 'run' AS role, split_part(d, ' RUSH ', 1) AS named FROM plays WHERE play_type = 'RUN' AND contains(d, ' RUSH ')
  UNION ALL SELECT *, 'sacked', split_part(d, ' SACKED ', 1) FROM plays WHERE play_type = 'PASS' AND contains(d, ' SACKED ')
  UNION ALL SELECT *, 'pass', split_part(d, ' PASS ', 1) FROM plays
  WHERE play_type = 'PASS' AND NOT contains(d, ' SACKED ') AND contains(d, ' PASS ')
  UNION ALL SELECT *, 'target', split_part(substr(d, instr(d, ' TO ') + 4), ' FOR ', 1) FROM plays
  WHERE play_type = 'PASS' AND NOT contains(d, ' SACKED ') AND contains(d, ' TO ') AND NOT contains(d, 'INTERCEPTED')
),
players AS (
  SELECT *, regexp_replace(trim(regexp_replace(CASE WHEN contains(named, ',')
      THEN split_part(named, ',', 1) || ', ' || regexp_extract(substr(named, instr(named, ',') + 1), '^\s*(\S*)', 1)
      ELSE named END, '\s+', ' ', 'g')), '[., ]+$', '') AS player
  FROM roles
)
SELECT team, season, player,
       count(*) FILTER (WHERE role = 'run') AS n_runs, CAST(COALESCE(sum(gain0) FILTER (WHERE role = 'run'), 0) AS BIGINT) AS run_yards,
       count(*) FILTER (WHERE role = 'sacked') AS n_sacked, CAST(COALESCE(sum(gain0) FILTER (WHERE role = 'sacked'), 0) AS BIGINT) AS sack_yards,
       count(*) FILTER (WHERE role = 'pass') AS n_passes, CAST(COALESCE(sum(gain0) FILTER (WHERE role = 'pass'), 0) AS BIGINT) AS pass_yards,
       count(*) FILTER (WHERE role = 'target') AS n_targets, CAST(COALESCE(sum(gain0) FILTER (WHERE role = 'target'), 0) AS BIGINT) AS target_yards,
       count(DISTINCT row_id) FILTER (WHERE grade = 'W') AS n_won
FROM players WHERE player <> '' GROUP BY team, season, player
"""

PREGAME_OPPONENT_SCOUTING_SQL = "WITH " + GRADED_PLAYS_CTE + """
, best AS (
  SELECT *, max(file_name) OVER (PARTITION BY team, game_date, opponent) AS best_file FROM typed_all
),
merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_date, opponent, play_num ORDER BY line_no DESC, row_id DESC) AS rk
    FROM best WHERE file_name = best_file) WHERE rk = 1
),
plays AS (
  SELECT m.team, m.season, m.game_date, m.opponent, m.side, m.down, m.play_type, g.grade
  FROM merged m LEFT JOIN graded g
    ON m.file_name IS NOT DISTINCT FROM g.file_name AND m.game_date IS NOT DISTINCT FROM g.game_date
   AND m.opponent IS NOT DISTINCT FROM g.opponent AND m.play_num = g.play_num
),
games AS (SELECT DISTINCT team, season, game_date, opponent FROM plays)
SELECT g.team, g.season, g.game_date, g.opponent, p.side, p.down, p.grade, count(p.team) AS n_plays,
       count(*) FILTER (WHERE p.play_type = 'RUN') AS n_runs, count(*) FILTER (WHERE p.play_type = 'PASS') AS n_passes
FROM games g LEFT JOIN plays p ON p.team = g.opponent AND p.season = g.season AND p.game_date < g.game_date
GROUP BY ALL
"""

# Typed drives: block files hold offense only, so a missing side means OFFENSE.
TYPED_DRIVES_CTE = r"""
drives AS (
  SELECT row_id, file_name, line_no, layout, team,
    CAST(try_strptime(game_date, '%m/%d/%Y') AS DATE) AS game_date,
    opponent, quarter, clock, COALESCE(side, 'OFFENSE') AS side, pos, points, n_plays, first_downs,
    CASE lower(fourth_attempted) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS fourth_attempted,
    CASE lower(fourth_converted) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS fourth_converted
  FROM drive_exports
)
"""

# The seven drive counters; unknown points count as scoring.
COUNTERS = """
  CAST(count(*) AS BIGINT) AS n_drives,
  CAST(count(*) FILTER (WHERE COALESCE(points <> 0, TRUE)) AS BIGINT) AS n_scoring,
  CAST((2000 * count(*) FILTER (WHERE COALESCE(points <> 0, TRUE)) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10.0 AS scoring_pct,
  CAST(count(*) FILTER (WHERE first_downs >= 2) AS BIGINT) AS n_sustained,
  CAST(count(*) FILTER (WHERE first_downs >= 2 AND COALESCE(points <> 0, TRUE)) AS BIGINT)
    AS n_sustained_scoring,
  CAST(count(*) FILTER (WHERE fourth_attempted) AS BIGINT) AS n_fourth_attempted,
  CAST(count(*) FILTER (WHERE fourth_attempted AND fourth_converted) AS BIGINT) AS n_fourth_converted,
  CAST(count(*) FILTER (WHERE fourth_attempted AND COALESCE(points <> 0, TRUE)) AS BIGINT)
    AS n_fourth_attempted_scoring"""

TYPED_DRIVE_EXPORTS_SQL = "WITH " + TYPED_DRIVES_CTE + """
SELECT row_id, file_name, line_no, layout, team, game_date, opponent, quarter, clock, side, pos,
       points, n_plays, first_downs, fourth_attempted, fourth_converted
FROM drives
"""

DRIVE_REPORT_DEFENSE_SQL = "WITH " + TYPED_DRIVES_CTE + """
SELECT team, opponent, """ + COUNTERS + """
FROM drives WHERE side = 'DEFENSE' GROUP BY team, opponent
"""

DRIVE_SUMMARY_BY_GAME_SQL = "WITH " + TYPED_DRIVES_CTE + """
SELECT file_name, team, opponent, game_date, """ + COUNTERS + """
FROM drives WHERE side = 'OFFENSE' GROUP BY file_name, team, opponent, game_date
"""

SCORING_BY_START_POSITION_SQL = "WITH " + TYPED_DRIVES_CTE + """
SELECT team,
       CASE WHEN pos BETWEEN -50 AND -21 THEN 'own_deep' WHEN pos BETWEEN -20 AND 0 THEN 'own'
            WHEN pos BETWEEN 1 AND 50 THEN 'opp' END AS band,
       CAST(count(*) AS BIGINT) AS n_drives,
       CAST(count(*) FILTER (WHERE points <> 0) AS BIGINT) AS n_scoring,
       CAST(COALESCE(sum(points), 0) AS BIGINT) AS points_total
FROM drives WHERE side = 'OFFENSE' GROUP BY ALL
"""

DRIVE_OUTCOMES_BY_QUARTER_SQL = "WITH " + TYPED_DRIVES_CTE + """
SELECT team, quarter, CAST(count(*) AS BIGINT) AS n_drives,
       CAST(count(*) FILTER (WHERE points = 6) AS BIGINT) AS n_touchdowns,
       CAST(count(*) FILTER (WHERE points = 3) AS BIGINT) AS n_field_goals,
       CAST(count(*) FILTER (WHERE points = 0) AS BIGINT) AS n_empty,
       CAST(COALESCE(sum(n_plays), 0) AS BIGINT) AS total_plays
FROM drives WHERE side = 'OFFENSE' GROUP BY team, quarter
"""

OPPONENTS_IN_ORDER_SQL = """
WITH firsts AS (
  SELECT team, opponent, arg_min(file_name, (file_name, line_no)) AS first_file,
         arg_min(line_no, (file_name, line_no)) AS first_line, CAST(count(*) AS BIGINT) AS n_rows
  FROM drive_exports GROUP BY team, opponent
)
SELECT team, opponent, first_file, first_line,
       CAST(dense_rank() OVER (PARTITION BY team ORDER BY first_file, first_line) AS INTEGER) AS first_seen,
       n_rows
FROM firsts
"""

DRIVE_REPORT_BY_OPPONENT_SQL = "WITH " + TYPED_DRIVES_CTE + """
, counted AS (
  SELECT team, opponent, min(file_name) AS _f,
         arg_min(line_no, (file_name, line_no)) AS _l, """ + COUNTERS + """
  FROM drives WHERE side = 'OFFENSE' GROUP BY team, opponent
)
SELECT team, opponent,
       CAST(dense_rank() OVER (PARTITION BY team ORDER BY _f, _l) AS INTEGER) AS first_seen,
       n_drives, n_scoring, scoring_pct, n_sustained, n_sustained_scoring, n_fourth_attempted,
       n_fourth_converted, n_fourth_attempted_scoring,
       'OPPONENT: ' || opponent || chr(10) || chr(10)
       || n_drives || ' total offensive drives' || chr(10)
       || n_scoring || ' drives resulting in points' || chr(10)
       || printf('%.1f', scoring_pct) || '%' || chr(10) || chr(10)
       || n_sustained || '/' || n_drives || ' drives had two consecutive first downs' || chr(10)
       || 'Of these, ' || n_sustained_scoring || '/' || n_sustained
       || ' drives resulted in points off of two consecutive first downs' || chr(10) || chr(10)
       || n_fourth_converted || '/' || n_fourth_attempted || ' on fourth down conversions' || chr(10)
       || n_fourth_attempted_scoring || ' converted fourth down(s) resulting in points' AS report
FROM counted
"""

MERGE_EXPORTED_GAMES_SQL = "WITH " + TYPED_PLAYS_CTE + """
, best AS (
  SELECT *, max(file_name) OVER (PARTITION BY team, game_date, opponent) AS best_file FROM typed_rows_all
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team, game_date, opponent, play_num
                               ORDER BY line_no DESC, row_id DESC) AS rk
  FROM best WHERE file_name = best_file
)
SELECT team, season, game_date, opponent, play_num, file_name, side, down, to_gain_n, pos, play_type,
       gain, detail
FROM ranked WHERE rk = 1
""".replace("typed_rows_all", "typed_all")

EXPORT_GRADED_PLAYS_CSV_SQL = "WITH " + GRADED_PLAYS_CTE + """
, best AS (
  SELECT *, max(file_name) OVER (PARTITION BY team, game_date, opponent) AS best_file FROM typed_all
),
merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_date, opponent, play_num
                                 ORDER BY line_no DESC, row_id DESC) AS rk
    FROM best WHERE file_name = best_file) WHERE rk = 1
),
joined AS (
  SELECT m.*, g.grade AS final_grade,
         row_number() OVER (PARTITION BY m.team, m.season
                            ORDER BY m.game_date ASC NULLS FIRST, m.opponent ASC NULLS FIRST,
                                     m.play_num, m.file_name) - 1 AS seq
  FROM merged m LEFT JOIN graded g
    ON m.file_name IS NOT DISTINCT FROM g.file_name AND m.game_date IS NOT DISTINCT FROM g.game_date
   AND m.opponent IS NOT DISTINCT FROM g.opponent AND m.play_num = g.play_num
)
SELECT COALESCE(team, 'n/a') AS team,
       CAST(seq AS VARCHAR) AS play_num,
       COALESCE(CAST(season AS VARCHAR), 'n/a') AS season,
       COALESCE(side, 'n/a') AS side,
       COALESCE(strftime(game_date, '%-m/%-d/%Y'), 'n/a') AS game_date,
       COALESCE(opponent, 'n/a') AS opponent,
       COALESCE(CAST(quarter AS VARCHAR), 'n/a') AS quarter,
       COALESCE(clock, 'n/a') AS clock,
       COALESCE(CASE WHEN series_start THEN 'YES' WHEN NOT series_start THEN 'NO' END, 'n/a') AS series_start,
       COALESCE(CAST(down AS VARCHAR), 'n/a') AS down,
       COALESCE(CASE WHEN goal_literal THEN 'GOAL' ELSE CAST(to_gain_n AS VARCHAR) END, 'n/a') AS to_gain,
       COALESCE(CAST(pos AS VARCHAR), 'n/a') AS pos,
       COALESCE(play_type, 'n/a') AS play_type,
       COALESCE(CAST(gain AS VARCHAR), 'n/a') AS gain,
       COALESCE(player, 'n/a') AS player,
       COALESCE(passer, 'n/a') AS passer,
       COALESCE(detail, 'n/a') AS detail,
       COALESCE(final_grade, 'n/a') AS grade
FROM joined
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "typed_play_exports": TYPED_PLAY_EXPORTS_SQL,
        "grade_exported_plays": GRADE_EXPORTED_PLAYS_SQL,
        "outcome_counts_by_down": OUTCOME_COUNTS_BY_DOWN_SQL,
        "defense_outcomes_by_opponent": DEFENSE_OUTCOMES_BY_OPPONENT_SQL,
        "red_zone_outcomes": RED_ZONE_OUTCOMES_SQL,
        "win_rate_by_quarter": WIN_RATE_BY_QUARTER_SQL,
        "series_start_outcomes": SERIES_START_OUTCOMES_SQL,
        "play_type_tendencies": PLAY_TYPE_TENDENCIES_SQL,
        "fourth_down_outcomes": FOURTH_DOWN_OUTCOMES_SQL,
        "penalty_summary": PENALTY_SUMMARY_SQL,
        "player_play_counts": PLAYER_PLAY_COUNTS_SQL,
        "passer_play_counts": PASSER_PLAY_COUNTS_SQL,
        "team_season_summary": TEAM_SEASON_SUMMARY_SQL,
        "third_down_success": THIRD_DOWN_SUCCESS_SQL,
        "game_play_counts": GAME_PLAY_COUNTS_SQL,
        "season_play_numbers": SEASON_PLAY_NUMBERS_SQL,
        "grade_totals_ranked": GRADE_TOTALS_RANKED_SQL,
        "situational_outcome_counts": SITUATIONAL_OUTCOME_COUNTS_SQL,
        "situational_detail_drilldown": SITUATIONAL_DETAIL_DRILLDOWN_SQL,
        "filter_domains": FILTER_DOMAINS_SQL,
        "relevant_filter_values": RELEVANT_FILTER_VALUES_SQL,
        "saved_view_outcome_counts": SAVED_VIEW_OUTCOME_COUNTS_SQL,
        "player_season_lines": PLAYER_SEASON_LINES_SQL,
        "pregame_opponent_scouting": PREGAME_OPPONENT_SCOUTING_SQL,
        "typed_drive_exports": TYPED_DRIVE_EXPORTS_SQL,
        "drive_report_by_opponent": DRIVE_REPORT_BY_OPPONENT_SQL,
        "drive_report_defense": DRIVE_REPORT_DEFENSE_SQL,
        "drive_summary_by_game": DRIVE_SUMMARY_BY_GAME_SQL,
        "scoring_by_start_position": SCORING_BY_START_POSITION_SQL,
        "drive_outcomes_by_quarter": DRIVE_OUTCOMES_BY_QUARTER_SQL,
        "opponents_in_order": OPPONENTS_IN_ORDER_SQL,
        "merge_exported_games": MERGE_EXPORTED_GAMES_SQL,
        "export_graded_plays_csv": EXPORT_GRADED_PLAYS_CSV_SQL,
    }
