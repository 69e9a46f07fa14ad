"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from downfield.plans import block_games, corrections, exported_drives, exported_plays, flat_games, pipelines, schedules
from downfield.sources import exports, pages
from downfield.streaming import jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # exported plays
    "typed_play_exports": exports.typed_play_exports,
    "grade_exported_plays": exported_plays.grade_exported_plays,
    "outcome_counts_by_down": exported_plays.outcome_counts_by_down,
    "situational_outcome_counts": exported_plays.situational_outcome_counts,
    "situational_detail_drilldown": exported_plays.situational_detail_drilldown,
    "filter_domains": exported_plays.filter_domains,
    "grade_totals_ranked": exported_plays.grade_totals_ranked,
    "defense_outcomes_by_opponent": exported_plays.defense_outcomes_by_opponent,
    "red_zone_outcomes": exported_plays.red_zone_outcomes,
    "win_rate_by_quarter": exported_plays.win_rate_by_quarter,
    "series_start_outcomes": exported_plays.series_start_outcomes,
    "play_type_tendencies": exported_plays.play_type_tendencies,
    "fourth_down_outcomes": exported_plays.fourth_down_outcomes,
    "penalty_summary": exported_plays.penalty_summary,
    "player_play_counts": exported_plays.player_play_counts,
    "passer_play_counts": exported_plays.passer_play_counts,
    "team_season_summary": exported_plays.team_season_summary,
    "third_down_success": exported_plays.third_down_success,
    "game_play_counts": exported_plays.game_play_counts,
    "relevant_filter_values": exported_plays.relevant_filter_values,
    "saved_view_outcome_counts": exported_plays.saved_view_outcome_counts,
    "player_season_lines": exported_plays.player_season_lines,
    "pregame_opponent_scouting": pipelines.pregame_opponent_scouting,
    "season_play_numbers": exported_plays.season_play_numbers,
    "merge_exported_games": pipelines.merge_exported_games,
    "export_graded_plays_csv": pipelines.export_graded_plays_csv,
    # exported drives
    "typed_drive_exports": exports.typed_drive_exports,
    "drive_report_by_opponent": exported_drives.drive_report_by_opponent,
    "drive_report_defense": exported_drives.drive_report_defense,
    "drive_summary_by_game": exported_drives.drive_summary_by_game,
    "scoring_by_start_position": exported_drives.scoring_by_start_position,
    "drive_outcomes_by_quarter": exported_drives.drive_outcomes_by_quarter,
    "opponents_in_order": exported_drives.opponents_in_order,
    # saved pages
    "schedule_game_links": pages.schedule_game_links,
    "current_game_pages": pages.current_game_pages,
    "unparsable_game_pages": pages.unparsable_game_pages,
    "game_headers": pages.game_headers,
    "flat_matchups": pages.flat_matchups,
    "block_rows": pages.block_rows,
    "flat_rows": pages.flat_rows,
    "scheduled_game_pages": schedules.scheduled_game_pages,
    "unfetched_game_links": schedules.unfetched_game_links,
    "game_registry": schedules.game_registry,
    "schedule_fetch_coverage": schedules.schedule_fetch_coverage,
    # block-layout pages
    "block_states": block_games.block_states,
    "block_drive_footers": block_games.block_drive_footers,
    "block_drive_starts": block_games.block_drive_starts,
    "block_drive_points": block_games.block_drive_points,
    "block_drive_downs": block_games.block_drive_downs,
    "block_series_starts": block_games.block_series_starts,
    "block_play_spots": block_games.block_play_spots,
    "block_play_types": block_games.block_play_types,
    "play_participants": block_games.play_participants,
    "extract_plays": block_games.extract_plays,
    "grade_extracted_plays": block_games.grade_extracted_plays,
    # flat-layout pages
    "flat_drive_sessions": flat_games.flat_drive_sessions,
    "flat_drive_counters": flat_games.flat_drive_counters,
    "flat_drive_quarters": flat_games.flat_drive_quarters,
    # end to end
    "extract_block_drives": pipelines.extract_block_drives,
    "extract_flat_drives": pipelines.extract_flat_drives,
    "schedule_to_drive_report": pipelines.schedule_to_drive_report,
    "drive_table_by_season": pipelines.drive_table_by_season,
    "export_drives_csv": pipelines.export_drives_csv,
    "drive_play_grades": pipelines.drive_play_grades,
    "extract_graded_plays": pipelines.extract_graded_plays,
    "page_situational_outcome_counts": pipelines.page_situational_outcome_counts,
    "season_play_files": pipelines.season_play_files,
    "game_page_corrections": corrections.game_page_corrections,
    "append_game_plays": pipelines.append_game_plays,
    "page_player_play_counts": pipelines.page_player_play_counts,
    # incremental
    "ingest_new_game_pages": jobs.ingest_new_game_pages,
    "ingest_new_drive_pages": jobs.ingest_new_drive_pages,
    "stream_schedule_links": jobs.stream_schedule_links,
    "stream_merge_play_exports": jobs.stream_merge_play_exports,
}
