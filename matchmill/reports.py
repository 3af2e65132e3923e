"""Registry of the jobs and reports that can be run by name against a warehouse or an export directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchmill.plans.champions.compositions import champion_synergy, frequent_team_cores
from matchmill.plans.champions.curves import (
    champion_learning_curves,
    champion_power_curves,
)
from matchmill.plans.champions.matchups import champion_strength, lane_matchups
from matchmill.plans.champions.patches import champion_patch_trend
from matchmill.plans.champions.popularity import (
    champion_tier_list,
    champion_weekly_trend,
)
from matchmill.plans.hours.audience import approx_active_players, approx_hour_overlap
from matchmill.plans.hours.dashboard import approx_hourly_quantiles, dashboard_cube
from matchmill.plans.hours.effects import adjusted_hour_effects
from matchmill.plans.hours.habits import hourly_off_lane_share, player_best_times
from matchmill.plans.hours.lobbies import hourly_lobby_strength
from matchmill.plans.hours.night import night_effect_trend, night_vs_day_test
from matchmill.plans.hours.ranking import best_hours_to_play, hour_rank_stability
from matchmill.plans.hours.volume import concurrent_games, weekday_hour_heatmap
from matchmill.plans.ingest.accounts import ladder_entries, resolve_player_ids
from matchmill.plans.ingest.backfill import backfill_unloaded_matches, landing_to_marts
from matchmill.plans.ingest.daily import daily_ingest
from matchmill.plans.ingest.histories import (
    land_match_histories,
    missing_histories,
    pending_match_ids,
)
from matchmill.plans.ingest.matches import ingest_matches, landed_participants
from matchmill.plans.ingest.players import ingest_players
from matchmill.plans.ingest.quarantine import match_quarantine
from matchmill.plans.ingest.requests import open_requests
from matchmill.plans.ingest.retention import lake_retention
from matchmill.plans.ingest.upkeep import compact_raw_matches, publish_raw_tables
from matchmill.plans.ladder.changes import (
    ladder_movement,
    ladder_spells,
    ladder_turnover,
)
from matchmill.plans.marts.build import build_all_marts
from matchmill.plans.marts.game_statistics import (
    game_statistics_mart,
    hourly_match_distribution,
)
from matchmill.plans.marts.groupings import match_summaries
from matchmill.plans.marts.history import game_statistics_history, players_mart_history
from matchmill.plans.marts.matches import match_window_read, matches_mart
from matchmill.plans.marts.players import latest_snapshot, players_mart
from matchmill.plans.marts.upsert import matches_mart_upsert
from matchmill.plans.models.forecast import match_volume_forecast
from matchmill.plans.models.lanes import lane_imputation
from matchmill.plans.models.styles import playstyle_clusters
from matchmill.plans.models.tastes import champion_recommendations, similar_players
from matchmill.plans.models.winning import draft_win_model, win_model
from matchmill.plans.players.grading import lane_percentile_ranks, unusual_performances
from matchmill.plans.players.profiles import player_champion_pools, player_profiles
from matchmill.plans.players.ratings import player_ratings, player_win_rank
from matchmill.plans.players.teammates import duo_partners, premade_groups
from matchmill.plans.players.timelines import (
    player_name_history,
    player_recent_form,
    player_streaks,
    session_tilt,
)
from matchmill.plans.quality.columns import raw_column_checks
from matchmill.plans.quality.completeness import (
    ladder_game_coverage,
    lake_warehouse_reconcile,
    run_audit,
)
from matchmill.plans.quality.copies import copy_conflicts, raw_match_audit
from matchmill.plans.quality.documents import lake_document_health, match_schema_drift
from matchmill.plans.quality.freshness import load_latency
from matchmill.streaming.champions import stream_champion_windows
from matchmill.streaming.documents import stream_fetch_tracking, stream_match_ingest
from matchmill.streaming.ladder import stream_ladder_state
from matchmill.streaming.marts import stream_game_statistics, stream_matches_mart
from matchmill.streaming.sessions import stream_player_sessions

Report = Callable[[SparkSession, str], DataFrame]

REPORTS_BY_SUBJECT: dict[str, tuple[Report, ...]] = {
    "Ingest": (
        daily_ingest,
        ingest_players,
        ingest_matches,
        resolve_player_ids,
        land_match_histories,
        ladder_entries,
        landed_participants,
        match_quarantine,
        pending_match_ids,
        missing_histories,
        backfill_unloaded_matches,
        landing_to_marts,
        lake_retention,
        open_requests,
        publish_raw_tables,
        compact_raw_matches,
    ),
    "Marts": (
        build_all_marts,
        matches_mart,
        players_mart,
        game_statistics_mart,
        latest_snapshot,
        hourly_match_distribution,
        match_summaries,
        match_window_read,
        matches_mart_upsert,
        game_statistics_history,
        players_mart_history,
    ),
    "Data quality": (
        lake_warehouse_reconcile,
        run_audit,
        ladder_game_coverage,
        raw_match_audit,
        raw_column_checks,
        copy_conflicts,
        match_schema_drift,
        lake_document_health,
        load_latency,
    ),
    "Hours": (
        best_hours_to_play,
        hour_rank_stability,
        night_vs_day_test,
        night_effect_trend,
        adjusted_hour_effects,
        weekday_hour_heatmap,
        concurrent_games,
        hourly_lobby_strength,
        hourly_off_lane_share,
        player_best_times,
        dashboard_cube,
        approx_hourly_quantiles,
        approx_active_players,
        approx_hour_overlap,
    ),
    "Champions": (
        champion_tier_list,
        champion_weekly_trend,
        champion_patch_trend,
        champion_power_curves,
        champion_learning_curves,
        lane_matchups,
        champion_strength,
        champion_synergy,
        frequent_team_cores,
    ),
    "Players": (
        player_profiles,
        player_champion_pools,
        player_streaks,
        player_recent_form,
        player_name_history,
        session_tilt,
        lane_percentile_ranks,
        unusual_performances,
        duo_partners,
        premade_groups,
        player_win_rank,
        player_ratings,
    ),
    "Ladders": (
        ladder_movement,
        ladder_spells,
        ladder_turnover,
    ),
    "Models": (
        win_model,
        draft_win_model,
        lane_imputation,
        playstyle_clusters,
        similar_players,
        champion_recommendations,
        match_volume_forecast,
    ),
    "Streams": (
        stream_match_ingest,
        stream_matches_mart,
        stream_game_statistics,
        stream_fetch_tracking,
        stream_ladder_state,
        stream_champion_windows,
        stream_player_sessions,
    ),
}
REPORTS = {
    report.__name__: report
    for reports in REPORTS_BY_SUBJECT.values()
    for report in reports
}
