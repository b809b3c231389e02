"""Every runnable job by name, for the command line."""

from __future__ import annotations

from matchflow.plans import deliveries, history, learning, merged, messages, pages, streams

JOBS = {
    "prepare_history": history.prepare_history,
    "typed_history": history.typed_history,
    "history_rejects": history.history_rejects,
    "history_load_counts": history.history_load_counts,
    "prepare_with_column_map": history.prepare_with_column_map,
    "match_summary": history.match_summary,
    "league_table": history.league_table,
    "form_before_match": history.form_before_match,
    "outcome_class_balance": history.outcome_class_balance,
    "publish_match_messages": messages.publish_match_messages,
    "message_roundtrip": messages.message_roundtrip,
    "decode_messages": messages.decode_messages,
    "undecodable_messages": messages.undecodable_messages,
    "messages_to_prepared": messages.messages_to_prepared,
    "stream_team_goals": streams.stream_team_goals,
    "stream_team_goals_complete": streams.stream_team_goals_complete,
    "stream_team_goals_both_sides": streams.stream_team_goals_both_sides,
    "stream_matchday_goals": streams.stream_matchday_goals,
    "history_to_window_totals": streams.history_to_window_totals,
    "stream_late_drops": streams.stream_late_drops,
    "stream_restart_resume": deliveries.stream_restart_resume,
    "stream_batch_report": deliveries.stream_batch_report,
    "open_matchday_windows": streams.open_matchday_windows,
    "team_index": learning.team_index,
    "training_features": learning.training_features,
    "fixture_features": learning.fixture_features,
    "train_outcome_model": learning.train_outcome_model,
    "holdout_accuracy": learning.holdout_accuracy,
    "score_current_season": learning.score_current_season,
    "model_reload_predictions": learning.model_reload_predictions,
    "monitor_outcome_model": learning.monitor_outcome_model,
    "predict_fixtures": learning.predict_fixtures,
    "page_block_fields": pages.page_block_fields,
    "block_match_dates": pages.block_match_dates,
    "extract_page_matches": pages.extract_page_matches,
    "latest_page_matches": pages.latest_page_matches,
    "page_extract_counts": pages.page_extract_counts,
    "pages_to_prepared": pages.pages_to_prepared,
    "pages_to_messages": pages.pages_to_messages,
    "pages_to_team_goals": pages.pages_to_team_goals,
    "build_match_store": merged.build_match_store,
    "club_directory": merged.club_directory,
}
