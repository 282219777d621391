"""Output schemas shared by several jobs."""

COUNTS_SCHEMA = "item_id BIGINT, window_end_ms BIGINT, cnt BIGINT"
RANKING_SCHEMA = f"{COUNTS_SCHEMA}, row_num BIGINT"
RANKING_CHANGELOG_SCHEMA = f"is_add BOOLEAN, {RANKING_SCHEMA}"
REPORTS_SCHEMA = "window_end_ms BIGINT, report STRING"
EVENTS_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts_s BIGINT"
)

# Labels for the two output types: final counts and the ranking changelog.
COUNTS_LABEL = "agg"
RESULT_LABEL = "result"
