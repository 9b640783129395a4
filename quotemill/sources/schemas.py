"""Explicit table schemas. Schema inference is never used, so integer-valued prices are still read as doubles."""

PRICE = "market_data__current_price__usd"
CAP = "market_data__market_cap__usd"
VOLUME = "market_data__total_volume__usd"
POSTS = "community_data__reddit_average_posts_48h"
COMMENTS = "community_data__reddit_average_comments_48h"
ACCOUNTS = "community_data__reddit_accounts_active_48h"

# Fields extracted from a price document. Column names are flattened JSON paths, with "__" separating nesting levels.
PATH_SEPARATOR = "__"
TEXT_FIELDS = ("id", "symbol", "name", "image__thumb", "image__small")
NUMERIC_FIELDS = (PRICE, CAP, VOLUME, POSTS, COMMENTS, ACCOUNTS)
DOCUMENT_FIELDS = TEXT_FIELDS + NUMERIC_FIELDS

RAW_KEY = ("id", "report_date")

INPUT_SCHEMAS = {
    "raw_prices": ", ".join(
        [
            "row_id bigint, load_id bigint, loaded_at timestamp",
            *(f"{name} string" for name in TEXT_FIELDS),
            *(f"{name} double" for name in NUMERIC_FIELDS),
            "report_date date",
        ]
    ),
    "price_responses": (
        "response_id bigint, list_id bigint, coin_id string, request_date string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "coin_lists": "list_id bigint, slot int, coin_id string",
    "load_runs": (
        "load_id bigint, list_id bigint, logical_date date, run_type string, attempt int, state string, "
        "started_at timestamp, ended_at timestamp"
    ),
    "quality_rules": (
        "rule_id bigint, column_name string, test string, min_value double, max_value double, "
        "inclusive boolean, expression string, severity string"
    ),
    "training_runs": (
        "run_id bigint, list_id bigint, run_name string, logical_date date, status string, "
        "started_at timestamp, features array<string>"
    ),
    "cv_scores": "run_id bigint, n_estimators int, max_depth int, learning_rate double, fold int, accuracy double",
    "logged_predictions": (
        "prediction_id bigint, run_id bigint, coin_id string, report_date date, predicted int, "
        "prob_up double, scored_at timestamp"
    ),
}

# Each loaded row records its source response and whether it supersedes all earlier responses for that coin and date.
# Both columns are null for rows imported from another raw table.
STORED_RAW_SCHEMA = (
    f"{INPUT_SCHEMAS['raw_prices']}, response_id bigint, replaces_earlier boolean"
)
LOAD_SCHEMA = "load_id bigint, loaded_at timestamp, n_rows bigint, last_row_id bigint"
FACT_SCHEMA = (
    "row_id bigint, id string, symbol string, name string, image__small string, report_date date, "
    f"{PRICE} double, {CAP} double, {VOLUME} double, "
    "price_moving_avg_7d double, cap_moving_avg_7d double, volume_moving_avg_7d double"
)
ACCURACY_SCHEMA = "report_date date, n_predictions bigint, n_resolved bigint, n_correct bigint, accuracy double, month date"
LIVE_SCORE_SCHEMA = (
    "coin_id string, report_date date, row_id bigint, price double, prob_up double, predicted int, "
    "model_date date, is_forecast boolean, run_id string"
)
