"""Key and feature column names shared by all jobs."""

TENANT = "org_mnemonic"
IDENTITY = "external_link_id"
ACCOUNT = "customer_id"
SEASON = "season"
PERIOD = "period"
INDEX = "season_freq_index_calculation"
BOUGHT = "did_buy_this_season"
LABEL = "bought_next_season"
TARGET = "target"
FEATURE_SET = "feature_set"
PRODUCT_LINE = "product_line"
CATEGORY = "updated_event_category"
PROBABILITY = "probability"
RISK_SCORE = "renewal_risk_score"
LOADED_AT = "loaded_at"
MODEL_VERSION = "model_version"

CUSTOMER = (TENANT, IDENTITY)
# Spark sorts fastest with a high-cardinality leading column, so the low-cardinality tenant goes last.
CUSTOMER_SORT_KEY = (IDENTITY, TENANT)
CUSTOMER_SEASON = (*CUSTOMER, SEASON)
CUSTOMER_PERIOD = (*CUSTOMER, PERIOD)
CUSTOMER_WEEK = (*CUSTOMER, "start_of_freq")
PANEL_KEY = (*CUSTOMER_SEASON, INDEX)
TENANT_SEASON = (TENANT, SEASON)
PERFORMANCE = (TENANT, "event_id")
TICKET = (TENANT, "ticket_id")
ATTRIBUTE = (*CUSTOMER, "attr_name")

# Input features of the renewal model, grouped by source.
PURCHASE_INPUTS = ("price", "tickets_bought", "purchase_days", "average_ticket_price")
HISTORY_INPUTS = (
    "rolling_seasons_bought",
    "rolling_price_sum",
    "rolling_price_mean",
    "rolling_price_variance",
    "rolling_purchase_days_mean",
    "rolling_purchase_days_variance",
)
YEAR_OVER_YEAR_INPUTS = (
    "last_years_price",
    "tickets_bought_last_year",
    "last_years_purchase_days",
    "price_yearly_delta",
    "tickets_bought_yearly_delta",
    "purchase_days_yearly_delta",
)
VALIDITY_FLAGS = (
    "has_valid_first_name",
    "has_valid_last_name",
    "has_valid_phone",
    "has_valid_postal",
    "has_valid_email",
)
PROFILE_INPUTS = (
    *VALIDITY_FLAGS,
    "has_dob",
    "is_parent",
    "household_size",
    "distance_to_venue_miles",
)
GIFT_MEASURES = ("payment_amount", "pledge_amount")
MESSAGE_MEASURES = (
    "count_of_mobile_comms",
    "count_of_mobile_comms_viewed",
    "count_of_mobile_comms_engaged",
)
SCAN_MEASURES = ("count_of_scans",)
CONTACT_MEASURES = (
    "num_touchpoints",
    "num_connected_touchpoints",
    "num_non_connected_touchpoints",
)
ACTIVITY_INPUTS = (*GIFT_MEASURES, *MESSAGE_MEASURES, *SCAN_MEASURES, *CONTACT_MEASURES)
RUNNING_INPUTS = tuple(
    f"{scope}_{name}"
    for name in ACTIVITY_INPUTS
    for scope in ("cumulative", "cumulative_season")
)
TIMING_INPUTS = (
    "rolling_mean_freq_of_purchase",
    "freq_distance_from_average_purchase_freq",
)
CATEGORY_INPUTS = ("gender", "marital_status", "education_level", "income_level")

NUMERIC_INPUTS = tuple(
    sorted(
        PURCHASE_INPUTS
        + HISTORY_INPUTS
        + YEAR_OVER_YEAR_INPUTS
        + PROFILE_INPUTS
        + ACTIVITY_INPUTS
        + RUNNING_INPUTS
        + TIMING_INPUTS
    )
)

# Panel metadata and label columns, which are never used as model features.
PANEL_CONTEXT = (
    "season_freq_index_prediction_freq",
    "start_of_freq",
    "end_of_freq",
    "current_season_start",
    "current_season_end",
    "date_purchased",
    BOUGHT,
    "bought_next_season_this_week",
    "freq_of_purchase",
    LABEL,
)
