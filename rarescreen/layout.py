"""Column names and declared schemas of the application tables."""

ID = "transaction_id"
LABEL = "fraud_bool"
FEATURES = "features"
SCORE = "score"
SEED = 42
# Metadata key identifying the encoders used for stored vectors and for models trained on them.
ENCODER_DIGEST = "encoder_digest"

# Identifier and timestamp columns that must never be used as model features.
NON_FEATURE_COLUMNS = (ID, "account_id", "submitted_at", "received_at")

# Application form features and their types, in table order.
TEXT_FEATURES = {
    "payment_type": "string",
    "employment_status": "string",
    "housing_status": "string",
    "channel": "string",
    "device_os": "string",
}
CODED_FEATURES = {
    "customer_age": "int",
    "device_distinct_emails_8w": "int",
    "device_fraud_count": "int",
    "phone_home_valid": "int",
    "phone_mobile_valid": "int",
    "email_is_free": "int",
    "has_other_cards": "int",
}
CONTINUOUS_FEATURES = {
    "bank_months_count": "int",
    "current_address_months_count": "int",
    "prev_address_months_count": "int",
    "email_age_days": "int",
    "birth_date_emails_4w": "int",
    "postcode_count_4w": "int",
    "branch_count_8w": "int",
    "bureau_score": "int",
    "yearly_income": "double",
    "requested_limit": "double",
    "opening_balance": "double",
    "name_email_match": "double",
    "days_since_request": "double",
    "velocity_6h": "double",
    "velocity_24h": "double",
    "velocity_4w": "double",
    "session_minutes": "double",
}
APPLICATION_FEATURES = TEXT_FEATURES | CODED_FEATURES | CONTINUOUS_FEATURES

# Count column whose negative sentinel for "unknown" would break the chi-squared test.
MARKER_COLUMN = "device_distinct_emails_8w"
# Always zero in the historical data, so it is excluded from deployed models.
CONSTANT_COLUMN = "device_fraud_count"

_APPLICATION_FIELDS_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in APPLICATION_FEATURES.items()
)

APPLICATION_CSV_SCHEMA = f"{ID} bigint, account_id bigint, submitted_at timestamp, {LABEL} int, {_APPLICATION_FIELDS_DDL}"
FEED_SCHEMA = (
    f"{ID} bigint, account_id bigint, submitted_at timestamp, received_at timestamp, "
    f"{_APPLICATION_FIELDS_DDL}, paperless boolean, monthly_fee decimal(8,2), id_documents array<string>"
)
SCORE_LOG_SCHEMA = (
    f"{ID} bigint, model_name string, {LABEL} int, {SCORE} double, scored_at timestamp"
)
