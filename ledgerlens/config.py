"""Names, thresholds and fixed values shared by every job.

Everything here is a plain parameter default: callers can pass other values
to the functions that use them.
"""

from __future__ import annotations

# Raw payment columns as delivered, in table order (lineage columns excluded).
RAW_COLUMNS = (
    "step", "type", "amount", "nameorig", "oldbalanceorg", "newbalanceorig",
    "namedest", "oldbalancedest", "newbalancedest", "isfraud", "isflaggedfraud",
)

# Raw money columns, stored as doubles.
RAW_MONEY_COLUMNS = (
    "amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest",
)

# Raw whole-number columns.
RAW_WHOLE_COLUMNS = ("step", "isfraud", "isflaggedfraud")

# Raw column -> staging column. Text is renamed, never trimmed or re-cased.
STAGING_NAMES = {
    "step": "transaction_hour",
    "type": "transaction_type",
    "amount": "amount",
    "nameorig": "sender_id",
    "oldbalanceorg": "sender_balance_before",
    "newbalanceorig": "sender_balance_after",
    "namedest": "receiver_id",
    "oldbalancedest": "receiver_balance_before",
    "newbalancedest": "receiver_balance_after",
    "isfraud": "is_fraud",
    "isflaggedfraud": "is_flagged_fraud",
}

# The accepted transaction type codes, as the data tests list them.
ACCEPTED_TYPES = ("TRANSFER", "CASH_OUT", "PAYMENT", "CASH_IN", "DEBIT")

# The accepted fraud labels.
ACCEPTED_LABELS = (0, 1)

# Hour 1 of the span begins at 2026-03-01 00:00 UTC (epoch seconds).
SPAN_START_EPOCH = 1772323200
SPAN_HOURS = 744

# Amount category upper bounds (exclusive), in order; larger is "Very Large".
AMOUNT_CATEGORY_BOUNDS = ((1000, "Small"), (10000, "Medium"), (100000, "Large"))
AMOUNT_CATEGORY_TOP = "Very Large"

# Hour-of-day ranges (inclusive) for the time of day; anything else is "Evening".
TIME_OF_DAY_RANGES = ((0, 5, "Night"), (6, 11, "Morning"), (12, 17, "Afternoon"))
TIME_OF_DAY_OTHER = "Evening"

# Customer segment lower bounds on total spend (inclusive), highest first.
SEGMENT_BOUNDS = ((500000, "High Value"), (100000, "Medium Value"), (10000, "Low Value"))
SEGMENT_OTHER = "Dormant"

# The customer profile columns the mart carries, as (profile column, mart column).
MART_PROFILE_COLUMNS = (
    ("total_transactions", "customer_total_transactions"),
    ("total_spend", "customer_total_spend"),
    ("avg_transaction_amount", "customer_avg_transaction"),
    ("fraud_rate_percent", "customer_fraud_rate"),
    ("customer_segment", "customer_segment"),
    ("times_balance_hit_zero", "customer_balance_zero_count"),
)

# Risk bands on the fraud probability, open on the left: (lower, upper, name).
RISK_BANDS = (
    (0.0, 0.3, "Low Risk"),
    (0.3, 0.6, "Medium Risk"),
    (0.6, 0.8, "High Risk"),
    (0.8, 1.0, "Critical Risk"),
)

# The model's thirteen features, in the order the model sees them.
FEATURE_COLUMNS = (
    "amount",
    "sender_balance_before",
    "sender_balance_after",
    "sender_balance_diff",
    "sender_balance_zero",
    "receiver_balance_before",
    "receiver_balance_after",
    "receiver_balance_diff",
    "receiver_is_merchant",
    "balance_mismatch",
    "transaction_type_encoded",
    "amount_category_encoded",
    "time_of_day_encoded",
)

# Category columns coded as integers for the model.
CATEGORY_COLUMNS = ("transaction_type", "amount_category", "time_of_day")

# Names of the two classes in evaluation output.
CLASS_NAMES = {0: "Legitimate", 1: "Fraud"}

# The sources a fraud decision may name.
DECISION_SOURCES = ("chargeback", "analyst_review", "customer_claim", "partner_alert")

# Markers that mean "missing" in the CSV exports.
CSV_MISSING_MARKERS = ("", "NA", "NaN", "nan", "null")

SEED = 42
