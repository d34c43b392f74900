"""Fixed vocabularies and thresholds shared by the operators.

Everything here is a plain literal so that Catalyst can fold it into the
plans (``isin`` lists, ``CASE`` chains); nothing reads the clock.
"""

from __future__ import annotations

# European Economic Area: the 27 EU members (Greece as GR) plus IS, LI, NO.
EEA_COUNTRIES = (
    "AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR", "DE", "GR", "HU", "IE",
    "IT", "LV", "LT", "LU", "MT", "NL", "PL", "PT", "RO", "SK", "SI", "ES", "SE",
    "IS", "LI", "NO",
)

# Countries outside the region where payment-services exemptions may be applied.
EXEMPTION_EXCLUDED_COUNTRIES = ("US", "GB", "CH", "JP", "CN", "RU", "BR", "IN")

# Domains of the quarterly regulatory fraud report.
REPORTING_COUNTRIES = ("SE", "NO", "DK", "FI", "EE")
INSTRUMENTS = ("card", "credit_transfer", "direct_debit", "e_money", "cash_withdrawal")
REPORT_CHANNELS = ("remote", "non_remote")
SCA_EXEMPTIONS = (
    "sca_applied", "low_value", "tra", "trusted", "recurring", "corporate",
    "secure_corp", "mit", "contactless_lv", "unattended",
)
FRAUD_TYPES = (
    "unauthorised_issuance", "unauthorised_modification", "manipulation_of_payer",
    "lost_stolen", "card_not_received", "counterfeit", "other",
)
LOSS_BEARERS = ("psp", "payer", "other")
COUNTERPARTY_GEOS = ("eea", "non_eea")
CUBE_MEASURES = ("tx_count", "tx_value_eur", "fraud_count", "fraud_value_eur", "loss_value_eur")

# Investigation case types mapped to report fraud types; anything else is "other".
CASE_TYPE_TO_FRAUD_TYPE = {
    "social_engineering": "manipulation_of_payer",
    "account_takeover": "unauthorised_issuance",
    "card_not_present_fraud": "unauthorised_issuance",
    "merchant_collusion": "unauthorised_modification",
    "lost_or_stolen": "lost_stolen",
    "counterfeit": "counterfeit",
    "card_not_received": "card_not_received",
}

# Scoring request schema limits.
REQUEST_CHANNELS = ("ECOM", "POS", "MOTO", "ATM")

# Rule score: base and additive terms.
RULE_BASE = 0.05
RULE_BLOCKED = 0.85
RULE_HIGH_RISK_MERCHANT = 0.30
RULE_MAX_MERCHANT_FRAUD_RATE = 0.5
RULE_TIER_STEP, RULE_TIER_CAP = 0.05, 0.25
RULE_CHARGEBACK_STEP, RULE_CHARGEBACK_CAP = 0.05, 0.25
RULE_LARGE_AMOUNT, RULE_LARGE_AMOUNT_ADD = 1000.0, 0.15
RULE_DECLINES_1H, RULE_DECLINES_ADD = 2, 0.20
RULE_COUNT_1H, RULE_COUNT_ADD = 20, 0.10
RULE_JITTER_MAX = 0.05

# Exemption rules (amounts in EUR).
LOW_VALUE_MAX_AMOUNT = 30.0
LOW_VALUE_MAX_CUMULATIVE = 100.0
LOW_VALUE_MAX_COUNT = 5
# Transaction-risk-analysis tiers: (amount ceiling, merchant fraud-rate ceiling), both inclusive.
TRA_TIERS = ((100.0, 0.0013), (250.0, 0.0006), (500.0, 0.0001))
EXEMPTION_SCORE_CUTOFF = 0.5

# Decision cut-offs.
DECLINE_SCORE = 0.85
CHALLENGE_SCORE = 0.35

# Risk bands of a model score: (lower bound, band), highest first.
RISK_BANDS = ((0.85, "decline"), (0.55, "step_up"), (0.20, "monitor"))

# Enforcement actions per normalised alert decision.
ENFORCEMENT_ACTIONS = {
    "DECLINE": ("block_card", "open_case", "notify_customer"),
    "STEP_UP": ("enforce_sca",),
    "MANUAL_REVIEW": ("open_case", "notify_customer"),
}

# Velocity spans in seconds, by feature suffix.
VELOCITY_SPANS = (("1m", 60), ("5m", 300), ("1h", 3600), ("24h", 86400))

# Transaction-risk-analysis reference fraud-rate caps and guard triggers, in basis points.
TRA_BANDS = (("le_100", 0.0, 100.0, 13.0, 9.0), ("le_250", 100.0, 250.0, 6.0, 4.0),
             ("le_500", 250.0, 500.0, 1.0, 0.7))
TRA_RELEASE_FRACTION = 7.0 / 9.0
TRA_CALM_DAYS = 7
TRA_WINDOW_DAYS = 90

# Model input defaults.
DEFAULT_CARD_AGE_DAYS = 800
DEFAULT_CARD_BRAND = "VISA"
DEFAULT_MCC = "0000"
DEFAULT_DEVICE_OS = "unknown"
EMBEDDING_SIZE = 16

NUMERIC_MODEL_INPUTS = (
    "amount", "amount_log", "hour", "dow", "is_weekend", "card_age_days", "merchant_risk",
    "card_txn_count_24h", "card_amount_sum_24h", "card_distinct_merchants_24h", "card_ring_score",
) + tuple(f"card_emb_{i}" for i in range(EMBEDDING_SIZE))
CATEGORICAL_MODEL_INPUTS = (
    "card_country", "merchant_country", "ip_country", "card_brand", "channel", "device_os", "mcc",
)

# Data retention in days.
RETENTION_RAW_DAYS = 90
RETENTION_FEATURE_DAYS = 90
RETENTION_EDGE_DAYS = 365

#: What a submitted fraud report names as its rules and its layout.
REPORT_GUIDELINE, REPORT_SCHEMA_VERSION = "EBA/GL/2020/01", "1.2"
