"""Claim keys and column groups shared by all operators."""

from __future__ import annotations

# Natural key of a medical claim header and of its detail rows.
KEY5 = ["dcn", "service_line_nbr", "rejection_status_cd", "recipient_id", "adjudicated_dt"]

# Adjustments and pharmacy claims carry no rejection status; they match on these four.
# Staged medical claims all have status 'N', so joining staged rows on KEY4 is the
# same as joining on KEY5, and every staged frame is partitioned on KEY4.
KEY4 = ["dcn", "service_line_nbr", "recipient_id", "adjudicated_dt"]

ACCEPTED = "N"

# Raw tables that hold one release's records each, in load order.
MEDICAL_DETAIL_TABLES = [
    "claim_diagnoses",
    "facility_details",
    "claim_revenue_lines",
    "claim_procedures",
    "professional_details",
]

RAW_CLAIM_TABLES = [
    "claim_headers",
    *MEDICAL_DETAIL_TABLES,
    "pharmacy_claims",
    "adjustments",
]

# Columns of the staged header table, in order.
STAGED_HEADER_COLUMNS = [
    "pk",
    "dcn",
    "service_line_nbr",
    "rejection_status_cd",
    "recipient_id",
    "adjudicated_dt",
    "service_from_dt",
    "service_thru_dt",
    "catg_of_service_cd",
    "record_id_cd",
    "encounter_price_amt",
    "net_liability_amt",
    "adjusted_price_amt",
    "release_num",
]

MONEY = "decimal(13,2)"
QUANTITY = "decimal(14,3)"
