"""Fixed-width layouts of the twelve loadable feeds.

Each layout lists its fields in order with their widths; fields are
contiguous from character 1.  Kinds: ``s`` trimmed text (blank stays ''),
``d`` a yyyy-MM-dd date, ``m`` money decimal(13,2), ``q`` quantity
decimal(14,3), ``i`` integer.  Dates and numbers that are blank or
unreadable become NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KIND_TYPES = {
    "s": T.StringType(),
    "d": T.DateType(),
    "m": T.DecimalType(13, 2),
    "q": T.DecimalType(14, 3),
    "i": T.IntegerType(),
}


@dataclass(frozen=True)
class Layout:
    feed_name: str
    raw_table: str
    fields: tuple[tuple[str, int, str], ...]
    # Unique key used when appending to the raw table; None means all fields.
    unique_key: tuple[str, ...] | None = None

    @property
    def width(self) -> int:
        return sum(w for _, w, _ in self.fields)

    @property
    def columns(self) -> list[str]:
        return [name for name, _, _ in self.fields]

    def slices(self):
        """Yield (name, 1-based start, width, kind)."""
        start = 1
        for name, width, kind in self.fields:
            yield name, start, width, kind
            start += width

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, KIND_TYPES[k], True) for n, _, k in self.fields])


NATURAL_KEY = ("dcn", "service_line_nbr", "recipient_id", "adjudicated_dt")
#: Records with a rejection status: a claim first rejected and later accepted on the same day is a new record.
STATUS_KEY = ("dcn", "service_line_nbr", "rejection_status_cd", "recipient_id", "adjudicated_dt")

ADJUSTMENTS = Layout(
    "Adjustments",
    "adjustments",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("corrected_net_liability_amt", 11, "m"),
        ("delta_net_liability_amt", 11, "m"),
        ("void_ind", 1, "s"),
    ),
)

MAIN_CLAIMS = Layout(
    "Main_Claims",
    "claim_headers",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("rejection_status_cd", 1, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("service_from_dt", 10, "d"),
        ("service_thru_dt", 10, "d"),
        ("catg_of_service_cd", 3, "s"),
        ("record_id_cd", 1, "s"),
        ("provider_id", 12, "s"),
        ("provider_type_cd", 3, "s"),
        ("data_type_cd", 1, "s"),
        ("document_cd", 2, "s"),
        ("payee_id", 16, "s"),
        ("prior_approval_cd", 1, "s"),
        ("provider_npi", 10, "s"),
        ("encounter_price_amt", 11, "m"),
        ("net_liability_amt", 11, "m"),
        ("medicare_bill_provider_taxonomy", 10, "s"),
        ("provider_taxonomy", 10, "s"),
        ("provider_charge_amt", 11, "m"),
        ("copay_amt", 11, "m"),
    ),
    STATUS_KEY,
)

IMMUNIZATION = Layout(
    "Cornerstone_Immunization",
    "raw_cornerstone_immunization",
    (
        ("recipient_id", 9, "s"),
        ("immn_dt", 10, "d"),
        ("immn_typ", 4, "s"),
        ("imunz_typ_desc", 40, "s"),
    ),
)

LEAD = Layout(
    "Lead",
    "raw_lead",
    (
        ("recipient_id", 9, "s"),
        ("lab_number", 16, "s"),
        ("collected_date", 10, "d"),
        ("birth_date", 10, "d"),
        ("test_result", 3, "s"),
        ("test_type", 1, "s"),
        ("confirm_level", 3, "s"),
        ("confirm_date", 10, "d"),
    ),
)

PHARMACY = Layout(
    "Pharmacy",
    "pharmacy_claims",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("service_from_dt", 10, "d"),
        ("catg_of_service_cd", 3, "s"),
        ("record_id_cd", 1, "s"),
        ("provider_id", 12, "s"),
        ("provider_type_cd", 3, "s"),
        ("data_type_cd", 1, "s"),
        ("document_cd", 2, "s"),
        ("payee_id", 16, "s"),
        ("prior_approval_cd", 1, "s"),
        ("national_drug_cd", 11, "s"),
        ("drug_days_supply_nbr", 3, "i"),
        ("drug_quan_allow", 10, "q"),
        ("drug_specific_therapeutic_class_cd", 3, "s"),
        ("primary_care_provider_id", 12, "s"),
        ("provider_npi", 10, "s"),
        ("prescribing_practitioner_id", 12, "s"),
        ("prescription_nbr", 12, "s"),
        ("compound_cd", 1, "s"),
        ("refill_nbr", 2, "s"),
        ("nbr_refills_auth", 2, "i"),
        ("drug_daw_cd", 1, "s"),
        ("prescription_dt", 10, "d"),
        ("prescribing_last_name", 15, "s"),
        ("label_name", 30, "s"),
        ("generic_cd_nbr", 5, "s"),
        ("drug_strength_desc", 10, "s"),
        ("generic_ind", 1, "s"),
        ("generic_sequence_nbr", 6, "s"),
        ("encounter_price_amt", 11, "m"),
        ("net_liability_amt", 11, "m"),
        ("copay_amt", 11, "m"),
    ),
    NATURAL_KEY,
)

RECIPIENT_FLAGS = Layout(
    "Recipient_Flags",
    "raw_recipient_flags",
    (
        ("recipient_id", 9, "s"),
        ("recipient_flag_cd", 2, "s"),
    ),
)

DIAGNOSIS = Layout(
    "Diagnosis",
    "claim_diagnoses",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("rejection_status_cd", 1, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("diag_cd", 8, "s"),
        ("primary_diag_ind", 1, "s"),
        ("trauma_ind", 1, "s"),
        ("diag_prefix_cd", 1, "s"),
        ("poa_claim_cd", 1, "s"),
        ("icd_version", 2, "s"),
    ),
)

INSTITUTIONAL = Layout(
    "Institutional",
    "facility_details",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("rejection_status_cd", 1, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("bill_type_frequency_cd", 1, "s"),
        ("admission_source_cd", 2, "s"),
        ("admission_type_cd", 1, "s"),
        ("drg_group_cd", 3, "s"),
        ("pricing_cd", 1, "s"),
        ("admission_dt", 10, "d"),
        ("discharge_dt", 10, "d"),
        ("patient_status_cd", 2, "s"),
        ("provider_drg_assigned_cd", 7, "s"),
        ("ub_type_of_bill_cd", 3, "s"),
        ("out_patient_apl_grp", 2, "s"),
        ("apl_proc_group_cd", 5, "s"),
        ("grouper_version_nbr", 3, "s"),
        ("soi_cd", 1, "s"),
        ("inpatient_admissions", 3, "i"),
        ("covered_days", 5, "i"),
        ("admission_diag_cd", 8, "s"),
        ("icd_version", 2, "s"),
    ),
    STATUS_KEY,
)

PROFESSIONAL = Layout(
    "NIPS",
    "professional_details",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("rejection_status_cd", 1, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("place_of_service_cd", 2, "s"),
        ("referring_practitioner_id", 12, "s"),
        ("originating_place_cd", 3, "s"),
        ("destination_place_cd", 3, "s"),
        ("allowed_units_quan", 7, "q"),
        ("total_units_quan", 10, "q"),
        ("special_physician_npi", 10, "s"),
        ("seq_line_nbr", 2, "s"),
    ),
)

COMPOUND_DRUGS = Layout(
    "Pharmacy_Prior_Authorization",
    "raw_compound_drugs_detail",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("national_drug_cd", 11, "s"),
        ("compound_disp_unit_cd", 1, "s"),
        ("compound_dosage_form_cd", 2, "s"),
        ("ingr_quan", 10, "q"),
    ),
)

PROCEDURE = Layout(
    "Procedure",
    "claim_procedures",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("rejection_status_cd", 1, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("proc_cd", 8, "s"),
        ("proc_prefix_cd", 1, "s"),
        ("proc_dt", 10, "d"),
        ("primary_proc_ind", 1, "s"),
        ("proc_modifier_cd1", 2, "s"),
        ("proc_modifier_cd2", 2, "s"),
        ("proc_modifier_cd3", 2, "s"),
        ("proc_modifier_cd4", 2, "s"),
        ("icd_version", 2, "s"),
        ("seq_line_nbr", 2, "s"),
    ),
)

REVENUE = Layout(
    "Revenue_Codes",
    "claim_revenue_lines",
    (
        ("dcn", 15, "s"),
        ("service_line_nbr", 2, "s"),
        ("rejection_status_cd", 1, "s"),
        ("recipient_id", 9, "s"),
        ("adjudicated_dt", 10, "d"),
        ("revenue_cd", 4, "s"),
        ("revenue_hcpcs_cd", 8, "s"),
        ("revenue_hcpcs_mod1_cd", 2, "s"),
        ("revenue_hcpcs_mod2_cd", 2, "s"),
        ("revenue_hcpcs_mod3_cd", 2, "s"),
        ("revenue_hcpcs_mod4_cd", 2, "s"),
        ("ndc_number1", 11, "s"),
        ("ndc_quantity1", 11, "q"),
        ("ndc_number2", 11, "s"),
        ("ndc_quantity2", 11, "q"),
        ("ndc_number3", 11, "s"),
        ("ndc_quantity3", 11, "q"),
        ("revenue_non_covered_charge_amt", 11, "m"),
        ("revenue_total_charge_amt", 11, "m"),
        ("seq_line_nbr", 3, "s"),
        ("eapg_cd", 5, "s"),
        ("eapg_type_cd", 2, "s"),
        ("eapg_catg_cd", 2, "s"),
    ),
)

# The twelve loadable feeds, in delivery order.
LAYOUTS: dict[str, Layout] = {
    layout.feed_name: layout
    for layout in (
        ADJUSTMENTS,
        MAIN_CLAIMS,
        IMMUNIZATION,
        LEAD,
        PHARMACY,
        RECIPIENT_FLAGS,
        DIAGNOSIS,
        INSTITUTIONAL,
        PROFESSIONAL,
        COMPOUND_DRUGS,
        PROCEDURE,
        REVENUE,
    )
}

# Feed names a delivery may carry: the twelve loadable ones plus a second
# immunization file that has no layout.
UNLOADED_FEEDS = ("ICARE_Immunization_Data",)
ALL_FEEDS = (*LAYOUTS.keys(), *UNLOADED_FEEDS)
