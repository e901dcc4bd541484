"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over views named like the warehouse
tables.  The statements are written from the rules of each step, not from
the Spark code, and serve as independent checks of the jobs in
``carelake.plans.jobs``.  Release parameters take their usual defaults
(35 for derived tables, 36 for the incoming delivery).
"""

from __future__ import annotations

_K4 = "dcn, service_line_nbr, recipient_id, adjudicated_dt"
_PHARMACY_TIEBREAK = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "service_from_dt catg_of_service_cd record_id_cd provider_id provider_type_cd data_type_cd document_cd "
        "payee_id prior_approval_cd national_drug_cd drug_days_supply_nbr drug_quan_allow "
        "drug_specific_therapeutic_class_cd primary_care_provider_id provider_npi prescribing_practitioner_id "
        "prescription_nbr compound_cd refill_nbr nbr_refills_auth drug_daw_cd prescription_dt "
        "prescribing_last_name label_name generic_cd_nbr drug_strength_desc generic_ind generic_sequence_nbr "
        "encounter_price_amt net_liability_amt copay_amt"
    ).split()
)
_HEADER_TIEBREAK = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "service_from_dt service_thru_dt catg_of_service_cd record_id_cd provider_id provider_type_cd data_type_cd "
        "document_cd payee_id prior_approval_cd provider_npi encounter_price_amt net_liability_amt "
        "medicare_bill_provider_taxonomy provider_taxonomy provider_charge_amt copay_amt"
    ).split()
)

_STAGING_CTES = f"""
accepted AS (
  SELECT * FROM claim_headers
  WHERE rejection_status_cd = 'N' AND dcn IS NOT NULL AND service_line_nbr IS NOT NULL
    AND recipient_id IS NOT NULL AND adjudicated_dt IS NOT NULL AND release_num <= 35
),
first_copy AS (
  -- The lowest release; among copies of that release, values before NULLs,
  -- compared column by column in table order.
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY {_K4} ORDER BY release_num, {_HEADER_TIEBREAK}) = 1
),
voided AS (
  SELECT {_K4}, min(release_num) AS void_release
  FROM adjustments WHERE upper(void_ind) = 'Y' AND release_num <= 35 GROUP BY ALL
),
corrections AS (
  SELECT {_K4}, release_num AS correction_release, corrected_net_liability_amt,
         count(*) OVER (PARTITION BY {_K4}) AS correction_count
  FROM adjustments WHERE void_ind = '' AND release_num <= 35
  QUALIFY row_number() OVER (PARTITION BY {_K4}
                             ORDER BY release_num DESC, corrected_net_liability_amt DESC NULLS LAST) = 1
),
unvoided AS (
  SELECT f.* FROM first_copy f ANTI JOIN voided v USING ({_K4})
),
staged AS (
  SELECT u.*,
    CASE WHEN u.net_liability_amt IS NULL OR u.encounter_price_amt IS NULL THEN NULL
         ELSE greatest(u.net_liability_amt, u.encounter_price_amt) END AS base_price_amt,
    CASE WHEN c.correction_count IS NOT NULL THEN c.corrected_net_liability_amt
         WHEN u.encounter_price_amt IN (9999.99, 99999.99)
              AND TRY_CAST(u.catg_of_service_cd AS INTEGER) = 30 THEN 0
         WHEN u.net_liability_amt IS NULL OR u.encounter_price_amt IS NULL THEN NULL
         ELSE greatest(u.net_liability_amt, u.encounter_price_amt) END AS adjusted_price_amt
  FROM unvoided u LEFT JOIN corrections c USING ({_K4})
),
header_releases AS (
  SELECT DISTINCT {_K4}, release_num AS header_release FROM accepted
)"""


def _staged_detail(table: str, cols: str, name: str) -> str:
    qualified = ", ".join(f"d.{c.strip()}" for c in cols.split(","))
    return f""",
{name} AS (
  SELECT {qualified}, min(h.header_release) AS release_num
  FROM {table} d JOIN header_releases h
    ON d.dcn = h.dcn AND d.service_line_nbr = h.service_line_nbr AND d.recipient_id = h.recipient_id
   AND d.adjudicated_dt = h.adjudicated_dt AND d.rejection_status_cd = 'N' AND d.release_num <= h.header_release
  GROUP BY ALL
),
{name}_live AS (
  SELECT * FROM {name} ANTI JOIN voided USING ({_K4})
)"""


_DIAG_COLS = (
    "dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt, diag_cd, primary_diag_ind, "
    "trauma_ind, diag_prefix_cd, poa_claim_cd, icd_version"
)
_REV_COLS = (
    "dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt, revenue_cd, revenue_hcpcs_cd, "
    "revenue_hcpcs_mod1_cd, revenue_hcpcs_mod2_cd, revenue_hcpcs_mod3_cd, revenue_hcpcs_mod4_cd, ndc_number1, "
    "ndc_quantity1, ndc_number2, ndc_quantity2, ndc_number3, ndc_quantity3, revenue_non_covered_charge_amt, "
    "revenue_total_charge_amt, seq_line_nbr, eapg_cd, eapg_type_cd, eapg_catg_cd"
)
_PROC_COLS = (
    "dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt, proc_cd, proc_prefix_cd, proc_dt, "
    "primary_proc_ind, proc_modifier_cd1, proc_modifier_cd2, proc_modifier_cd3, proc_modifier_cd4, icd_version, "
    "seq_line_nbr"
)
_FAC_CTE = f""",
facility AS (
  SELECT d.dcn, d.service_line_nbr, d.recipient_id, d.adjudicated_dt, d.ub_type_of_bill_cd
  FROM facility_details d JOIN header_releases h
    ON d.dcn = h.dcn AND d.service_line_nbr = h.service_line_nbr AND d.recipient_id = h.recipient_id
   AND d.adjudicated_dt = h.adjudicated_dt AND d.rejection_status_cd = 'N' AND d.release_num <= h.header_release
  QUALIFY row_number() OVER (PARTITION BY d.dcn, d.service_line_nbr, d.recipient_id, d.adjudicated_dt
                             ORDER BY h.header_release, d.ub_type_of_bill_cd) = 1
)"""

STAGED_BASE_PRICES = f"""
WITH {_STAGING_CTES}
SELECT {_K4}, net_liability_amt, encounter_price_amt, CAST(base_price_amt AS DECIMAL(13,2)) AS base_price_amt
FROM staged
"""

ZEROED_SENTINEL_PRICES = f"""
WITH {_STAGING_CTES}
SELECT {_K4}, catg_of_service_cd, encounter_price_amt,
       CAST(base_price_amt AS DECIMAL(13,2)) AS price_before, CAST(0 AS DECIMAL(13,2)) AS adjusted_price_amt
FROM staged
WHERE encounter_price_amt IN (9999.99, 99999.99) AND TRY_CAST(catg_of_service_cd AS INTEGER) = 30
"""

CORRECTED_PRICES = f"""
WITH {_STAGING_CTES}
SELECT s.dcn, s.service_line_nbr, s.recipient_id, s.adjudicated_dt, c.correction_release,
       c.correction_count, c.corrected_net_liability_amt AS adjusted_price_amt
FROM staged s JOIN corrections c USING ({_K4})
"""

VOIDED_CLAIMS = f"""
WITH {_STAGING_CTES}
SELECT f.dcn, f.service_line_nbr, f.recipient_id, f.adjudicated_dt, v.void_release
FROM first_copy f JOIN voided v USING ({_K4})
"""

STAGED_DIAGNOSIS_RECORDS = f"""
WITH {_STAGING_CTES}{_staged_detail("claim_diagnoses", _DIAG_COLS, "diag")}
SELECT * FROM diag
"""

STAGED_PHARMACY = f"""
WITH pharm AS (SELECT * FROM pharmacy_claims WHERE release_num <= 35),
voided AS (
  SELECT DISTINCT {_K4} FROM adjustments WHERE upper(void_ind) = 'Y' AND release_num <= 35
),
corrections AS (
  SELECT {_K4}, corrected_net_liability_amt FROM adjustments WHERE void_ind = '' AND release_num <= 35
  QUALIFY row_number() OVER (PARTITION BY {_K4}
                             ORDER BY release_num DESC, corrected_net_liability_amt DESC NULLS LAST) = 1
),
keyed AS (
  SELECT * FROM pharm
  WHERE dcn IS NOT NULL AND service_line_nbr IS NOT NULL AND recipient_id IS NOT NULL AND adjudicated_dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_K4}
                             ORDER BY release_num, {_PHARMACY_TIEBREAK}) = 1
),
kept AS (
  SELECT k.*, c.corrected_net_liability_amt, c.dcn IS NOT NULL AS corrected
  FROM (SELECT * FROM keyed ANTI JOIN voided USING ({_K4})) k
  LEFT JOIN corrections c USING ({_K4})
  UNION ALL
  SELECT *, NULL, false FROM pharm
  WHERE dcn IS NULL OR service_line_nbr IS NULL OR recipient_id IS NULL OR adjudicated_dt IS NULL
)
SELECT {_K4}, service_from_dt, provider_id, national_drug_cd, encounter_price_amt, net_liability_amt,
  CAST(CASE WHEN corrected THEN corrected_net_liability_amt
            WHEN net_liability_amt IS NULL OR encounter_price_amt IS NULL THEN NULL
            ELSE greatest(net_liability_amt, encounter_price_amt) END AS DECIMAL(13,2)) AS adjusted_price_amt,
  release_num
FROM kept
"""

DIAGNOSIS_CODE_COUNTS = f"""
WITH {_STAGING_CTES}{_staged_detail("claim_diagnoses", _DIAG_COLS, "diag")}
SELECT recipient_id, diag_cd, icd_version, count(*) AS icd_count FROM diag_live GROUP BY ALL
"""

COHORT_MEMBERSHIP = f"""
WITH {_STAGING_CTES}{_staged_detail("claim_diagnoses", _DIAG_COLS, "diag")},
counts AS (SELECT recipient_id, diag_cd, icd_version, count(*) AS icd_count FROM diag_live GROUP BY ALL),
rules AS (
  SELECT list_name AS family, group_name, code, incl_excl FROM code_lists
  WHERE list_name IN ('primary_rules', 'mental_health_rules', 'pregnancy_rules')
),
sums AS (
  SELECT c.recipient_id, r.family, r.group_name,
         CAST(coalesce(sum(CASE WHEN r.incl_excl = 'I' THEN c.icd_count END), 0) AS BIGINT) AS incl_count,
         CAST(coalesce(sum(CASE WHEN r.incl_excl = 'E' THEN c.icd_count END), 0) AS BIGINT) AS excl_count
  FROM counts c JOIN rules r ON c.diag_cd = r.code
  GROUP BY ALL
)
SELECT *, CASE WHEN incl_count + excl_count > 0 THEN incl_count::DOUBLE / (incl_count + excl_count) END AS incl_ratio,
       coalesce(incl_count::DOUBLE / nullif(incl_count + excl_count, 0)
                >= CASE WHEN group_name = 'SCD' THEN 0.75 ELSE 1.0 END AND incl_count >= 1, false) AS qualifies
FROM sums
"""

RISK_ANCHOR_DATES = """
WITH cur AS (SELECT release_date FROM deliveries WHERE release_num = 35),
anchors AS (
  SELECT e.recipient_id, 'current' AS anchor, cur.release_date AS anchor_date FROM enrollees e, cur
  UNION ALL SELECT recipient_id, 'engagement', engagement_date FROM enrollees
  UNION ALL SELECT recipient_id, 'enrollment', initial_enrollment_date FROM enrollees
  UNION ALL SELECT recipient_id, 'randomization', randomization_date FROM enrollees
  UNION ALL SELECT recipient_id, 'program', program_date FROM enrollees
)
SELECT recipient_id, anchor, anchor_date, CAST(anchor_date - INTERVAL 12 MONTH AS DATE) AS window_start
FROM anchors WHERE anchor_date IS NOT NULL
"""

INPATIENT_FACILITY_TYPES = f"""
WITH {_STAGING_CTES}{_FAC_CTE}
SELECT s.dcn, s.service_line_nbr, s.recipient_id, s.adjudicated_dt,
       TRY_CAST(f.ub_type_of_bill_cd AS INTEGER) AS bill_type, 'INPATIENT' AS category1,
       CASE WHEN TRY_CAST(f.ub_type_of_bill_cd AS INTEGER) % 10 = 0 THEN 'OTHER'
            WHEN TRY_CAST(f.ub_type_of_bill_cd AS INTEGER) BETWEEN 111 AND 129 THEN 'INPATIENT'
            WHEN TRY_CAST(f.ub_type_of_bill_cd AS INTEGER) BETWEEN 211 AND 289 THEN 'SNF'
            WHEN TRY_CAST(f.ub_type_of_bill_cd AS INTEGER) BETWEEN 811 AND 829 THEN 'HOSPICE'
            ELSE 'OTHER' END AS category2
FROM staged s JOIN facility f USING ({_K4})
WHERE s.record_id_cd = 'I'
"""

INPATIENT_STAY_COUNTS = f"""
WITH {_STAGING_CTES}{_FAC_CTE}{_staged_detail("claim_revenue_lines", _REV_COLS, "rev")}{_staged_detail("claim_procedures", _PROC_COLS, "proc")},
ip AS (SELECT s.* FROM staged s JOIN facility f USING ({_K4}) WHERE s.record_id_cd = 'I'),
rev_n AS (
  SELECT {_K4}, count(*) FILTER (WHERE revenue_cd <> '0001') AS n,
         bool_or(revenue_cd IN ('0450', '0451', '0452', '0456', '0459', '0981')) AS has_ed
  FROM rev_live GROUP BY ALL
),
proc_n AS (SELECT {_K4}, count(proc_cd) AS n FROM proc_live GROUP BY ALL)
SELECT ip.dcn, ip.service_line_nbr, ip.recipient_id, ip.adjudicated_dt,
       CAST(coalesce(r.n, 0) AS INTEGER) AS service_count,
       CAST(coalesce(p.n, 0) AS INTEGER) AS procedure_count,
       CAST(ip.service_thru_dt - ip.service_from_dt + 1 AS INTEGER) AS visit_inpatient_days,
       coalesce(r.has_ed, false) AS has_ed
FROM ip LEFT JOIN rev_n r USING ({_K4}) LEFT JOIN proc_n p USING ({_K4})
"""

OUTPATIENT_SERVICE_COUNTS = f"""
WITH {_STAGING_CTES}{_FAC_CTE}{_staged_detail("claim_revenue_lines", _REV_COLS, "rev")},
op AS (SELECT s.* FROM staged s JOIN facility f USING ({_K4}) WHERE s.record_id_cd = 'O'),
rev_n AS (SELECT {_K4}, count(*) AS n FROM rev_live GROUP BY ALL)
SELECT op.dcn, op.service_line_nbr, op.recipient_id, op.adjudicated_dt,
       CAST(CASE WHEN coalesce(r.n, 0) = 1 THEN 1 ELSE coalesce(r.n, 0) - 1 END AS INTEGER) AS service_count,
       0 AS procedure_count, 0 AS visit_inpatient_days, 1 AS encounter
FROM op LEFT JOIN rev_n r USING ({_K4})
"""

FEED_ROUTING = """
WITH names(feed_name, loadable) AS (VALUES
  ('Adjustments', true), ('Main_Claims', true), ('Cornerstone_Immunization', true), ('Lead', true),
  ('Pharmacy', true), ('Recipient_Flags', true), ('Diagnosis', true), ('Institutional', true), ('NIPS', true),
  ('Pharmacy_Prior_Authorization', true), ('Procedure', true), ('Revenue_Codes', true),
  ('ICARE_Immunization_Data', false))
SELECT f.file_name, n.feed_name, coalesce(n.loadable, false) AS loadable, count(*) AS line_count
FROM feed_lines f LEFT JOIN names n ON f.file_name = n.feed_name
GROUP BY ALL
"""

MAIN_CLAIMS_FEED = """
WITH l AS (SELECT line_no, line FROM feed_lines WHERE file_name = 'Main_Claims'),
f AS (
  SELECT line_no,
    trim(substr(line, 1, 15)) AS dcn, trim(substr(line, 16, 2)) AS service_line_nbr,
    trim(substr(line, 18, 1)) AS rejection_status_cd, trim(substr(line, 19, 9)) AS recipient_id,
    trim(substr(line, 28, 10)) AS adj, trim(substr(line, 38, 10)) AS sfrom, trim(substr(line, 48, 10)) AS sthru,
    trim(substr(line, 58, 3)) AS catg_of_service_cd, trim(substr(line, 61, 1)) AS record_id_cd,
    trim(substr(line, 62, 12)) AS provider_id, trim(substr(line, 74, 3)) AS provider_type_cd,
    trim(substr(line, 77, 1)) AS data_type_cd, trim(substr(line, 78, 2)) AS document_cd,
    trim(substr(line, 80, 16)) AS payee_id, trim(substr(line, 96, 1)) AS prior_approval_cd,
    trim(substr(line, 97, 10)) AS provider_npi, trim(substr(line, 107, 11)) AS enc,
    trim(substr(line, 118, 11)) AS net, trim(substr(line, 129, 10)) AS medicare_bill_provider_taxonomy,
    trim(substr(line, 139, 10)) AS provider_taxonomy, trim(substr(line, 149, 11)) AS charge,
    trim(substr(line, 160, 11)) AS copay
  FROM l
)
SELECT line_no, dcn, service_line_nbr, rejection_status_cd, recipient_id,
  CASE WHEN regexp_full_match(adj, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(adj AS DATE) END AS adjudicated_dt,
  CASE WHEN regexp_full_match(sfrom, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(sfrom AS DATE) END AS service_from_dt,
  CASE WHEN regexp_full_match(sthru, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(sthru AS DATE) END AS service_thru_dt,
  catg_of_service_cd, record_id_cd, provider_id, provider_type_cd, data_type_cd, document_cd, payee_id,
  prior_approval_cd, provider_npi,
  CASE WHEN regexp_full_match(enc, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST(enc AS DECIMAL(13,2)) END AS encounter_price_amt,
  CASE WHEN regexp_full_match(net, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST(net AS DECIMAL(13,2)) END AS net_liability_amt,
  medicare_bill_provider_taxonomy, provider_taxonomy,
  CASE WHEN regexp_full_match(charge, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST(charge AS DECIMAL(13,2)) END AS provider_charge_amt,
  CASE WHEN regexp_full_match(copay, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST(copay AS DECIMAL(13,2)) END AS copay_amt,
  36 AS release_num
FROM f
"""

DELIVERY_COMPLETENESS = """
WITH names(feed_name, loadable) AS (VALUES
  ('Adjustments', true), ('Main_Claims', true), ('Cornerstone_Immunization', true), ('Lead', true),
  ('Pharmacy', true), ('Recipient_Flags', true), ('Diagnosis', true), ('Institutional', true), ('NIPS', true),
  ('Pharmacy_Prior_Authorization', true), ('Procedure', true), ('Revenue_Codes', true),
  ('ICARE_Immunization_Data', false)),
present AS (SELECT DISTINCT file_name FROM feed_lines),
hits AS (SELECT n.* FROM present p JOIN names n ON p.file_name = n.feed_name)
SELECT 36 AS release_num, CAST(count(*) AS INTEGER) AS members_present,
       CAST(count(*) FILTER (WHERE loadable) AS INTEGER) AS loadable_present,
       count(*) = 13 AS complete, count(*) BETWEEN 11 AND 13 AS already_unpacked
FROM hits
"""

_PROF_COLS = (
    "dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt, place_of_service_cd, "
    "referring_practitioner_id, originating_place_cd, destination_place_cd, allowed_units_quan, total_units_quan, "
    "special_physician_npi, seq_line_nbr"
)

CLAIM_CATEGORIES = f"""
WITH {_STAGING_CTES}{_FAC_CTE}{_staged_detail("claim_revenue_lines", _REV_COLS, "rev")}{_staged_detail("claim_procedures", _PROC_COLS, "proc")}{_staged_detail("professional_details", _PROF_COLS, "prof")},
with_fac AS (
  SELECT s.*, f.ub_type_of_bill_cd, f.dcn IS NOT NULL AS has_facility
  FROM staged s LEFT JOIN facility f USING ({_K4})
),
rev_stats AS (
  SELECT {_K4}, count(*) AS n_lines, count(*) FILTER (WHERE revenue_cd <> '0001') AS billed,
         bool_or(revenue_cd IN ('0450', '0451', '0452', '0456', '0459', '0981')) AS has_ed
  FROM rev_live GROUP BY ALL
),
proc_n AS (SELECT {_K4}, count(proc_cd) AS n FROM proc_live GROUP BY ALL),
ip AS (
  SELECT w.dcn, w.service_line_nbr, w.recipient_id, w.adjudicated_dt, 'INPATIENT' AS category1,
    CASE WHEN TRY_CAST(w.ub_type_of_bill_cd AS INTEGER) % 10 = 0 THEN 'OTHER'
         WHEN TRY_CAST(w.ub_type_of_bill_cd AS INTEGER) BETWEEN 111 AND 129 THEN 'INPATIENT'
         WHEN TRY_CAST(w.ub_type_of_bill_cd AS INTEGER) BETWEEN 211 AND 289 THEN 'SNF'
         WHEN TRY_CAST(w.ub_type_of_bill_cd AS INTEGER) BETWEEN 811 AND 829 THEN 'HOSPICE'
         ELSE 'OTHER' END AS category2,
    coalesce(r.has_ed, false) AS has_ed,
    CAST(coalesce(r.billed, 0) AS INTEGER) AS service_count,
    CAST(coalesce(p.n, 0) AS INTEGER) AS procedure_count,
    CAST(w.service_thru_dt - w.service_from_dt + 1 AS INTEGER) AS visit_inpatient_days
  FROM with_fac w LEFT JOIN rev_stats r USING ({_K4}) LEFT JOIN proc_n p USING ({_K4})
  WHERE w.record_id_cd = 'I' AND w.has_facility
),
ip_rows AS (
  SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, category1, category2,
         CASE WHEN has_ed THEN 'EMERGENCY_IP' ELSE category2 || '_IP' END AS category3,
         service_count, procedure_count, visit_inpatient_days
  FROM ip
),
op_lines AS (
  SELECT w.dcn, w.service_line_nbr, w.recipient_id, w.adjudicated_dt, r.revenue_cd, r.revenue_hcpcs_cd
  FROM with_fac w LEFT JOIN rev_live r USING ({_K4})
  WHERE w.record_id_cd = 'O' AND w.has_facility
),
hcpcs AS (
  SELECT code, max(CASE category WHEN 'OUTPATIENT_OP' THEN 3 WHEN 'AMBULANCE_OP' THEN 8
                                 WHEN 'DME_OP' THEN 9 WHEN 'HOME_HEALTH_OP' THEN 10 END) AS rank
  FROM code_lists WHERE list_name = 'hcpcs_categories' GROUP BY code
),
ranked AS (
  SELECT l.*,
    coalesce(h.rank, CASE WHEN length(l.revenue_cd) <> 4 THEN 15
      WHEN l.revenue_cd BETWEEN '0450' AND '0452' OR l.revenue_cd IN ('0456', '0459', '0981') THEN 1
      WHEN l.revenue_cd BETWEEN '0360' AND '0362'
           OR l.revenue_cd IN ('0367', '0369', '0481', '0490', '0499', '0790', '0799') THEN 2
      WHEN l.revenue_cd BETWEEN '0760' AND '0762' OR l.revenue_cd = '0769' THEN 4
      WHEN l.revenue_cd BETWEEN '0420' AND '0424' OR l.revenue_cd BETWEEN '0429' AND '0434'
           OR l.revenue_cd BETWEEN '0439' AND '0444' OR l.revenue_cd IN ('0449', '0480', '0489', '0739', '0809', '0859', '0889')
           OR l.revenue_cd BETWEEN '0482' AND '0483' OR l.revenue_cd BETWEEN '0720' AND '0724'
           OR l.revenue_cd BETWEEN '0729' AND '0732' OR l.revenue_cd BETWEEN '0800' AND '0804'
           OR l.revenue_cd BETWEEN '0820' AND '0825' OR l.revenue_cd BETWEEN '0829' AND '0835'
           OR l.revenue_cd BETWEEN '0839' AND '0845' OR l.revenue_cd BETWEEN '0849' AND '0855'
           OR l.revenue_cd BETWEEN '0880' AND '0882' OR l.revenue_cd BETWEEN '0900' AND '0919'
           OR l.revenue_cd BETWEEN '0944' AND '0945' OR l.revenue_cd BETWEEN '1000' AND '1005' THEN 5
      WHEN l.revenue_cd BETWEEN '0320' AND '0324' OR l.revenue_cd BETWEEN '0329' AND '0333'
           OR l.revenue_cd IN ('0335', '0359', '0409') OR l.revenue_cd BETWEEN '0339' AND '0344'
           OR l.revenue_cd BETWEEN '0349' AND '0352' OR l.revenue_cd BETWEEN '0400' AND '0404'
           OR l.revenue_cd BETWEEN '0610' AND '0619' THEN 6
      WHEN l.revenue_cd BETWEEN '0300' AND '0307' OR l.revenue_cd BETWEEN '0309' AND '0312'
           OR l.revenue_cd IN ('0314', '0319') THEN 7
      ELSE 15 END) AS line_rank
  FROM op_lines l LEFT JOIN hcpcs h ON l.revenue_hcpcs_cd = h.code
),
op_rows AS (
  SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, 'OUTPATIENT' AS category1,
    CASE min(line_rank) WHEN 1 THEN 'EMERGENCY' WHEN 2 THEN 'OUTPATIENT_SURGERY' WHEN 3 THEN 'OUTPATIENT'
      WHEN 4 THEN 'OBSERVATION' WHEN 5 THEN 'OTHER' WHEN 6 THEN 'RADIOLOGY' WHEN 7 THEN 'LABORATORY'
      WHEN 15 THEN 'UNCLASSIFIED' ELSE 'ANCILLARY' END AS category2,
    CASE min(line_rank) WHEN 8 THEN 'AMBULANCE_OP' WHEN 9 THEN 'DME_OP' WHEN 10 THEN 'HOME_HEALTH_OP'
      WHEN 15 THEN 'UNCLASSIFIED' WHEN 1 THEN 'EMERGENCY_OP' WHEN 2 THEN 'OUTPATIENT_SURGERY_OP'
      WHEN 3 THEN 'OUTPATIENT_OP' WHEN 4 THEN 'OBSERVATION_OP' WHEN 5 THEN 'OTHER_OP' WHEN 6 THEN 'RADIOLOGY_OP'
      ELSE 'LABORATORY_OP' END AS category3,
    CAST(CASE WHEN count(revenue_cd) = 1 THEN 1 ELSE count(revenue_cd) - 1 END AS INTEGER) AS service_count,
    0 AS procedure_count, 0 AS visit_inpatient_days
  FROM ranked GROUP BY dcn, service_line_nbr, recipient_id, adjudicated_dt
),
prof_lines AS (
  SELECT w.dcn, w.service_line_nbr, w.recipient_id, w.adjudicated_dt, p.proc_cd, n.place_of_service_cd
  FROM with_fac w JOIN prof_live n USING ({_K4}) JOIN proc_live p USING ({_K4})
  WHERE NOT (w.record_id_cd IN ('I', 'O') AND w.has_facility)
  QUALIFY row_number() OVER (PARTITION BY w.dcn, w.service_line_nbr, w.recipient_id, w.adjudicated_dt
                             ORDER BY p.proc_cd, n.place_of_service_cd) = 1
),
proc_cat AS (
  SELECT code, min(category) AS category FROM code_lists WHERE list_name = 'procedure_categories' GROUP BY code
),
prof_rows AS (
  SELECT l.dcn, l.service_line_nbr, l.recipient_id, l.adjudicated_dt, 'NIPS' AS category1,
    coalesce(c.category, 'OTHER') AS category2,
    CASE
      WHEN coalesce(c.category, 'OTHER') = 'OUTPATIENT_VISIT' THEN
        CASE WHEN l.proc_cd IN ('99441', '99442', '99443', '99444', '99445', '99446', '99447', '99448', '99449',
                                'G0425', 'G0426', 'G0427') THEN 'TELEPHONE_VISIT'
             WHEN l.place_of_service_cd = 'A' THEN 'OFFICE_VISIT'
             WHEN l.place_of_service_cd = 'C' THEN 'HOSPITAL_OUTPATIENT_VISIT'
             WHEN l.place_of_service_cd = 'F' THEN 'RURAL_HEALTH_CLINIC_VISIT'
             WHEN l.place_of_service_cd = 'K' THEN 'HOME_VISIT'
             ELSE 'OTHER_OUTPATIENT_VISIT' END
      WHEN c.category = 'MENTAL_COMMUNITY_HEALTH' THEN
        CASE WHEN l.proc_cd LIKE 'H%' THEN 'COMMUNITY_HEALTH_PROF' ELSE 'MENTAL_HEALTH_PROF' END
      WHEN c.category = 'CONSULTATION' THEN
        CASE l.place_of_service_cd WHEN 'A' THEN 'OFFICE_CONSULT' WHEN 'B' THEN 'INPATIENT_CONSULT'
             WHEN 'C' THEN 'OUTPATIENT_CONSULT' ELSE 'OTHER_CONSULT' END
      WHEN coalesce(c.category, 'OTHER') IN ('LABORATORY', 'EMERGENCY', 'INPATIENT', 'RADIOLOGY', 'IMMUNIZATION',
                                            'SURGERY', 'OTHER') THEN coalesce(c.category, 'OTHER') || '_PROF'
      ELSE c.category END AS category3,
    0 AS service_count, 0 AS procedure_count, 0 AS visit_inpatient_days
  FROM prof_lines l LEFT JOIN proc_cat c ON l.proc_cd = c.code
),
all_rows AS (
  SELECT * FROM ip_rows UNION ALL SELECT * FROM op_rows UNION ALL SELECT * FROM prof_rows
),
rollup(category1, category2, category3, rollup_category, visit) AS (VALUES
  ('INPATIENT', 'INPATIENT', 'EMERGENCY_IP', 'ED', 1), ('INPATIENT', 'INPATIENT', 'INPATIENT_IP', 'INPATIENT', 1),
  ('INPATIENT', 'HOSPICE', 'HOSPICE_IP', 'OTHER', 1), ('INPATIENT', 'OTHER', 'OTHER_IP', 'OTHER', 1),
  ('INPATIENT', 'SNF', 'SNF_IP', 'OTHER', 1),
  ('NIPS', 'EMERGENCY', 'EMERGENCY_PROF', 'ED', 0), ('NIPS', 'CONSULTATION', 'INPATIENT_CONSULT', 'INPATIENT', 0),
  ('NIPS', 'INPATIENT', 'INPATIENT_PROF', 'INPATIENT', 0),
  ('NIPS', 'ADMINISTERED_DRUGS', 'ADMINISTERED_DRUGS', 'OTHER', 0),
  ('NIPS', 'ADMINISTRATION_OF_DRUGS', 'ADMINISTRATION_OF_DRUGS', 'OTHER', 0),
  ('NIPS', 'CONSULTATION', 'OTHER_CONSULT', 'OTHER', 0), ('NIPS', 'DENTAL_PROCEDURES', 'DENTAL_PROCEDURES', 'OTHER', 0),
  ('NIPS', 'IMMUNIZATION', 'IMMUNIZATION_PROF', 'OTHER', 0), ('NIPS', 'LABORATORY', 'LABORATORY_PROF', 'OTHER', 0),
  ('NIPS', 'MENTAL_COMMUNITY_HEALTH', 'COMMUNITY_HEALTH_PROF', 'OTHER', 0),
  ('NIPS', 'MENTAL_COMMUNITY_HEALTH', 'MENTAL_HEALTH_PROF', 'OTHER', 0), ('NIPS', 'OTHER', 'OTHER_PROF', 'OTHER', 0),
  ('NIPS', 'RADIOLOGY', 'RADIOLOGY_PROF', 'OTHER', 0), ('NIPS', 'SURGERY', 'SURGERY_PROF', 'OTHER', 0),
  ('NIPS', 'TRANSPORTATION', 'TRANSPORTATION', 'OTHER', 0),
  ('NIPS', 'CONSULTATION', 'OFFICE_CONSULT', 'OUTPATIENT', 1), ('NIPS', 'CONSULTATION', 'OUTPATIENT_CONSULT', 'OUTPATIENT', 1),
  ('NIPS', 'OUTPATIENT_VISIT', 'HOME_VISIT', 'OUTPATIENT', 1),
  ('NIPS', 'OUTPATIENT_VISIT', 'HOSPITAL_OUTPATIENT_VISIT', 'OUTPATIENT', 1),
  ('NIPS', 'OUTPATIENT_VISIT', 'OFFICE_VISIT', 'OUTPATIENT', 1),
  ('NIPS', 'OUTPATIENT_VISIT', 'OTHER_OUTPATIENT_VISIT', 'OUTPATIENT', 1),
  ('NIPS', 'OUTPATIENT_VISIT', 'RURAL_HEALTH_CLINIC_VISIT', 'OUTPATIENT', 1),
  ('NIPS', 'OUTPATIENT_VISIT', 'TELEPHONE_VISIT', 'OUTPATIENT', 1),
  ('NIPS', 'PREVENTIVE_VISIT', 'PREVENTIVE_VISIT', 'OUTPATIENT', 1),
  ('OUTPATIENT', 'EMERGENCY', 'EMERGENCY_OP', 'ED', 1), ('OUTPATIENT', 'LABORATORY', 'LABORATORY_OP', 'OTHER', 0),
  ('OUTPATIENT', 'OTHER', 'OTHER_OP', 'OTHER', 0), ('OUTPATIENT', 'RADIOLOGY', 'RADIOLOGY_OP', 'OTHER', 0),
  ('OUTPATIENT', 'OBSERVATION', 'OBSERVATION_OP', 'OTHER', 1),
  ('OUTPATIENT', 'OUTPATIENT_SURGERY', 'OUTPATIENT_SURGERY_OP', 'OTHER', 1),
  ('OUTPATIENT', 'UNCLASSIFIED', 'UNCLASSIFIED', 'OTHER', 1), ('OUTPATIENT', 'OUTPATIENT', 'OUTPATIENT_OP', 'OUTPATIENT', 1))
SELECT a.dcn, a.service_line_nbr, a.recipient_id, a.adjudicated_dt, a.category1, a.category2, a.category3,
       r.rollup_category, r.visit, a.service_count, a.procedure_count, a.visit_inpatient_days, 1 AS encounter
FROM all_rows a LEFT JOIN rollup r USING (category1, category2, category3)
"""

_CATEGORIES_WITH_DATES = CLAIM_CATEGORIES.replace(
    "FROM all_rows a LEFT JOIN rollup r USING (category1, category2, category3)",
    "FROM all_rows a LEFT JOIN rollup r USING (category1, category2, category3)\n"
    "JOIN staged s ON a.dcn = s.dcn AND a.service_line_nbr = s.service_line_nbr "
    "AND a.recipient_id = s.recipient_id AND a.adjudicated_dt = s.adjudicated_dt",
).replace("1 AS encounter\n", "1 AS encounter, s.service_from_dt, s.service_thru_dt\n")

RISK_TIERS_AT_ANCHORS = f"""
WITH cats AS ({_CATEGORIES_WITH_DATES}),
events AS (
  SELECT recipient_id, service_from_dt, CASE WHEN category1 = 'INPATIENT' THEN 'IP' ELSE 'ED' END AS event_type
  FROM cats WHERE category1 = 'INPATIENT' OR (upper(category1) = 'OUTPATIENT' AND rollup_category = 'ED')
),
daily AS (
  SELECT recipient_id, service_from_dt, CASE WHEN bool_or(event_type = 'IP') THEN 'IP' ELSE 'ED' END AS event_type
  FROM events WHERE service_from_dt IS NOT NULL GROUP BY ALL
),
anchors AS ({RISK_ANCHOR_DATES}),
counts AS (
  SELECT a.recipient_id, a.anchor,
         count(*) FILTER (WHERE d.event_type = 'ED') AS ed, count(*) FILTER (WHERE d.event_type = 'IP') AS ip
  FROM anchors a LEFT JOIN daily d
    ON a.recipient_id = d.recipient_id AND d.service_from_dt BETWEEN a.window_start AND a.anchor_date
  GROUP BY ALL
),
tiers AS (
  SELECT recipient_id, anchor,
         CASE WHEN ed BETWEEN 1 AND 3 OR ip = 1 THEN 'Medium' WHEN ed > 3 OR ip > 1 THEN 'High' ELSE 'Low' END AS tier
  FROM counts
)
SELECT e.recipient_id,
  max(CASE WHEN t.anchor = 'current' THEN t.tier END) AS current_risk,
  max(CASE WHEN t.anchor = 'engagement' THEN t.tier END) AS engagement_risk,
  max(CASE WHEN t.anchor = 'enrollment' THEN t.tier END) AS enrollment_risk,
  max(CASE WHEN t.anchor = 'randomization' THEN t.tier END) AS randomization_risk,
  max(CASE WHEN t.anchor = 'program' THEN t.tier END) AS program_risk,
  35 AS release_num
FROM enrollees e LEFT JOIN tiers t USING (recipient_id)
GROUP BY e.recipient_id
"""

def _flag(family: str, group: str, name: str) -> str:
    return (
        f"CAST(coalesce(max(CASE WHEN m.family = '{family}' AND m.group_name = '{group}' AND m.qualifies "
        f"THEN 1 END), 0) AS INTEGER) AS {name}"
    )


PATIENT_DIAGNOSIS_PROFILE = f"""
WITH membership AS ({COHORT_MEMBERSHIP}),
diagnosed AS (SELECT DISTINCT recipient_id FROM ({DIAGNOSIS_CODE_COUNTS})),
flags AS (
  SELECT e.recipient_id, e.program_age, e.gender,
    {_flag("primary_rules", "Asthma", "asthma")}, {_flag("primary_rules", "Diabetes", "diabetes")},
    {_flag("primary_rules", "Brain_Injury", "brain_injury")}, {_flag("primary_rules", "Epilepsy", "epilepsy")},
    {_flag("primary_rules", "Prematurity", "prematurity_dx")}, {_flag("primary_rules", "SCD", "scd")},
    {_flag("mental_health_rules", "Anxiety", "anxiety")},
    {_flag("mental_health_rules", "Attention_Deficit", "attention_deficit")},
    {_flag("mental_health_rules", "Conduct_Disorder", "conduct_disorder")},
    {_flag("mental_health_rules", "Depression", "depression")},
    {_flag("mental_health_rules", "Eating_Disorder", "eating_disorder")},
    {_flag("pregnancy_rules", "Antenatal_care", "antenatal_care")},
    {_flag("pregnancy_rules", "Delivery", "delivery")}, {_flag("pregnancy_rules", "Abortive", "abortive")}
  FROM enrollees e LEFT JOIN membership m USING (recipient_id)
  GROUP BY e.recipient_id, e.program_age, e.gender
),
shaped AS (
  SELECT f.*,
    CASE WHEN f.program_age > 3 THEN 0 ELSE f.prematurity_dx END AS prematurity,
    CASE WHEN d.recipient_id IS NULL THEN '0' ELSE '1' END AS icd_list
  FROM flags f LEFT JOIN diagnosed d USING (recipient_id)
)
SELECT recipient_id, asthma, diabetes, brain_injury, epilepsy, prematurity, scd, icd_list,
  CASE WHEN icd_list = '0' THEN 'NA' WHEN scd = 1 THEN 'SCD' WHEN prematurity = 1 THEN 'Prematurity'
       WHEN epilepsy = 1 OR brain_injury = 1 THEN 'Neurological' WHEN diabetes = 1 THEN 'Diabetes'
       WHEN asthma = 1 THEN 'Asthma' ELSE 'Other' END AS diagnosis_category,
  anxiety, attention_deficit, conduct_disorder, depression, eating_disorder, antenatal_care, delivery, abortive,
  CASE WHEN (antenatal_care = 1 OR delivery = 1 OR abortive = 1) AND program_age > 10 AND gender = 'Female'
       THEN 1 ELSE 0 END AS preg_flag,
  35 AS release_num
FROM shaped
"""

_UNION_ROWS = f"""
WITH {_STAGING_CTES},
profile AS ({PATIENT_DIAGNOSIS_PROFILE}),
flagged AS (
  SELECT s.dcn, s.service_line_nbr, s.recipient_id, s.adjudicated_dt
  FROM staged s JOIN profile p ON s.recipient_id = p.recipient_id AND p.prematurity = 1
  JOIN enrollees e ON s.recipient_id = e.recipient_id
  WHERE s.service_from_dt <= e.dob + 90
),
medical AS (
  SELECT false AS is_pharmacy, s.recipient_id, s.dcn, s.service_line_nbr, s.adjudicated_dt, s.service_from_dt
  FROM staged s ANTI JOIN flagged f USING ({_K4})
),
pharmacy AS (
  SELECT true AS is_pharmacy, recipient_id, dcn, service_line_nbr, adjudicated_dt, service_from_dt
  FROM ({STAGED_PHARMACY})
),
union_rows AS (SELECT * FROM medical UNION ALL SELECT * FROM pharmacy),
cutoffs AS (
  SELECT e.recipient_id, CAST(d.release_date - INTERVAL 2 YEAR AS DATE) AS cutoff
  FROM enrollees e JOIN deliveries d ON e.initial_release = d.release_num
)"""

TRIMMED_HISTORY_ROWS = _UNION_ROWS + """
SELECT u.is_pharmacy, u.recipient_id, u.dcn, u.service_line_nbr, u.adjudicated_dt, u.service_from_dt, c.cutoff
FROM union_rows u JOIN cutoffs c USING (recipient_id)
WHERE u.service_from_dt < c.cutoff
"""

CLAIM_MONTH_WINDOWS = _UNION_ROWS + """,
kept AS (
  SELECT u.* FROM union_rows u LEFT JOIN cutoffs c USING (recipient_id)
  WHERE c.cutoff IS NULL OR u.service_from_dt IS NULL OR u.service_from_dt >= c.cutoff
)
SELECT k.is_pharmacy, k.recipient_id, k.dcn, k.service_line_nbr, k.adjudicated_dt, k.service_from_dt,
  CASE WHEN e.recipient_id IS NULL THEN 0
       ELSE CAST(floor((k.service_from_dt - e.program_date) / 30.0) AS INTEGER) END AS month_window
FROM kept k LEFT JOIN enrollees e USING (recipient_id)
"""

_RISK_CTES = f"""
WITH cats AS ({_CATEGORIES_WITH_DATES}),
events AS (
  SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, service_from_dt, service_thru_dt,
         CASE WHEN category1 = 'INPATIENT' THEN 'IP' ELSE 'ED' END AS event_type, 1 AS encounter
  FROM cats WHERE category1 = 'INPATIENT' OR (upper(category1) = 'OUTPATIENT' AND rollup_category = 'ED')
),
daily AS (
  SELECT recipient_id, service_from_dt, CASE WHEN bool_or(event_type = 'IP') THEN 'IP' ELSE 'ED' END AS event_type,
         count(*) AS events_that_day
  FROM events WHERE service_from_dt IS NOT NULL GROUP BY ALL
),
anchors AS ({RISK_ANCHOR_DATES}),
counts AS (
  SELECT a.recipient_id, a.anchor, a.anchor_date,
         count(*) FILTER (WHERE d.event_type = 'ED') AS ed_count, count(*) FILTER (WHERE d.event_type = 'IP') AS ip_count
  FROM anchors a LEFT JOIN daily d
    ON a.recipient_id = d.recipient_id AND d.service_from_dt BETWEEN a.window_start AND a.anchor_date
  GROUP BY ALL
)"""

ACUTE_EVENTS = _RISK_CTES + "\nSELECT * FROM events\n"
EVENT_DAYS = _RISK_CTES + "\nSELECT * FROM daily\n"
LOOKBACK_COUNTS = _RISK_CTES + "\nSELECT * FROM counts\n"
TIERS_AT_ANCHORS = _RISK_CTES + """
SELECT recipient_id, anchor, ed_count, ip_count,
  CASE WHEN ed_count BETWEEN 1 AND 3 OR ip_count = 1 THEN 'Medium'
       WHEN ed_count > 3 OR ip_count > 1 THEN 'High' ELSE 'Low' END AS tier,
  ed_count > 3 OR ip_count > 1 AS meets_high
FROM counts
"""

CLAIM_ROLLUPS = f"""
SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, category1, category2, category3, rollup_category, visit
FROM ({CLAIM_CATEGORIES})
"""

PRIMARY_CONDITIONS = f"""
SELECT p.recipient_id, e.program_age, p.asthma, p.diabetes, p.brain_injury, p.epilepsy, p.prematurity, p.scd,
       p.icd_list, p.release_num
FROM ({PATIENT_DIAGNOSIS_PROFILE}) p JOIN enrollees e USING (recipient_id)
"""

PRIMARY_CATEGORIES = f"""
SELECT recipient_id, diagnosis_category FROM ({PATIENT_DIAGNOSIS_PROFILE})
"""

PREGNANCY_FLAGS = f"""
SELECT p.recipient_id, e.gender, e.program_age, p.antenatal_care, p.delivery, p.abortive, p.preg_flag, p.release_num
FROM ({PATIENT_DIAGNOSIS_PROFILE}) p JOIN enrollees e USING (recipient_id)
"""

MENTAL_HEALTH_FLAGS = f"""
SELECT recipient_id, anxiety, attention_deficit, conduct_disorder, depression, eating_disorder, release_num
FROM ({PATIENT_DIAGNOSIS_PROFILE})
"""

COHORT_FLAG_GRID = f"""
WITH membership AS ({COHORT_MEMBERSHIP}),
groups AS (
  SELECT DISTINCT list_name AS family, group_name FROM code_lists
  WHERE list_name IN ('primary_rules', 'mental_health_rules', 'pregnancy_rules') AND group_name IS NOT NULL
)
SELECT e.recipient_id, g.family, g.group_name,
       CAST(coalesce(max(CASE WHEN m.qualifies THEN 1 END), 0) AS INTEGER) AS flag
FROM enrollees e CROSS JOIN groups g
LEFT JOIN membership m ON m.recipient_id = e.recipient_id AND m.family = g.family AND m.group_name = g.group_name
GROUP BY ALL
"""

SNAPSHOT_BASE_ROWS = """
SELECT recipient_id, gender, dob, program_age, program_date, initial_enrollment_date, engagement_date,
       randomization_date, initial_release, 35 AS release_num
FROM enrollees
"""

INPATIENT_ED_START = f"""
SELECT s.dcn, s.service_line_nbr, s.recipient_id, s.adjudicated_dt, s.has_ed,
  CASE WHEN s.has_ed THEN 'EMERGENCY_IP' ELSE f.category2 || '_IP' END AS category3
FROM ({INPATIENT_STAY_COUNTS}) s JOIN ({INPATIENT_FACILITY_TYPES}) f USING ({_K4})
"""

INPATIENT_SERVICE_COUNTS = f"SELECT {_K4}, service_count FROM ({INPATIENT_STAY_COUNTS})"
INPATIENT_PROCEDURE_COUNTS = f"SELECT {_K4}, procedure_count FROM ({INPATIENT_STAY_COUNTS})"
INPATIENT_STAY_DAYS = f"SELECT {_K4}, visit_inpatient_days, 1 AS encounter FROM ({INPATIENT_STAY_COUNTS})"

ENRICHED_DIAGNOSES = f"""
WITH {_STAGING_CTES}{_staged_detail("claim_diagnoses", _DIAG_COLS, "diag")},
grouper AS (
  SELECT upper(code) AS code, icd_version, category, chronic_ind FROM code_lists WHERE list_name = 'ccs_grouper'
  QUALIFY row_number() OVER (PARTITION BY upper(code), icd_version
                             ORDER BY category NULLS FIRST, chronic_ind NULLS FIRST) = 1
)
SELECT d.dcn, d.service_line_nbr, d.rejection_status_cd, d.recipient_id, d.adjudicated_dt, d.diag_cd, d.icd_version,
       d.primary_diag_ind, g.category AS ccs_category, g.chronic_ind AS chronic_indicator
FROM diag_live d LEFT JOIN grouper g ON upper(d.diag_cd) = g.code AND d.icd_version = g.icd_version
"""

HEADERS_IN_STAGED_SHAPE = """
SELECT CAST(NULL AS BIGINT) AS pk, dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt,
       service_from_dt, service_thru_dt, catg_of_service_cd, record_id_cd, encounter_price_amt, net_liability_amt,
       CAST(NULL AS DECIMAL(13,2)) AS adjusted_price_amt, release_num
FROM claim_headers
"""

RAW_ROWS_OF_RELEASE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 35 AS release_num, count(*) FILTER (WHERE release_num = 35) AS row_count, "
    f"current_date AS load_date FROM {t}"
    for t in (
        "claim_headers", "claim_diagnoses", "facility_details", "claim_revenue_lines", "claim_procedures",
        "professional_details", "pharmacy_claims", "adjustments",
    )
)

NEW_HEADER_RECORDS = f"""
WITH target AS (SELECT * FROM claim_headers WHERE release_num < 35),
batch AS (SELECT * FROM claim_headers WHERE release_num = 35),
keyed AS (
  SELECT b.* FROM batch b
  WHERE b.dcn IS NOT NULL AND b.service_line_nbr IS NOT NULL AND b.rejection_status_cd IS NOT NULL
    AND b.recipient_id IS NOT NULL AND b.adjudicated_dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt
                             ORDER BY {_HEADER_TIEBREAK}) = 1
)
SELECT k.* FROM keyed k
WHERE NOT EXISTS (
  SELECT 1 FROM target t
  WHERE t.dcn = k.dcn AND t.service_line_nbr = k.service_line_nbr AND t.rejection_status_cd = k.rejection_status_cd
    AND t.recipient_id = k.recipient_id AND t.adjudicated_dt = k.adjudicated_dt)
UNION ALL
SELECT * FROM batch
WHERE dcn IS NULL OR service_line_nbr IS NULL OR rejection_status_cd IS NULL OR recipient_id IS NULL
   OR adjudicated_dt IS NULL
"""

TIER_HISTORY = _RISK_CTES + """,
grid AS (
  SELECT e.recipient_id, d.release_num, d.release_date FROM enrollees e CROSS JOIN deliveries d
  WHERE d.release_num <= 35
),
hist AS (
  SELECT g.recipient_id, g.release_num, g.release_date,
         count(*) FILTER (WHERE x.event_type = 'ED') AS ed_count, count(*) FILTER (WHERE x.event_type = 'IP') AS ip_count
  FROM grid g LEFT JOIN daily x
    ON g.recipient_id = x.recipient_id
   AND x.service_from_dt BETWEEN CAST(g.release_date - INTERVAL 12 MONTH AS DATE) AND g.release_date
  GROUP BY ALL
)
SELECT recipient_id, release_num, release_date, ed_count, ip_count,
  CASE WHEN ed_count BETWEEN 1 AND 3 OR ip_count = 1 THEN 'Medium'
       WHEN ed_count > 3 OR ip_count > 1 THEN 'High' ELSE 'Low' END AS tier
FROM hist
"""

TIER_TRANSITIONS = f"""
WITH h AS ({TIER_HISTORY}),
moves AS (
  SELECT a.release_num, b.tier AS from_tier, a.tier AS to_tier
  FROM h a JOIN h b ON a.recipient_id = b.recipient_id AND b.release_num = a.release_num - 1
)
SELECT release_num, from_tier, to_tier, count(*) AS enrollees FROM moves GROUP BY ALL
"""

SPEND_BY_WINDOW = f"""
WITH {_STAGING_CTES},
cats AS ({CLAIM_CATEGORIES}),
profile AS ({PATIENT_DIAGNOSIS_PROFILE}),
flagged AS (
  SELECT s.dcn, s.service_line_nbr, s.recipient_id, s.adjudicated_dt
  FROM staged s JOIN profile p ON s.recipient_id = p.recipient_id AND p.prematurity = 1
  JOIN enrollees e ON s.recipient_id = e.recipient_id
  WHERE s.service_from_dt <= e.dob + 90
),
medical AS (
  SELECT s.recipient_id, s.service_from_dt, c.rollup_category, s.adjusted_price_amt, c.visit
  FROM (SELECT * FROM staged ANTI JOIN flagged USING ({_K4})) s
  LEFT JOIN cats c USING ({_K4})
),
pharmacy AS (
  SELECT recipient_id, service_from_dt, 'PHARMACY' AS rollup_category, adjusted_price_amt, 0 AS visit
  FROM ({STAGED_PHARMACY})
),
rows_ AS (SELECT * FROM medical UNION ALL SELECT * FROM pharmacy),
cutoffs AS (
  SELECT e.recipient_id, CAST(d.release_date - INTERVAL 2 YEAR AS DATE) AS cutoff
  FROM enrollees e JOIN deliveries d ON e.initial_release = d.release_num
),
kept AS (
  SELECT r.* FROM rows_ r LEFT JOIN cutoffs c USING (recipient_id)
  WHERE c.cutoff IS NULL OR r.service_from_dt IS NULL OR r.service_from_dt >= c.cutoff
),
windowed AS (
  SELECT k.*, CASE WHEN e.recipient_id IS NULL THEN 0
                   ELSE CAST(floor((k.service_from_dt - e.program_date) / 30.0) AS INTEGER) END AS month_window
  FROM kept k LEFT JOIN enrollees e USING (recipient_id)
)
SELECT recipient_id, month_window, rollup_category, count(*) AS claims,
       CAST(sum(adjusted_price_amt) AS DECIMAL(23,2)) AS spend, CAST(coalesce(sum(visit), 0) AS BIGINT) AS visits
FROM windowed GROUP BY ALL
"""

# The categorization statement up to (and without) its final assembly, for the
# branch-level statements below.
_CATEGORY_CTES = CLAIM_CATEGORIES.split("all_rows AS (")[0].rstrip().rstrip(",")

PROFESSIONAL_CANDIDATE_LINES = _CATEGORY_CTES + f"""
SELECT w.dcn, w.service_line_nbr, w.recipient_id, w.adjudicated_dt, w.record_id_cd, p.proc_cd, n.place_of_service_cd
FROM staged w JOIN prof_live n USING ({_K4}) JOIN proc_live p USING ({_K4})
"""

OUTPATIENT_LINE_RANKS = _CATEGORY_CTES + """
SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, revenue_cd, revenue_hcpcs_cd,
  CASE WHEN r IS NULL OR r = 15 THEN 'UNCLASSIFIED' WHEN r = 1 THEN 'EMERGENCY' WHEN r = 2 THEN 'OUTPATIENT_SURGERY'
       WHEN r = 4 THEN 'OBSERVATION' WHEN r = 5 THEN 'OTHER' WHEN r = 6 THEN 'RADIOLOGY' ELSE 'LABORATORY' END AS category2,
  CASE WHEN r IS NULL OR r = 15 THEN 'UNCLASSIFIED' WHEN r = 1 THEN 'EMERGENCY_OP' WHEN r = 2 THEN 'OUTPATIENT_SURGERY_OP'
       WHEN r = 4 THEN 'OBSERVATION_OP' WHEN r = 5 THEN 'OTHER_OP' WHEN r = 6 THEN 'RADIOLOGY_OP' ELSE 'LABORATORY_OP' END
       AS category3,
  CAST(coalesce(r, 15) AS INTEGER) AS line_rank
FROM (
  SELECT l.*, CASE WHEN length(l.revenue_cd) <> 4 THEN 15
      WHEN l.revenue_cd BETWEEN '0450' AND '0452' OR l.revenue_cd IN ('0456', '0459', '0981') THEN 1
      WHEN l.revenue_cd BETWEEN '0360' AND '0362'
           OR l.revenue_cd IN ('0367', '0369', '0481', '0490', '0499', '0790', '0799') THEN 2
      WHEN l.revenue_cd BETWEEN '0760' AND '0762' OR l.revenue_cd = '0769' THEN 4
      WHEN l.revenue_cd BETWEEN '0420' AND '0424' OR l.revenue_cd BETWEEN '0429' AND '0434'
           OR l.revenue_cd BETWEEN '0439' AND '0444' OR l.revenue_cd IN ('0449', '0480', '0489', '0739', '0809', '0859', '0889')
           OR l.revenue_cd BETWEEN '0482' AND '0483' OR l.revenue_cd BETWEEN '0720' AND '0724'
           OR l.revenue_cd BETWEEN '0729' AND '0732' OR l.revenue_cd BETWEEN '0800' AND '0804'
           OR l.revenue_cd BETWEEN '0820' AND '0825' OR l.revenue_cd BETWEEN '0829' AND '0835'
           OR l.revenue_cd BETWEEN '0839' AND '0845' OR l.revenue_cd BETWEEN '0849' AND '0855'
           OR l.revenue_cd BETWEEN '0880' AND '0882' OR l.revenue_cd BETWEEN '0900' AND '0919'
           OR l.revenue_cd BETWEEN '0944' AND '0945' OR l.revenue_cd BETWEEN '1000' AND '1005' THEN 5
      WHEN l.revenue_cd BETWEEN '0320' AND '0324' OR l.revenue_cd BETWEEN '0329' AND '0333'
           OR l.revenue_cd IN ('0335', '0359', '0409') OR l.revenue_cd BETWEEN '0339' AND '0344'
           OR l.revenue_cd BETWEEN '0349' AND '0352' OR l.revenue_cd BETWEEN '0400' AND '0404'
           OR l.revenue_cd BETWEEN '0610' AND '0619' THEN 6
      WHEN l.revenue_cd BETWEEN '0300' AND '0307' OR l.revenue_cd BETWEEN '0309' AND '0312'
           OR l.revenue_cd IN ('0314', '0319') THEN 7
      ELSE 15 END AS r
  FROM op_lines l
)
"""

OUTPATIENT_BEST_LINES = _CATEGORY_CTES + """
SELECT o.dcn, o.service_line_nbr, o.recipient_id, o.adjudicated_dt, o.category1, o.category2, o.category3,
       CAST(b.best_rank AS INTEGER) AS best_rank
FROM op_rows o JOIN (
  SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, min(line_rank) AS best_rank FROM ranked GROUP BY ALL
) b USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
"""

PREMATURE_CLAIMS = f"""
WITH {_STAGING_CTES},
profile AS ({PATIENT_DIAGNOSIS_PROFILE})
SELECT s.dcn, s.service_line_nbr, s.recipient_id, s.adjudicated_dt, s.service_from_dt, e.dob, 1 AS prematurity_flag
FROM staged s JOIN profile p ON s.recipient_id = p.recipient_id AND p.prematurity = 1
JOIN enrollees e ON s.recipient_id = e.recipient_id
WHERE s.service_from_dt <= e.dob + 90
"""

SNAPSHOT_CONDITIONS = f"""
SELECT e.recipient_id, 35 AS release_num, p.asthma, p.diabetes, p.brain_injury, p.epilepsy, p.prematurity, p.scd,
       p.diagnosis_category, p.preg_flag
FROM enrollees e LEFT JOIN ({PATIENT_DIAGNOSIS_PROFILE}) p USING (recipient_id)
"""

SNAPSHOT_TIERS = f"""
SELECT e.recipient_id, 35 AS release_num, r.current_risk, r.engagement_risk, r.enrollment_risk,
       r.randomization_risk, r.program_risk
FROM enrollees e LEFT JOIN ({RISK_TIERS_AT_ANCHORS}) r USING (recipient_id)
"""

CURRENT_SNAPSHOT = f"""
SELECT e.recipient_id, e.gender, e.dob, e.program_age, e.program_date, e.initial_enrollment_date,
       e.engagement_date, e.randomization_date, e.initial_release, 35 AS release_num,
       p.asthma, p.diabetes, p.brain_injury, p.epilepsy, p.prematurity, p.scd, p.diagnosis_category, p.preg_flag,
       r.current_risk, r.engagement_risk, r.enrollment_risk, r.randomization_risk, r.program_risk
FROM enrollees e LEFT JOIN ({PATIENT_DIAGNOSIS_PROFILE}) p USING (recipient_id)
LEFT JOIN ({RISK_TIERS_AT_ANCHORS}) r USING (recipient_id)
"""

PROFESSIONAL_LINE_CATEGORIES = _CATEGORY_CTES + f"""
, lines AS (
  SELECT w.dcn, w.service_line_nbr, w.recipient_id, w.adjudicated_dt, p.proc_cd, n.place_of_service_cd,
         coalesce(c.category, 'OTHER') AS cat2
  FROM staged w JOIN prof_live n USING ({_K4}) JOIN proc_live p USING ({_K4})
  LEFT JOIN proc_cat c ON p.proc_cd = c.code
)
SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, proc_cd, place_of_service_cd, 'NIPS' AS category1,
  cat2 AS category2,
  CASE
    WHEN cat2 = 'OUTPATIENT_VISIT' THEN
      CASE WHEN proc_cd IN ('99441', '99442', '99443', '99444', '99445', '99446', '99447', '99448', '99449',
                            'G0425', 'G0426', 'G0427') THEN 'TELEPHONE_VISIT'
           WHEN place_of_service_cd = 'A' THEN 'OFFICE_VISIT' WHEN place_of_service_cd = 'C' THEN 'HOSPITAL_OUTPATIENT_VISIT'
           WHEN place_of_service_cd = 'F' THEN 'RURAL_HEALTH_CLINIC_VISIT' WHEN place_of_service_cd = 'K' THEN 'HOME_VISIT'
           ELSE 'OTHER_OUTPATIENT_VISIT' END
    WHEN cat2 = 'MENTAL_COMMUNITY_HEALTH' THEN
      CASE WHEN proc_cd LIKE 'H%' THEN 'COMMUNITY_HEALTH_PROF' ELSE 'MENTAL_HEALTH_PROF' END
    WHEN cat2 = 'CONSULTATION' THEN
      CASE place_of_service_cd WHEN 'A' THEN 'OFFICE_CONSULT' WHEN 'B' THEN 'INPATIENT_CONSULT'
           WHEN 'C' THEN 'OUTPATIENT_CONSULT' ELSE 'OTHER_CONSULT' END
    WHEN cat2 IN ('LABORATORY', 'EMERGENCY', 'INPATIENT', 'RADIOLOGY', 'IMMUNIZATION', 'SURGERY', 'OTHER')
      THEN cat2 || '_PROF'
    ELSE cat2 END AS category3,
  1 AS encounter, 0 AS service_count, 0 AS procedure_count, 0 AS visit_inpatient_days
FROM lines
"""

OVERRIDDEN_OUTPATIENT_LINES = _CATEGORY_CTES + """
SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, revenue_cd, revenue_hcpcs_cd,
  CASE line_rank WHEN 1 THEN 'EMERGENCY' WHEN 2 THEN 'OUTPATIENT_SURGERY' WHEN 3 THEN 'OUTPATIENT'
    WHEN 4 THEN 'OBSERVATION' WHEN 5 THEN 'OTHER' WHEN 6 THEN 'RADIOLOGY' WHEN 7 THEN 'LABORATORY'
    WHEN 15 THEN 'UNCLASSIFIED' ELSE 'ANCILLARY' END AS category2,
  CASE line_rank WHEN 8 THEN 'AMBULANCE_OP' WHEN 9 THEN 'DME_OP' WHEN 10 THEN 'HOME_HEALTH_OP'
    WHEN 15 THEN 'UNCLASSIFIED' WHEN 1 THEN 'EMERGENCY_OP' WHEN 2 THEN 'OUTPATIENT_SURGERY_OP'
    WHEN 3 THEN 'OUTPATIENT_OP' WHEN 4 THEN 'OBSERVATION_OP' WHEN 5 THEN 'OTHER_OP' WHEN 6 THEN 'RADIOLOGY_OP'
    ELSE 'LABORATORY_OP' END AS category3,
  CAST(line_rank AS INTEGER) AS line_rank
FROM ranked
"""

ORPHAN_FREE_DIAGNOSES = f"""
WITH {_STAGING_CTES}{_staged_detail("claim_diagnoses", _DIAG_COLS, "diag")},
cats AS ({CLAIM_CATEGORIES})
SELECT d.* FROM diag_live d SEMI JOIN cats c USING ({_K4})
"""

UNFLAGGED_UNION_ROWS = f"""
WITH {_STAGING_CTES},
cats AS ({CLAIM_CATEGORIES}),
profile AS ({PATIENT_DIAGNOSIS_PROFILE}),
flagged AS (
  SELECT s.dcn, s.service_line_nbr, s.recipient_id, s.adjudicated_dt
  FROM staged s JOIN profile p ON s.recipient_id = p.recipient_id AND p.prematurity = 1
  JOIN enrollees e ON s.recipient_id = e.recipient_id
  WHERE s.service_from_dt <= e.dob + 90
)
SELECT false AS is_pharmacy, s.recipient_id, s.dcn, s.service_line_nbr, s.adjudicated_dt, s.service_from_dt,
       s.service_thru_dt, c.category1, c.category2, c.category3, c.rollup_category, s.adjusted_price_amt,
       c.visit, c.service_count, c.procedure_count, c.encounter, c.visit_inpatient_days,
       0 AS prematurity_flag, 0 AS month_window, s.release_num
FROM (SELECT * FROM staged ANTI JOIN flagged USING ({_K4})) s LEFT JOIN cats c USING ({_K4})
UNION ALL
SELECT true, recipient_id, dcn, service_line_nbr, adjudicated_dt, service_from_dt, service_from_dt,
       'PHARMACY', 'PHARMACY', 'PHARMACY', 'PHARMACY', adjusted_price_amt, 0, 0, 0, 0, 0, 0, 0, release_num
FROM ({STAGED_PHARMACY})
"""


_FAC_COLS = (
    "dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt, bill_type_frequency_cd, "
    "admission_source_cd, admission_type_cd, drg_group_cd, pricing_cd, admission_dt, discharge_dt, patient_status_cd, "
    "provider_drg_assigned_cd, ub_type_of_bill_cd, out_patient_apl_grp, apl_proc_group_cd, grouper_version_nbr, "
    "soi_cd, inpatient_admissions, covered_days, admission_diag_cd, icd_version"
)

STAGING_COUNTS = f"""
WITH {_STAGING_CTES}{_staged_detail("claim_diagnoses", _DIAG_COLS, "diag")}{_staged_detail("claim_revenue_lines", _REV_COLS, "rev")}{_staged_detail("claim_procedures", _PROC_COLS, "proc")}{_staged_detail("professional_details", _PROF_COLS, "prof")}{_staged_detail("facility_details", _FAC_COLS, "fac_all")},
fac AS (
  SELECT * FROM fac_all
  QUALIFY row_number() OVER (PARTITION BY {_K4} ORDER BY release_num, ub_type_of_bill_cd) = 1
),
staged_sets AS (
  SELECT 'stage_claim_headers' AS table_name, {_K4}, release_num FROM first_copy
  UNION ALL SELECT 'stage_claim_diagnoses', {_K4}, release_num FROM diag
  UNION ALL SELECT 'stage_facility_details', {_K4}, release_num FROM fac
  UNION ALL SELECT 'stage_claim_revenue_lines', {_K4}, release_num FROM rev
  UNION ALL SELECT 'stage_claim_procedures', {_K4}, release_num FROM proc
  UNION ALL SELECT 'stage_professional_details', {_K4}, release_num FROM prof
),
marked AS (
  SELECT s.table_name, s.release_num, v.void_release FROM staged_sets s LEFT JOIN voided v USING ({_K4})
),
counts AS (
  SELECT table_name, count(*) FILTER (WHERE release_num = 35) AS ins,
         count(*) FILTER (WHERE void_release IS NOT NULL AND greatest(release_num, void_release) = 35) AS del
  FROM marked GROUP BY table_name
)
SELECT table_name, 35 AS release_num, current_date AS load_date, ins AS nrows, 'Insert' AS type FROM counts
UNION ALL
SELECT table_name, 35, current_date, del, 'Delete' FROM counts
"""

PATIENTS_PER_PROVIDER = f"""
WITH {_STAGING_CTES},
claims AS (
  SELECT provider_id, recipient_id FROM staged
  UNION ALL SELECT provider_id, recipient_id FROM ({STAGED_PHARMACY})
)
SELECT provider_id, CAST(count(DISTINCT recipient_id) AS DOUBLE) AS patients_estimate, count(*) AS claims
FROM claims GROUP BY provider_id
"""


def _feed_statement(file_name: str, fields: str) -> str:
    """Parse one delivered file: fields given as 'name width kind' triples
    (kind s text, d date, m money, q quantity, i integer)."""
    cols, pos = [], 1
    for item in fields.split(","):
        name, width, kind = item.split()
        raw = f"trim(substr(line, {pos}, {width}))"
        pos += int(width)
        number = "'^[+-]?(\\d+\\.?\\d*|\\.\\d+)$'"
        if kind == "s":
            expr = raw
        elif kind == "d":
            expr = f"CASE WHEN regexp_matches({raw}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({raw} AS DATE) END"
        elif kind == "m":
            expr = f"CASE WHEN regexp_matches({raw}, {number}) THEN TRY_CAST({raw} AS DECIMAL(13,2)) END"
        elif kind == "q":
            expr = f"CASE WHEN regexp_matches({raw}, {number}) THEN TRY_CAST({raw} AS DECIMAL(14,3)) END"
        else:
            expr = f"CASE WHEN regexp_matches({raw}, '^[+-]?\\d+$') THEN TRY_CAST({raw} AS INTEGER) END"
        cols.append(f"{expr} AS {name}")
    return (
        "SELECT line_no, " + ", ".join(cols) + ", 36 AS release_num "
        f"FROM feed_lines WHERE file_name = '{file_name}'"
    )


ADJUSTMENT_FEED = _feed_statement(
    "Adjustments",
    "dcn 15 s, service_line_nbr 2 s, recipient_id 9 s, adjudicated_dt 10 d, corrected_net_liability_amt 11 m, "
    "delta_net_liability_amt 11 m, void_ind 1 s",
)
IMMUNIZATION_FEED = _feed_statement(
    "Cornerstone_Immunization", "recipient_id 9 s, immn_dt 10 d, immn_typ 4 s, imunz_typ_desc 40 s"
)
LEAD_FEED = _feed_statement(
    "Lead",
    "recipient_id 9 s, lab_number 16 s, collected_date 10 d, birth_date 10 d, test_result 3 s, test_type 1 s, "
    "confirm_level 3 s, confirm_date 10 d",
)
PHARMACY_FEED = _feed_statement(
    "Pharmacy",
    "dcn 15 s, service_line_nbr 2 s, recipient_id 9 s, adjudicated_dt 10 d, service_from_dt 10 d, "
    "catg_of_service_cd 3 s, record_id_cd 1 s, provider_id 12 s, provider_type_cd 3 s, data_type_cd 1 s, "
    "document_cd 2 s, payee_id 16 s, prior_approval_cd 1 s, national_drug_cd 11 s, drug_days_supply_nbr 3 i, "
    "drug_quan_allow 10 q, drug_specific_therapeutic_class_cd 3 s, primary_care_provider_id 12 s, provider_npi 10 s, "
    "prescribing_practitioner_id 12 s, prescription_nbr 12 s, compound_cd 1 s, refill_nbr 2 s, nbr_refills_auth 2 i, "
    "drug_daw_cd 1 s, prescription_dt 10 d, prescribing_last_name 15 s, label_name 30 s, generic_cd_nbr 5 s, "
    "drug_strength_desc 10 s, generic_ind 1 s, generic_sequence_nbr 6 s, encounter_price_amt 11 m, "
    "net_liability_amt 11 m, copay_amt 11 m",
)
RECIPIENT_FLAG_FEED = _feed_statement("Recipient_Flags", "recipient_id 9 s, recipient_flag_cd 2 s")
DIAGNOSIS_FEED = _feed_statement(
    "Diagnosis",
    "dcn 15 s, service_line_nbr 2 s, rejection_status_cd 1 s, recipient_id 9 s, adjudicated_dt 10 d, diag_cd 8 s, "
    "primary_diag_ind 1 s, trauma_ind 1 s, diag_prefix_cd 1 s, poa_claim_cd 1 s, icd_version 2 s",
)
INSTITUTIONAL_FEED = _feed_statement(
    "Institutional",
    "dcn 15 s, service_line_nbr 2 s, rejection_status_cd 1 s, recipient_id 9 s, adjudicated_dt 10 d, "
    "bill_type_frequency_cd 1 s, admission_source_cd 2 s, admission_type_cd 1 s, drg_group_cd 3 s, pricing_cd 1 s, "
    "admission_dt 10 d, discharge_dt 10 d, patient_status_cd 2 s, provider_drg_assigned_cd 7 s, "
    "ub_type_of_bill_cd 3 s, out_patient_apl_grp 2 s, apl_proc_group_cd 5 s, grouper_version_nbr 3 s, soi_cd 1 s, "
    "inpatient_admissions 3 i, covered_days 5 i, admission_diag_cd 8 s, icd_version 2 s",
)
PROFESSIONAL_FEED = _feed_statement(
    "NIPS",
    "dcn 15 s, service_line_nbr 2 s, rejection_status_cd 1 s, recipient_id 9 s, adjudicated_dt 10 d, "
    "place_of_service_cd 2 s, referring_practitioner_id 12 s, originating_place_cd 3 s, destination_place_cd 3 s, "
    "allowed_units_quan 7 q, total_units_quan 10 q, special_physician_npi 10 s, seq_line_nbr 2 s",
)
COMPOUND_DRUG_FEED = _feed_statement(
    "Pharmacy_Prior_Authorization",
    "dcn 15 s, service_line_nbr 2 s, recipient_id 9 s, adjudicated_dt 10 d, national_drug_cd 11 s, "
    "compound_disp_unit_cd 1 s, compound_dosage_form_cd 2 s, ingr_quan 10 q",
)
PROCEDURE_FEED = _feed_statement(
    "Procedure",
    "dcn 15 s, service_line_nbr 2 s, rejection_status_cd 1 s, recipient_id 9 s, adjudicated_dt 10 d, proc_cd 8 s, "
    "proc_prefix_cd 1 s, proc_dt 10 d, primary_proc_ind 1 s, proc_modifier_cd1 2 s, proc_modifier_cd2 2 s, "
    "proc_modifier_cd3 2 s, proc_modifier_cd4 2 s, icd_version 2 s, seq_line_nbr 2 s",
)
REVENUE_FEED = _feed_statement(
    "Revenue_Codes",
    "dcn 15 s, service_line_nbr 2 s, rejection_status_cd 1 s, recipient_id 9 s, adjudicated_dt 10 d, revenue_cd 4 s, "
    "revenue_hcpcs_cd 8 s, revenue_hcpcs_mod1_cd 2 s, revenue_hcpcs_mod2_cd 2 s, revenue_hcpcs_mod3_cd 2 s, "
    "revenue_hcpcs_mod4_cd 2 s, ndc_number1 11 s, ndc_quantity1 11 q, ndc_number2 11 s, ndc_quantity2 11 q, "
    "ndc_number3 11 s, ndc_quantity3 11 q, revenue_non_covered_charge_amt 11 m, revenue_total_charge_amt 11 m, "
    "seq_line_nbr 3 s, eapg_cd 5 s, eapg_type_cd 2 s, eapg_catg_cd 2 s",
)

RELEASE_ROLLBACK_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 35 AS release_num, count(*) FILTER (WHERE release_num = 35) AS rows_removed, "
    f"count(*) FILTER (WHERE release_num IS DISTINCT FROM 35) AS rows_left FROM {t}"
    for t in (
        "claim_headers", "claim_diagnoses", "facility_details", "claim_revenue_lines", "claim_procedures",
        "professional_details", "pharmacy_claims", "adjustments",
    )
)

# Replacing release 35 of the risk table (and clearing release 34) leaves exactly release 35's tiers.
REPLACED_RISK_RELEASE = RISK_TIERS_AT_ANCHORS

ADJUSTMENT_STATE = f"""
WITH {_STAGING_CTES},
matched AS (
  SELECT a.* FROM adjustments a SEMI JOIN first_copy f USING ({_K4})
  WHERE a.dcn IS NOT NULL AND a.service_line_nbr IS NOT NULL AND a.recipient_id IS NOT NULL
    AND a.adjudicated_dt IS NOT NULL
),
winner AS (
  SELECT {_K4}, release_num AS correction_release, corrected_net_liability_amt AS adjusted_price_amt
  FROM matched WHERE void_ind = ''
  QUALIFY row_number() OVER (PARTITION BY {_K4}
                             ORDER BY release_num DESC, corrected_net_liability_amt DESC NULLS LAST) = 1
)
SELECT m.dcn, m.service_line_nbr, m.recipient_id, m.adjudicated_dt, bool_or(upper(m.void_ind) = 'Y') AS voided,
       any_value(w.correction_release) AS correction_release, any_value(w.adjusted_price_amt) AS adjusted_price_amt
FROM matched m LEFT JOIN winner w USING ({_K4})
GROUP BY m.dcn, m.service_line_nbr, m.recipient_id, m.adjudicated_dt
"""

CONDITION_UTILISATION = SPEND_BY_WINDOW.replace(
    """SELECT recipient_id, month_window, rollup_category, count(*) AS claims,
       CAST(sum(adjusted_price_amt) AS DECIMAL(23,2)) AS spend, CAST(coalesce(sum(visit), 0) AS BIGINT) AS visits
FROM windowed GROUP BY ALL""",
    """SELECT p.diagnosis_category, w.rollup_category, count(DISTINCT w.recipient_id) AS patients, count(*) AS claims,
       CAST(coalesce(sum(w.visit), 0) AS BIGINT) AS visits, CAST(sum(w.adjusted_price_amt) AS DECIMAL(23,2)) AS spend
FROM windowed w LEFT JOIN profile p USING (recipient_id)
GROUP BY ALL""",
)

# Query name -> reference SQL.
REFERENCE_SQL = {
    "base_price": STAGED_BASE_PRICES,
    "zero_sentinel_prices": ZEROED_SENTINEL_PRICES,
    "apply_corrections": CORRECTED_PRICES,
    "drop_voided": VOIDED_CLAIMS,
    "stage_accepted": STAGED_DIAGNOSIS_RECORDS,
    "stage_pharmacy": STAGED_PHARMACY,
    "diagnosis_counts": DIAGNOSIS_CODE_COUNTS,
    "cohort_membership": COHORT_MEMBERSHIP,
    "risk_anchors": RISK_ANCHOR_DATES,
    "inpatient_facility_type": INPATIENT_FACILITY_TYPES,
    "outpatient_service_count": OUTPATIENT_SERVICE_COUNTS,
    "route_feeds": FEED_ROUTING,
    "feed_main_claims": MAIN_CLAIMS_FEED,
    "load_audit": DELIVERY_COMPLETENESS,
    "categorize_claims": CLAIM_CATEGORIES,
    "risk_profile": RISK_TIERS_AT_ANCHORS,
    "diagnosis_profile": PATIENT_DIAGNOSIS_PROFILE,
    "trim_claim_history": TRIMMED_HISTORY_ROWS,
    "month_window": CLAIM_MONTH_WINDOWS,
    "acute_events": ACUTE_EVENTS,
    "one_event_per_day": EVENT_DAYS,
    "lookback_counts": LOOKBACK_COUNTS,
    "risk_tier": TIERS_AT_ANCHORS,
    "rollup_category": CLAIM_ROLLUPS,
    "primary_conditions": PRIMARY_CONDITIONS,
    "primary_category": PRIMARY_CATEGORIES,
    "pregnancy_flag": PREGNANCY_FLAGS,
    "mental_health_flags": MENTAL_HEALTH_FLAGS,
    "cohort_flags": COHORT_FLAG_GRID,
    "snapshot_base": SNAPSHOT_BASE_ROWS,
    "inpatient_emergency": INPATIENT_ED_START,
    "inpatient_service_count": INPATIENT_SERVICE_COUNTS,
    "inpatient_procedure_count": INPATIENT_PROCEDURE_COUNTS,
    "inpatient_days": INPATIENT_STAY_DAYS,
    "enrich_diagnoses": ENRICHED_DIAGNOSES,
    "conform_to_table": HEADERS_IN_STAGED_SHAPE,
    "release_row_counts": RAW_ROWS_OF_RELEASE,
    "append_new_records": NEW_HEADER_RECORDS,
    "risk_history": TIER_HISTORY,
    "risk_tier_transitions": TIER_TRANSITIONS,
    "spend_by_month_window": SPEND_BY_WINDOW,
    "professional_lines": PROFESSIONAL_CANDIDATE_LINES,
    "outpatient_line_category": OUTPATIENT_LINE_RANKS,
    "outpatient_claim_category": OUTPATIENT_BEST_LINES,
    "flag_premature_claims": PREMATURE_CLAIMS,
    "snapshot_diagnoses": SNAPSHOT_CONDITIONS,
    "snapshot_risk": SNAPSHOT_TIERS,
    "patient_snapshot": CURRENT_SNAPSHOT,
    "categorize_professional": PROFESSIONAL_LINE_CATEGORIES,
    "outpatient_hcpcs_override": OVERRIDDEN_OUTPATIENT_LINES,
    "drop_orphans": ORPHAN_FREE_DIAGNOSES,
    "union_claims": UNFLAGGED_UNION_ROWS,
    "staging_audit": STAGING_COUNTS,
    "approx_patients_per_provider": PATIENTS_PER_PROVIDER,
    "feed_adjustments": ADJUSTMENT_FEED,
    "feed_immunization": IMMUNIZATION_FEED,
    "feed_lead": LEAD_FEED,
    "feed_pharmacy": PHARMACY_FEED,
    "feed_recipient_flags": RECIPIENT_FLAG_FEED,
    "feed_diagnosis": DIAGNOSIS_FEED,
    "feed_institutional": INSTITUTIONAL_FEED,
    "feed_professional": PROFESSIONAL_FEED,
    "feed_compound_drugs": COMPOUND_DRUG_FEED,
    "feed_procedure": PROCEDURE_FEED,
    "feed_revenue": REVENUE_FEED,
    "rollback_release": RELEASE_ROLLBACK_COUNTS,
    "replace_release": REPLACED_RISK_RELEASE,
    "stream_claim_adjustments": ADJUSTMENT_STATE,
    "utilisation_by_condition": CONDITION_UTILISATION,
}
