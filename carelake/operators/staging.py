"""Staging: accepted, unvoided claims once each, with surrogate keys and prices.

Releases are staged in order with "first copy wins", so the staged state
after release R is a pure function of the raw rows up to R:

* a header is staged at the lowest release holding its key with status 'N';
* a detail record is staged at the lowest header release r (status 'N', same
  key) with r >= the detail's own release -- the detail's own release is
  otherwise not tested, so details arriving after their header wait for the
  header to be re-sent;
* a void (``void_ind`` 'Y' in any case) in any release removes the claim;
* a correction (``void_ind`` exactly '') replaces the price.

Every frame here is keyed and partitioned on the four-part key ``KEY4``
(staged rows all carry status 'N'), so the joins between headers, details,
voids and corrections reuse one hash partitioning instead of reshuffling.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import all_not_null, code_as_int, strict_greatest
from carelake.functions.numbering import number_keys
from carelake.operators.categorize import claim_records
from carelake.schema import ACCEPTED, KEY4, KEY5, STAGED_HEADER_COLUMNS
from carelake.sources import lookups
from carelake.tables import Warehouse

# Encounter prices that stand for "no real price" in service category 30.
SENTINEL_PRICES = (Decimal("9999.99"), Decimal("99999.99"))
SENTINEL_SERVICE_CATEGORY = 30

# Fields that identify a detail record ("identical records once").
DETAIL_RECORD_COLUMNS = {
    "claim_diagnoses": KEY5
    + ["diag_cd", "primary_diag_ind", "trauma_ind", "diag_prefix_cd", "poa_claim_cd", "icd_version"],
    "claim_procedures": KEY5
    + [
        "proc_cd",
        "proc_prefix_cd",
        "proc_dt",
        "primary_proc_ind",
        "proc_modifier_cd1",
        "proc_modifier_cd2",
        "proc_modifier_cd3",
        "proc_modifier_cd4",
        "icd_version",
        "seq_line_nbr",
    ],
    "claim_revenue_lines": KEY5
    + [
        "revenue_cd",
        "revenue_hcpcs_cd",
        "revenue_hcpcs_mod1_cd",
        "revenue_hcpcs_mod2_cd",
        "revenue_hcpcs_mod3_cd",
        "revenue_hcpcs_mod4_cd",
        "ndc_number1",
        "ndc_quantity1",
        "ndc_number2",
        "ndc_quantity2",
        "ndc_number3",
        "ndc_quantity3",
        "revenue_non_covered_charge_amt",
        "revenue_total_charge_amt",
        "seq_line_nbr",
        "eapg_cd",
        "eapg_type_cd",
        "eapg_catg_cd",
    ],
    "professional_details": KEY5
    + [
        "place_of_service_cd",
        "referring_practitioner_id",
        "originating_place_cd",
        "destination_place_cd",
        "allowed_units_quan",
        "total_units_quan",
        "special_physician_npi",
        "seq_line_nbr",
    ],
}

# Fields that the categorization reads from each detail table.
CATEGORY_FIELDS = {
    "facility_details": ["ub_type_of_bill_cd"],
    "claim_revenue_lines": ["revenue_cd", "revenue_hcpcs_cd"],
    "claim_procedures": ["proc_cd"],
    "professional_details": ["place_of_service_cd"],
}


# --- adjustments ---------------------------------------------------------------


def void_claims(adjustments: DataFrame) -> DataFrame:
    """Claims with a void in any release: KEY4 and the first void's release."""
    return (
        adjustments.filter((F.upper("void_ind") == "Y") & all_not_null(KEY4))
        .groupBy(*KEY4)
        .agg(F.min("release_num").alias("void_release"))
    )


def correction_winners(adjustments: DataFrame) -> DataFrame:
    """The winning price correction per claim: the highest release, then the
    highest corrected amount (NULL lowest).  Aggregated before any join, so a
    claim with many corrections costs one row downstream."""
    return (
        adjustments.filter((F.col("void_ind") == "") & all_not_null(KEY4))
        .groupBy(*KEY4)
        .agg(
            F.max(F.struct("release_num", "corrected_net_liability_amt")).alias("_w"),
            F.count(F.lit(1)).alias("correction_count"),
        )
        .select(
            *KEY4,
            F.col("_w.release_num").alias("correction_release"),
            "correction_count",
            F.col("_w.corrected_net_liability_amt").alias("corrected_amt"),
        )
    )


def drop_voided(staged: DataFrame, voids: DataFrame) -> DataFrame:
    """Staged rows whose claim has no void."""
    return staged.join(voids.select(*KEY4), KEY4, "left_anti")


# --- headers -------------------------------------------------------------------


def accepted_header_rows(headers: DataFrame) -> DataFrame:
    return headers.filter((F.col("rejection_status_cd") == ACCEPTED) & all_not_null(KEY5))


def accepted_headers(headers: DataFrame) -> DataFrame:
    """One row per accepted key: the copy of the lowest release (before voids).

    The window is partitioned on KEY4 (the status is fixed at 'N'), which the
    later joins with details and adjustments reuse.  Ties within a release are
    broken on the remaining columns (values before NULLs, so the most
    complete copy wins) so reruns pick the same copy.
    """
    rows = accepted_header_rows(headers)
    tiebreak = [c for c in rows.columns if c not in KEY5 and c != "release_num"]
    order = [F.col("release_num")] + [F.col(c).asc_nulls_last() for c in tiebreak]
    first = Window.partitionBy(*KEY4).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1").drop("_rn")


def accepted_header_releases(headers: DataFrame) -> DataFrame:
    """The releases in which each accepted header key arrived: (KEY4,
    header_releases), one row per key.  One aggregate on KEY4 serves every
    detail table, and a key arrives in only a few releases."""
    return accepted_header_rows(headers).groupBy(*KEY4).agg(
        F.array_sort(F.collect_set("release_num")).alias("header_releases")
    )


def base_price(net: str = "net_liability_amt", encounter: str = "encounter_price_amt"):
    """The greater of net liability and encounter price; NULL if either is NULL."""
    return strict_greatest(net, encounter).cast("decimal(13,2)")


def zero_sentinel_prices(price, encounter: str = "encounter_price_amt", service_category: str = "catg_of_service_cd"):
    """0 where the encounter price is a sentinel and the service category is 30
    read as an integer ('030', '0030', '30'); medical claims only."""
    hit = F.col(encounter).isin(*[F.lit(p) for p in SENTINEL_PRICES]) & (
        code_as_int(service_category) == SENTINEL_SERVICE_CATEGORY
    )
    return F.when(hit, F.lit(0).cast("decimal(13,2)")).otherwise(price)


def apply_corrections(priced: DataFrame, corrections: DataFrame, price_col: str = "adjusted_price_amt") -> DataFrame:
    """Replace the price of corrected claims with the winning corrected amount,
    even when that amount is NULL (a matched correction always wins)."""
    joined = priced.join(corrections.select(*KEY4, "correction_count", "corrected_amt"), KEY4, "left")
    return joined.withColumn(
        price_col,
        F.when(F.col("correction_count").isNotNull(), F.col("corrected_amt")).otherwise(F.col(price_col)),
    ).drop("correction_count", "corrected_amt")


# --- details -------------------------------------------------------------------


def staged_release():
    """The earliest accepted header release at or after the detail's own."""
    return F.array_min(F.filter("header_releases", lambda r: r >= F.col("release_num")))


def stage_claim_records(records: DataFrame, header_releases: DataFrame) -> DataFrame:
    """As ``stage_detail_records``, for the records of all detail tables at once.

    Of equal records the earliest is staged first, so the others can go before the
    join.  One sort by claim then serves the choice of the earliest, the join with
    the headers and whatever is counted for each claim, and a task holds its
    records once.
    """
    accepted = records.filter((F.col("rejection_status_cd") == ACCEPTED) & all_not_null(KEY5)).drop("rejection_status_cd")
    copies = Window.partitionBy(*KEY4, "kind", "_record").orderBy("release_num")
    earliest = accepted.repartition(*KEY4).withColumn("_rn", F.row_number().over(copies)).filter("_rn = 1").drop("_rn", "_record")
    staged = earliest.join(header_releases, KEY4).withColumn("release_num", staged_release())
    return staged.filter(F.col("release_num").isNotNull()).drop("header_releases")


def stage_detail_records(details: DataFrame, header_releases: DataFrame, record_cols: list[str]) -> DataFrame:
    """Distinct detail records of accepted claims, each with the release at
    which it was first staged (before voids).

    A detail joins its key's list of accepted header releases; the earliest
    release at or after the detail's own is when it was staged.
    """
    rows = details.filter((F.col("rejection_status_cd") == ACCEPTED) & all_not_null(KEY5))
    joined = rows.join(header_releases, KEY4).withColumn("_staged_at", staged_release()).filter(F.col("_staged_at").isNotNull())
    return joined.groupBy(*record_cols).agg(F.min("_staged_at").alias("release_num"))


def narrow_records(details: DataFrame, record_cols: list[str], fields: list[str]) -> DataFrame:
    """Detail records with some of their fields, and a hash of them all.

    Records of one claim that differ in any field stay different, so they can
    be told apart without being carried whole.  The hash skips NULLs; the flags
    say where they were.
    """
    values = [c for c in record_cols if c not in KEY5]
    record = F.xxhash64(*values, *[F.col(c).isNull() for c in values]).alias("_record")
    return details.select(*KEY5, "release_num", *fields, record)


def one_record_per_key(staged: DataFrame, prefer: tuple[str, ...] = ("ub_type_of_bill_cd",)) -> DataFrame:
    """Keep one staged record per claim key (facility rows): the earliest
    staged copy, then the lowest ``prefer`` columns, then the other columns."""
    rest = [c for c in staged.columns if c not in KEY5 and c != "release_num" and c not in prefer]
    tiebreak = [c for c in prefer if c in staged.columns] + rest
    order = [F.col("release_num")] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*KEY4).orderBy(*order)
    return staged.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# --- keys ----------------------------------------------------------------------


def header_key_releases(headers: DataFrame) -> DataFrame:
    """Distinct header keys (all statuses, no NULL part) and their first release."""
    return headers.filter(all_not_null(KEY5)).groupBy(*KEY5).agg(F.min("release_num").alias("first_release"))


def pharmacy_key_releases(pharmacy: DataFrame) -> DataFrame:
    return (
        pharmacy.filter(all_not_null(KEY4))
        .groupBy(*KEY4)
        .agg(F.min("release_num").alias("first_release"))
        .withColumn("rejection_status_cd", F.lit(ACCEPTED))
        .select(*KEY5, "first_release")
    )


def assign_claim_keys(key_releases: DataFrame, existing: DataFrame | None = None, buckets: int = 4096) -> DataFrame:
    """Surrogate keys for (KEY5, first_release) rows.

    Without ``existing`` the keys are numbered from 1 in (first_release,
    bucket, key) order, which is the same numbering a release-by-release run
    produces.  With a stored key table, stored keys keep their pk and only new
    keys are numbered, after the largest stored pk.
    """
    if existing is None:
        return number_keys(key_releases, "first_release", KEY5, "pk", buckets)
    stored = existing.select(*KEY5, "first_release", "pk")
    new = key_releases.join(stored.select(*KEY5), KEY5, "left_anti")
    start = existing.agg(F.coalesce(F.max("pk"), F.lit(0))).first()[0] + 1
    return stored.unionByName(number_keys(new, "first_release", KEY5, "pk", buckets, start=start))


def propagate_claim_keys(detail: DataFrame, header_keys: DataFrame, table_name: str) -> DataFrame:
    """Copy the header pk onto detail (or adjustment) rows by natural key.

    Rows without a rejection status (adjustments) take 'N'.  A NULL key part
    never matches; an existing pk on the row is kept.
    """
    d = detail
    if "rejection_status_cd" not in d.columns:
        d = d.withColumn("rejection_status_cd", F.lit(ACCEPTED))
    if "pk" not in d.columns:
        d = d.withColumn("pk", F.lit(None).cast("bigint"))
    keys = header_keys.select(*KEY5, F.col("pk").alias("_header_pk"))
    joined = d.join(keys, KEY5, "left")
    return joined.select(
        F.lit(table_name).alias("table_name"),
        *KEY5,
        "release_num",
        F.col("_header_pk").isNotNull().alias("matched"),
        F.coalesce(F.col("pk"), F.col("_header_pk")).alias("pk"),
    )


# --- the staged warehouse -----------------------------------------------------


class Staging:
    """Staged tables of a warehouse, as lazy DataFrames.

    Each property is one plan fragment; properties used twice in a job are
    the same DataFrame object, so Spark reuses their shuffles.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        key_buckets: int = 4096,
        header_keys: DataFrame | None = None,
        pharmacy_keys: DataFrame | None = None,
    ):
        self.wh = warehouse
        self.key_buckets = key_buckets
        self._details: dict[str, DataFrame] = {}
        # Stored key tables (from earlier runs) replace fresh numbering.
        if header_keys is not None:
            self.__dict__["header_keys"] = header_keys
        if pharmacy_keys is not None:
            self.__dict__["pharmacy_keys"] = pharmacy_keys

    # adjustments
    @cached_property
    def voids(self) -> DataFrame:
        return void_claims(self.wh.adjustments)

    @cached_property
    def corrections(self) -> DataFrame:
        return correction_winners(self.wh.adjustments)

    # keys
    @cached_property
    def header_keys(self) -> DataFrame:
        return assign_claim_keys(header_key_releases(self.wh.claim_headers), buckets=self.key_buckets)

    @cached_property
    def pharmacy_keys(self) -> DataFrame:
        return assign_claim_keys(pharmacy_key_releases(self.wh.pharmacy_claims), buckets=self.key_buckets)

    # headers
    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted headers, one per key, before voids."""
        return accepted_headers(self.wh.claim_headers)

    @cached_property
    def header_releases(self) -> DataFrame:
        return accepted_header_releases(self.wh.claim_headers)

    @cached_property
    def priced_accepted(self) -> DataFrame:
        """Accepted headers with base, sentinel and corrected prices, before voids."""
        h = self.accepted.withColumn("adjusted_price_amt", zero_sentinel_prices(base_price()))
        return apply_corrections(h, self.corrections)

    @cached_property
    def claims(self) -> DataFrame:
        """Staged headers without the surrogate key: accepted, unvoided, priced.

        Categorization, cohorts and risk read this frame, so their plans do not
        carry the key numbering, which only the staged table itself needs.
        """
        return drop_voided(self.priced_accepted, self.voids)

    @cached_property
    def unpriced_claims(self) -> DataFrame:
        """The claims of ``claims`` without their price, for steps that read none."""
        return drop_voided(self.accepted, self.voids)

    @cached_property
    def headers(self) -> DataFrame:
        """The staged header table: accepted, unvoided, priced, with pk.

        The staged-table columns come first; the other header columns follow.
        """
        staged = self.claims
        keys = self.header_keys.filter(F.col("rejection_status_cd") == ACCEPTED).select(*KEY4, "pk")
        staged = staged.join(keys, KEY4, "left")
        rest = [c for c in staged.columns if c not in STAGED_HEADER_COLUMNS]
        return staged.select(*STAGED_HEADER_COLUMNS, *rest)

    # details
    def category_records(self, table: str) -> DataFrame:
        """As ``detail_records``, with only the fields that the categorization reads."""
        raw, fields = self.wh.table(table), CATEGORY_FIELDS[table]
        if table == "facility_details":  # of one claim's rows, release and bill type alone decide which bill type stays
            rows = stage_detail_records(narrow_records(raw, fields, fields), self.header_releases, [*KEY5, *fields])
            return one_record_per_key(rows)
        rows = narrow_records(raw, DETAIL_RECORD_COLUMNS[table], fields)
        return stage_detail_records(rows, self.header_releases, [c for c in rows.columns if c != "release_num"]).drop("_record")

    def claim_records(self, code_lists: DataFrame) -> DataFrame:
        """The staged records of all detail tables that the categorization reads, before voids."""
        narrow = [
            narrow_records(self.wh.table(t), DETAIL_RECORD_COLUMNS.get(t, fields), fields) for t, fields in CATEGORY_FIELDS.items()
        ]
        facility, revenue, procedures, professional = narrow
        rows = claim_records(facility, revenue, procedures, professional, code_lists, [*KEY5, "release_num", "_record"])
        return stage_claim_records(rows, self.header_releases)

    def category_detail(self, table: str) -> DataFrame:
        """Staged details for the categorization (voided claims removed)."""
        key = f"{table} for categories"
        if key not in self._details:
            self._details[key] = drop_voided(self.category_records(table), self.voids)
        return self._details[key]

    def detail_records(self, table: str) -> DataFrame:
        """Staged records of a detail table before voids, with staged release."""
        raw = self.wh.table(table)
        if table == "facility_details":
            cols = [c for c in raw.columns if c != "release_num"]
            return one_record_per_key(stage_detail_records(raw, self.header_releases, cols))
        return stage_detail_records(raw, self.header_releases, DETAIL_RECORD_COLUMNS[table])

    def records_with_voids(self, table: str) -> DataFrame:
        """As ``detail_records``, with the release of the claim's first void (NULL for none)."""
        return self.detail_records(table).join(self.voids, KEY4, "left")

    def detail(self, table: str) -> DataFrame:
        """A staged detail table (voided claims removed)."""
        if table not in self._details:
            self._details[table] = drop_voided(self.detail_records(table), self.voids)
        return self._details[table]

    @property
    def diagnoses(self) -> DataFrame:
        return self.detail("claim_diagnoses")

    @property
    def facility(self) -> DataFrame:
        return self.category_detail("facility_details")

    @property
    def revenue(self) -> DataFrame:
        return self.category_detail("claim_revenue_lines")

    @property
    def procedures(self) -> DataFrame:
        return self.category_detail("claim_procedures")

    @property
    def professional(self) -> DataFrame:
        return self.category_detail("professional_details")

    # pharmacy
    @cached_property
    def pharmacy(self) -> DataFrame:
        return stage_pharmacy(self.wh.pharmacy_claims, self.voids, self.corrections, self.pharmacy_keys)

    # diagnoses with grouper values
    def enriched_diagnoses(self, code_lists: DataFrame | None = None, prior: DataFrame | None = None) -> DataFrame:
        return enrich_diagnoses(self.diagnoses, lookups.ccs_grouper(code_lists or self.wh.code_lists), prior)


def stage_pharmacy(
    pharmacy: DataFrame,
    voids: DataFrame,
    corrections: DataFrame,
    keys: DataFrame | None = None,
    null_key_offset: int = 1 << 50,
) -> DataFrame:
    """Staged pharmacy claims: every release, no status filter, first copy per
    key, voids removed, priced (no sentinel zeroing) with corrections.

    Rows with a NULL key part each stay and never match an adjustment; they
    get keys above ``null_key_offset`` so they never meet a numbered key.
    """
    keyed = pharmacy.filter(all_not_null(KEY4))
    tiebreak = [c for c in keyed.columns if c not in KEY4 and c != "release_num"]
    order = [F.col("release_num")] + [F.col(c).asc_nulls_last() for c in tiebreak]
    first = Window.partitionBy(*KEY4).orderBy(*order)
    firsts = keyed.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1").drop("_rn")
    firsts = drop_voided(firsts, voids).withColumn("adjusted_price_amt", base_price())
    firsts = apply_corrections(firsts, corrections)
    if keys is not None:
        firsts = firsts.join(keys.select(*KEY4, "pk"), KEY4, "left")
    else:
        firsts = firsts.withColumn("pk", F.lit(None).cast("bigint"))

    loose = pharmacy.filter(~all_not_null(KEY4)).withColumn("adjusted_price_amt", base_price())
    loose_cols = [c for c in loose.columns]
    loose = number_keys(
        loose.withColumn("_g", F.lit(0)), "_g", loose_cols, "pk", buckets=64, start=null_key_offset
    ).drop("_g")
    return firsts.unionByName(loose.select(*firsts.columns))


def enrich_diagnoses(staged_diagnoses: DataFrame, grouper: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Add the grouper category and chronic indicator to staged diagnoses.

    The grouper matches the code ignoring letter case and the ICD version
    exactly.  Values already set (``prior``, keyed by the record) are kept even
    if the grouper has changed since.
    """
    d = staged_diagnoses.join(
        grouper,
        (F.upper(staged_diagnoses.diag_cd) == grouper.ccs_code) & (staged_diagnoses.icd_version == grouper.ccs_icd_version),
        "left",
    ).drop("ccs_code", "ccs_icd_version")
    if prior is not None:
        record = DETAIL_RECORD_COLUMNS["claim_diagnoses"]
        old = prior.select(*record, F.col("ccs_category").alias("_old_cat"), F.col("chronic_indicator").alias("_old_chr"))
        d = d.join(old, record, "left")
        cat = F.when(F.col("_old_cat").isNotNull(), F.col("_old_cat")).otherwise(F.col("ccs_category_new"))
        chronic = F.when(F.col("_old_cat").isNotNull(), F.col("_old_chr")).otherwise(F.col("chronic_indicator_new"))
    else:
        cat, chronic = F.col("ccs_category_new"), F.col("chronic_indicator_new")
    return (
        d.withColumn("ccs_category", cat)
        .withColumn("chronic_indicator", chronic)
        .drop("ccs_category_new", "chronic_indicator_new", "_old_cat", "_old_chr")
    )


def drop_orphans(staged: DataFrame, keep_keys: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Keep staged rows whose claim key is on the keep-list (a semi join)."""
    cols = key_cols or (["pk"] if "pk" in keep_keys.columns and "pk" in staged.columns else KEY4)
    return staged.join(keep_keys.select(*cols).distinct(), cols, "left_semi")


def conform_to_table(source: DataFrame, target_columns: list[tuple[str, str]], defaults: dict | None = None) -> DataFrame:
    """Shape rows to a target schema: shared columns by exact name, target-only
    columns take their default (NULL unless given), source-only columns are
    dropped, and the target's column order is kept."""
    defaults = defaults or {}
    cols = []
    for name, dtype in target_columns:
        if name in source.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(dtype).alias(name))
    return source.select(*cols)


def staging_audit(
    staging: Staging, release: int, tables: list[str], load_date=None, written: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Insert and delete counts per stage table for one release.

    Insert: records first staged at ``release``.  Delete: staged records of
    voided claims whose removal release -- the later of their staging release
    and the claim's first void -- is ``release``.  ``written`` holds the
    ``records_with_voids`` of tables that need not be staged again to be counted.
    """
    spark = staging.wh.spark
    date_col = F.current_date() if load_date is None else F.lit(load_date).cast("date")
    frames = []
    for table in tables:
        if table == "claim_headers":
            with_void = staging.accepted.select(*KEY4, "release_num").join(staging.voids, KEY4, "left")
        elif written and table in written:
            with_void = written[table]
        else:
            with_void = staging.records_with_voids(table)
        removal = F.greatest(F.col("release_num"), F.col("void_release"))
        counts = with_void.agg(
            F.count_if(F.col("release_num") == release).alias("Insert"),
            F.count_if(F.col("void_release").isNotNull() & (removal == release)).alias("Delete"),
        )
        frames.append(
            counts.select(
                F.lit(f"stage_{table}").alias("table_name"),
                F.expr("stack(2, 'Insert', `Insert`, 'Delete', `Delete`) as (type, nrows)"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "table_name",
        F.lit(release).cast("int").alias("release_num"),
        date_col.alias("load_date"),
        F.col("nrows").cast("bigint").alias("nrows"),
        "type",
    )
