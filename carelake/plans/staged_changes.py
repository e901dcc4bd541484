"""Staged tables that take one release at a time and change only what it touches.

A release touches the claims whose accepted header it sends (for the first time or
again) and those that its voids and corrections name.  Only these claims are staged
anew; all others stay as they are.

Every table grows by one batch for each release:

* ``claims`` and ``pharmacy`` hold one row for each claim that a release changed,
  with the claim as it stands afterwards, so a claim's last row is its state;
* the detail tables hold the records that a release added;
* ``audit`` holds what a release inserted and deleted.

A release counts once all of its tables are written, so a run that stopped half-way is
simply started again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import all_not_null
from carelake.functions.storage import written
from carelake.operators import staging
from carelake.operators.categorize import CLAIM_CATEGORY_COLUMNS, categorize_claims, claim_records
from carelake.operators.staging import Staging
from carelake.schema import KEY4, MEDICAL_DETAIL_TABLES
from carelake.session import checkpoint_dir
from carelake.sources.batches import BatchTables, new_run
from carelake.tables import RELEASE_STAMPED, Warehouse

#: What a change says beside the claim as it stands afterwards.
CHANGE_COLUMNS = ["change", "price_before", "newly_categorized"]


class TouchedWarehouse(Warehouse):
    """The rows that a warehouse holds on some claims, in all releases."""

    def __init__(self, warehouse: Warehouse, touched: DataFrame):
        super().__init__(warehouse.spark, warehouse.root, warehouse.through_release)
        self.touched = touched

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            rows = super().table(name)
            self._cache[name] = rows.join(self.touched, KEY4, "left_semi") if name in RELEASE_STAMPED else rows
        return self._cache[name]


def touched_claims(warehouse: Warehouse, since: int) -> DataFrame:
    """Keys that later releases than ``since`` send, void or correct."""
    later = F.col("release_num") > since
    headers = staging.accepted_header_rows(warehouse.claim_headers.where(later))
    adjustments = warehouse.adjustments.where(later & (F.upper("void_ind").isin("Y", "")) & all_not_null(KEY4))
    pharmacy = warehouse.pharmacy_claims.where(later & all_not_null(KEY4))
    return reduce(DataFrame.union, [t.select(*KEY4) for t in (headers, adjustments, pharmacy)]).distinct()


def compare_claims(before: DataFrame, after: DataFrame) -> DataFrame:
    """Claims of which one state has a row and the other has none, whose price
    differs, or that have their first category.

    Both sides have one row for each claim and the same columns.  A deleted claim
    keeps its last values, but for the price.
    """
    values = [c for c in after.columns if c not in KEY4]
    both = after.select(*KEY4, F.struct(*values).alias("new")).join(before.select(*KEY4, F.struct(*values).alias("old")), KEY4, "full_outer")
    first = F.col("old.category1").isNull() & F.col("new.category1").isNotNull() if "category1" in values else F.lit(False)
    change = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(~F.col("old.adjusted_price_amt").eqNullSafe(F.col("new.adjusted_price_amt")) | first, "update")
    )
    return both.withColumn("change", change).where("change is not null").select(
        *KEY4,
        *[
            F.col(f"new.{c}") if c == "adjusted_price_amt" else F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
            for c in values
        ],
        "change",
        F.col("old.adjusted_price_amt").alias("price_before"),
        first.alias("newly_categorized"),
    )


class StagedTables(BatchTables):
    """Staged tables in ``folder``, fed from the raw tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        super().__init__(spark, folder)
        self.root = root

    # --- reading -------------------------------------------------------------------

    def state(self, table: str, touched: DataFrame | None = None, runs: list[str] | None = None) -> DataFrame:
        """``claims`` or ``pharmacy`` as they stand now, all of them or the touched ones."""
        rows = self.rows(table, runs)
        keyed = rows.where(all_not_null(KEY4))
        if touched is not None:
            keyed = keyed.join(touched, KEY4, "left_semi")
        values = [c for c in rows.columns if c not in (*KEY4, *CHANGE_COLUMNS, "batch")]
        last = keyed.groupBy(*KEY4).agg(F.max_by(F.struct(*values, "change"), "batch").alias("last")).where("last.change <> 'delete'")
        current = last.select(*KEY4, *[F.col(f"last.{c}") for c in values])
        if touched is not None:
            return current
        # A record without a full key matches nothing, so it never changes.
        return current.unionByName(rows.where(~all_not_null(KEY4)).select(*current.columns))

    def details(self, table: str) -> DataFrame:
        """The staged records of a detail table whose claims are still staged."""
        return self.rows(table).drop("batch").join(self.state("claims").select(*KEY4), KEY4, "left_semi")

    # --- writing -------------------------------------------------------------------

    def apply(self, release: int) -> None:
        """Take in all releases after the last finished one, up to ``release``.

        The first call stages everything.  A release that is finished, or older than
        one that is, changes nothing.
        """
        done = self.finished()
        since = max(done, default=None)
        if since is not None and release <= since:
            return
        run, raw = new_run(), Warehouse(self.spark, self.root, release)
        touched = None
        if since is not None:
            path = f"{self.folder}/touched/{run}"
            touched_claims(raw, since).write.parquet(path)
            touched = self.spark.read.parquet(path)
            new_pharmacy = raw.pharmacy_claims.where(F.col("release_num") > since)
            raw = TouchedWarehouse(raw, touched)
        else:
            new_pharmacy = raw.pharmacy_claims
        staged = Staging(raw)
        runs = list(done.values())

        for table in MEDICAL_DETAIL_TABLES:
            records = staged.detail(table)
            self.append(table, records if since is None else records.where(F.col("release_num") > since), release, run)
        self._claims(staged, touched, release, run, runs)
        self._pharmacy(staged, new_pharmacy, touched, release, run, runs)
        self._audit(release, run, runs)
        self.finish(release, run)

    def _claims(self, staged: Staging, touched: DataFrame | None, release: int, run: str, runs: list[str]) -> None:
        """Stage the touched claims, and categorize those that have no category yet."""
        before = None if touched is None else self.state("claims", touched, runs)
        claims = waiting = written(staged.claims, "staged-claims")
        if before is not None:
            given = before.where("category1 is not null").select(*KEY4, *CLAIM_CATEGORY_COLUMNS)
            waiting = waiting.join(given, KEY4, "left_anti")
        tables = ("facility_details", "claim_revenue_lines", "claim_procedures", "professional_details")
        code_lists = staged.wh.code_lists
        records = claim_records(*[self.rows(t, [*runs, run]) for t in tables], code_lists, [*KEY4, "release_num"])
        if before is not None:
            records = records.join(touched, KEY4, "left_semi")
        categories = categorize_claims(waiting, records, code_lists)
        if before is not None:
            categories = categories.unionByName(given)
        after = claims.join(categories, KEY4, "left")
        self.append("claims", compare_claims(after.limit(0) if before is None else before, after), release, run)

    def _pharmacy(self, staged: Staging, new: DataFrame, touched: DataFrame | None, release: int, run: str, runs: list[str]) -> None:
        after = staging.stage_pharmacy(staged.wh.pharmacy_claims.where(all_not_null(KEY4)), staged.voids, staged.corrections).drop("pk")
        before = after.limit(0) if touched is None else self.state("pharmacy", touched, runs)
        changes = compare_claims(before, after)
        loose = new.where(~all_not_null(KEY4)).withColumns(
            {
                "adjusted_price_amt": staging.base_price(),
                "change": F.lit("insert"),
                "price_before": F.lit(None).cast("decimal(13,2)"),
                "newly_categorized": F.lit(False),
            }
        )
        self.append("pharmacy", changes.unionByName(loose), release, run)

    def _audit(self, release: int, run: str, runs: list[str]) -> None:
        """Rows that the release inserted into and deleted from each staged table."""
        deleted = self.rows("claims", [run]).where("change = 'delete'").select(*KEY4)
        counts = []
        for table in ("claims", "pharmacy"):
            by_change = {r["change"]: r["count"] for r in self.rows(table, [run]).groupBy("change").count().collect()}
            counts += [(table, "Insert", by_change.get("insert", 0)), (table, "Delete", by_change.get("delete", 0))]
        for table in MEDICAL_DETAIL_TABLES:
            earlier = self.rows(table, runs).join(deleted, KEY4, "left_semi").count() if runs else 0
            counts += [(table, "Insert", self.rows(table, [run]).count()), (table, "Delete", earlier)]
        self.append("audit", self.spark.createDataFrame(counts, "table_name string, type string, nrows long").coalesce(1), release, run)

    def changes(self, release: int) -> DataFrame:
        """The claims that a release inserted, updated or deleted, with their prices before and after.

        Categories are given where the release is the first to bring them.
        """
        rows = self.rows("claims").where(F.col("batch") == release)
        fresh = [F.when(F.col("newly_categorized"), F.col(c)).alias(c) for c in ("category1", "category2", "category3", "rollup_category")]
        return rows.select(*KEY4, "change", "price_before", F.col("adjusted_price_amt").alias("price_after"), *fresh)


def stage_new_release(spark: SparkSession, root: str, release: int = 35) -> DataFrame:
    """Stage everything before ``release`` in a new folder, then ``release`` on top; returns its changes.

    A warehouse keeps its folder from month to month and calls ``StagedTables.apply``.
    """
    tables = StagedTables(spark, root, f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}")
    tables.apply(release - 1)
    tables.apply(release)
    return tables.changes(release)
