"""Utilisation risk: ED and inpatient events in the twelve months before an anchor.

Events are collapsed to at most one per patient and day before counting, so
a patient contributes at most ~366 events to any window however busy they
are.  The window count is a range join that keeps the patient equality, so
Spark plans it as a sort-merge join on recipient_id with a date filter, never
a nested loop; all five anchors go through one join in long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHORS = (
    ("current", None),
    ("engagement", "engagement_date"),
    ("enrollment", "initial_enrollment_date"),
    ("randomization", "randomization_date"),
    ("program", "program_date"),
)
LOOKBACK_MONTHS = 12


def acute_events(categorized: DataFrame) -> DataFrame:
    """Inpatient claims (every facility type) are IP; outpatient claims rolled up
    to ED are ED.  Professional claims never count."""
    is_ip = F.col("category1") == "INPATIENT"
    is_ed = (F.upper("category1") == "OUTPATIENT") & (F.col("rollup_category") == "ED")
    return categorized.filter(is_ip | is_ed).withColumn(
        "event_type", F.when(is_ip, F.lit("IP")).otherwise(F.lit("ED"))
    )


def one_event_per_day(events: DataFrame) -> DataFrame:
    """At most one event per (patient, service day); IP beats ED.  Rows with a
    NULL service date drop out."""
    return (
        events.filter(F.col("service_from_dt").isNotNull())
        .groupBy("recipient_id", "service_from_dt")
        .agg(
            F.bool_or(F.col("event_type") == "IP").alias("_ip"),
            F.count(F.lit(1)).alias("events_that_day"),
        )
        .select(
            "recipient_id",
            "service_from_dt",
            F.when(F.col("_ip"), F.lit("IP")).otherwise(F.lit("ED")).alias("event_type"),
            "events_that_day",
        )
    )


def risk_anchors(enrollees: DataFrame, release_date) -> DataFrame:
    """(recipient_id, anchor, anchor_date, window_start) for every non-NULL
    anchor; the window starts 12 calendar months earlier (month-end clamped)."""
    current = F.lit(release_date).cast("date") if not hasattr(release_date, "alias") else release_date
    exprs = [
        F.struct(F.lit(name).alias("anchor"), (current if col is None else F.col(col)).alias("anchor_date"))
        for name, col in ANCHORS
    ]
    return (
        enrollees.select("recipient_id", F.explode(F.array(*exprs)).alias("_a"))
        .select("recipient_id", "_a.anchor", "_a.anchor_date")
        .filter(F.col("anchor_date").isNotNull())
        .withColumn("window_start", F.add_months("anchor_date", -LOOKBACK_MONTHS))
    )


def lookback_counts(anchors: DataFrame, daily_events: DataFrame) -> DataFrame:
    """ED and IP event days in [window_start, anchor_date] per anchor; 0 when none."""
    ev = daily_events.select(
        F.col("recipient_id").alias("_rid"), F.col("service_from_dt").alias("_day"), "event_type"
    )
    cond = (
        (anchors.recipient_id == ev._rid)
        & (ev._day >= anchors.window_start)
        & (ev._day <= anchors.anchor_date)
    )
    j = anchors.join(ev, cond, "left")
    return j.groupBy("recipient_id", "anchor", "anchor_date").agg(
        F.count_if(F.col("event_type") == "ED").alias("ed_count"),
        F.count_if(F.col("event_type") == "IP").alias("ip_count"),
    )


def risk_tier(ed: str = "ed_count", ip: str = "ip_count", high_wins: bool = False):
    """Low / Medium / High from event counts.

    As the program computes it, Medium is decided first: ED 1-3 or IP exactly
    1 is Medium even when the High rule (ED > 3 or IP > 1) also holds.
    ``high_wins=True`` gives the textbook order instead.
    """
    e, i = F.col(ed), F.col(ip)
    medium = e.between(1, 3) | (i == 1)
    high = (e > 3) | (i > 1)
    if high_wins:
        return F.when(high, "High").when(medium, "Medium").otherwise("Low")
    return F.when(medium, "Medium").when(high, "High").otherwise("Low")


def meets_high(ed: str = "ed_count", ip: str = "ip_count"):
    return (F.col(ed) > 3) | (F.col(ip) > 1)


def risk_profile(enrollees: DataFrame, tiers: DataFrame, release: int) -> DataFrame:
    """One row per enrollee with five tiers; NULL where the anchor is NULL."""
    wide = tiers.groupBy("recipient_id").agg(
        *[F.max(F.when(F.col("anchor") == name, F.col("tier"))).alias(f"{name}_risk") for name, _ in ANCHORS]
    )
    cols = [f"{name}_risk" for name, _ in ANCHORS]
    return (
        enrollees.select("recipient_id")
        .join(wide, "recipient_id", "left")
        .select("recipient_id", *cols, F.lit(release).cast("int").alias("release_num"))
    )


def release_anchor_months(daily_events: DataFrame, lookback_months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Each event fanned out to the calendar months whose anchors may count it:
    an anchor d counts an event e when d - 12 months <= e <= d, so d falls in
    the 13 months starting with e's month.  Joining on this month bucket turns
    the release range join into an equi-join."""
    months = F.sequence(F.lit(0), F.lit(lookback_months))
    return daily_events.select(
        "recipient_id",
        "service_from_dt",
        "event_type",
        F.explode(F.transform(months, lambda k: F.add_months(F.trunc("service_from_dt", "month"), k))).alias(
            "anchor_month"
        ),
    )


def risk_history(enrollees: DataFrame, deliveries: DataFrame, daily_events: DataFrame, through_release: int) -> DataFrame:
    """Each enrollee's tier as of every release date up to ``through_release``.

    Counts come from the event side (events bucketed to candidate anchor
    months, equi-joined to releases, then filtered exactly), so their cost
    grows with events, not with enrollees x releases.  The full grid is then
    the enrollees exploded over the release list, a bounded control table.
    """
    releases = deliveries.filter(F.col("release_num") <= through_release).select("release_num", "release_date")
    release_rows = releases.orderBy("release_num").collect()
    rel = releases.withColumn("anchor_month", F.trunc("release_date", "month"))
    bucketed = release_anchor_months(daily_events)
    hits = bucketed.join(rel, "anchor_month").filter(
        (F.col("service_from_dt") <= F.col("release_date"))
        & (F.col("service_from_dt") >= F.add_months("release_date", -LOOKBACK_MONTHS))
    )
    counts = hits.groupBy("recipient_id", "release_num").agg(
        F.count_if(F.col("event_type") == "ED").alias("ed_count"),
        F.count_if(F.col("event_type") == "IP").alias("ip_count"),
    )
    grid_values = F.array(
        *[F.struct(F.lit(r.release_num).alias("release_num"), F.lit(r.release_date).alias("release_date")) for r in release_rows]
    )
    grid = enrollees.select("recipient_id", F.explode(grid_values).alias("_r")).select(
        "recipient_id", "_r.release_num", "_r.release_date"
    )
    out = grid.join(counts, ["recipient_id", "release_num"], "left").select(
        "recipient_id",
        F.col("release_num").cast("int").alias("release_num"),
        F.col("release_date").cast("date").alias("release_date"),
        F.coalesce("ed_count", F.lit(0)).cast("bigint").alias("ed_count"),
        F.coalesce("ip_count", F.lit(0)).cast("bigint").alias("ip_count"),
    )
    return out.withColumn("tier", risk_tier())


def risk_tier_transitions(history: DataFrame) -> DataFrame:
    """Enrollees moving from one tier at release r-1 to another at r.

    The previous tier comes from a window per enrollee (at most one row per
    release), so no self-join of the history is needed.
    """
    w = Window.partitionBy("recipient_id").orderBy("release_num")
    h = history.select(
        "recipient_id",
        "release_num",
        "tier",
        F.lag("tier").over(w).alias("from_tier"),
        F.lag("release_num").over(w).alias("_prev"),
    )
    moves = h.filter(F.col("_prev").isNotNull() & (F.col("_prev") == F.col("release_num") - 1))
    return moves.groupBy("release_num", "from_tier", F.col("tier").alias("to_tier")).agg(
        F.count(F.lit(1)).alias("enrollees")
    )
