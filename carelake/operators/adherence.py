"""How many days patients had their medication at hand."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTHS = 12


def medication_adherence(pharmacy: DataFrame, until: datetime.date, months: int = MONTHS) -> DataFrame:
    """Days with medication at hand per patient and therapeutic class, from the first fill to the day before ``until``.

    Each fill adds its days' supply to a stock of which one day is used up daily, so
    an early refill is used later.  With fills on days t1, t2, ..., the stock first
    lasts until the latest of: a fill's day plus all supply from that fill on.  What
    lasts beyond the period is left over, and all other supply covered a day.  Running
    sums and a maximum are enough for that.

    Fills are first added up by day, so a group has at most one row for each day.
    """
    end = F.lit(until)
    by_day = (
        pharmacy.where(F.col("service_from_dt").between(F.add_months(end, -months), F.date_sub(end, 1)) & (F.col("drug_days_supply_nbr") > 0))
        .groupBy("recipient_id", F.col("drug_specific_therapeutic_class_cd").alias("therapeutic_class"), "service_from_dt")
        .agg(F.sum("drug_days_supply_nbr").alias("supply"), F.count("*").alias("fills"))
    )
    onward = Window.partitionBy("recipient_id", "therapeutic_class").orderBy(F.desc("service_from_dt"))
    lasting = F.datediff("service_from_dt", end) + F.sum("supply").over(onward)
    return (
        by_day.withColumn("beyond", lasting)
        .groupBy("recipient_id", "therapeutic_class")
        .agg(
            F.sum("fills").alias("fills"),
            F.min("service_from_dt").alias("first_fill"),
            (F.sum("supply") - F.greatest(F.max("beyond"), F.lit(0))).cast("int").alias("days_covered"),
        )
        .withColumn("days_observed", F.datediff(end, "first_fill"))
        .withColumn("share_covered", F.col("days_covered") / F.col("days_observed"))
        .select("recipient_id", "therapeutic_class", "fills", "first_fill", "days_observed", "days_covered", "share_covered")
    )
