"""Hospital stays, each made of the claims that bill for parts of it, and readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READMISSION_DAYS = 30


def hospital_stays(claims: DataFrame) -> DataFrame:
    """Join claims (recipient_id, service_from_dt, service_thru_dt, adjusted_price_amt) into stays.

    Claims of a patient belong to one stay when their dates share a day or adjoin,
    directly or through other claims.  A claim without a from date drops out; a
    missing thru date, or one before the from date, counts as the from date.

    Claims are first added up by patient and first day.  However many claims a
    patient has, the windows then see no more rows than there are days.
    """
    days = (
        claims.where(F.col("service_from_dt").isNotNull())
        .groupBy("recipient_id", F.col("service_from_dt").alias("first_day"))
        .agg(
            F.greatest(F.max("service_thru_dt"), F.col("first_day")).alias("last_day"),
            F.count("*").alias("claims"),
            F.sum("adjusted_price_amt").alias("spend"),
        )
    )
    by_day = Window.partitionBy("recipient_id").orderBy("first_day")
    reached = F.max("last_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("first_day") > F.date_add(reached, 1))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("stay", F.sum("begins").over(by_day))
    return numbered.groupBy("recipient_id", "stay").agg(
        F.min("first_day").alias("stay_start"),
        F.max("last_day").alias("stay_end"),
        F.sum("claims").alias("claims"),
        F.sum("spend").cast("decimal(23,2)").alias("spend"),
    ).drop("stay")


def readmissions(stays: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Each stay with the patient's next one, and whether that began within some days."""
    following = F.lead("stay_start").over(Window.partitionBy("recipient_id").orderBy("stay_start"))
    return stays.withColumn("next_stay_start", following).withColumn(
        "days_to_next", F.datediff("next_stay_start", "stay_end")
    ).withColumn("readmitted", F.coalesce(F.col("days_to_next") <= within_days, F.lit(False)))
