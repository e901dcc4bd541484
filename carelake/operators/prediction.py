"""The chance of an emergency or inpatient event in the next twelve months."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.storage import written

MONTHS = 12
#: Shrinks the weights, since most patients have few events to learn from.
PENALTY = 0.02


def known_at(cutoff: Column) -> dict[str, Column]:
    """What a patient's days of service up to a date say: aggregates over (day, event_type, claims).

    Counts are taken as logarithms, so that very busy patients do not rule the fit.
    """
    day, year_before = F.col("day"), F.add_months(cutoff, -MONTHS)
    past, recent = day <= cutoff, (day > year_before) & (day <= cutoff)
    emergency, inpatient = F.col("event_type") == "ED", F.col("event_type") == "IP"
    counts = {
        "recent_ed": F.count_if(recent & emergency),
        "recent_ip": F.count_if(recent & inpatient),
        "earlier_ed": F.count_if(past & ~recent & emergency),
        "earlier_ip": F.count_if(past & ~recent & inpatient),
        "recent_claims": F.coalesce(F.sum(F.when(recent, F.col("claims"))), F.lit(0)),
        "earlier_claims": F.coalesce(F.sum(F.when(past & ~recent, F.col("claims"))), F.lit(0)),
    }
    return {name: F.log1p(count.cast("double")) for name, count in counts.items()} | {
        "any_recent": (F.count_if(recent & F.col("event_type").isNotNull()) > 0).cast("double")
    }


def service_days(claims: DataFrame, daily_events: DataFrame) -> DataFrame:
    """One row for each patient and day with service: event type, if any, and number of claims."""
    days = claims.where(F.col("service_from_dt").isNotNull()).groupBy("recipient_id", F.col("service_from_dt").alias("day")).agg(F.count("*").alias("claims"))
    events = daily_events.select("recipient_id", F.col("service_from_dt").alias("day"), "event_type")
    return days.join(events, ["recipient_id", "day"], "left")


def predict_acute_events(enrollees: DataFrame, days: DataFrame, until: datetime.date) -> DataFrame:
    """Risk of every enrollee for the year after ``until``, and a backtest one year earlier.

    A logistic regression learns from what was known one year before a date and what
    happened in that year, and predicts from what is known at the date.  So the
    backtest uses no service after its own date, neither to learn nor to predict.
    Returns recipient_id, had_event, backtest_risk, next_risk.
    """
    end = F.lit(until).cast("date")
    cutoffs = {"past": F.add_months(end, -2 * MONTHS), "back": F.add_months(end, -MONTHS), "now": end}
    columns = {f"{when}_{name}": value for when, cutoff in cutoffs.items() for name, value in known_at(cutoff).items()}
    happened = F.col("event_type").isNotNull()
    columns["back_event"] = F.count_if(happened & (F.col("day") > cutoffs["past"]) & (F.col("day") <= cutoffs["back"]))
    columns["now_event"] = F.count_if(happened & (F.col("day") > cutoffs["back"]) & (F.col("day") <= cutoffs["now"]))
    known = days.groupBy("recipient_id").agg(*[value.alias(name) for name, value in columns.items()])
    facts = written(enrollees.select("recipient_id").join(known, "recipient_id", "left").na.fill(0), "event-facts")

    names = list(known_at(end))
    for learned_at, predicted_at, risk in (("past", "back", "backtest_risk"), ("back", "now", "next_risk")):
        facts = predict(facts, names, learned_at, predicted_at, risk)
    return facts.select("recipient_id", (F.col("now_event") > 0).cast("int").alias("had_event"), "backtest_risk", "next_risk")


def predict(facts: DataFrame, names: list[str], learned_at: str, predicted_at: str, risk: str) -> DataFrame:
    """Add a column with the risk after one date, as learned between an earlier date and this one."""
    label = (F.col(f"{predicted_at}_event") > 0).cast("double")
    seen = facts.agg(F.count("*").alias("all"), F.coalesce(F.sum(label), F.lit(0)).alias("some")).first()
    if seen["some"] in (0, seen["all"]):
        # Nothing to tell patients apart by.
        return facts.withColumn(risk, F.lit((seen["some"] + 1) / (seen["all"] + 2)))

    def at(when: str) -> VectorAssembler:
        return VectorAssembler(inputCols=[f"{when}_{name}" for name in names], outputCol="known")

    model = LogisticRegression(featuresCol="known", labelCol="label", regParam=PENALTY, maxIter=50).fit(
        at(learned_at).transform(facts).select("known", label.alias("label"))
    )
    judged = model.transform(at(predicted_at).transform(facts))
    return judged.withColumn(risk, vector_to_array("probability")[1]).select(*facts.columns, risk)
