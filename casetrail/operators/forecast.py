"""Early warning: how likely a monitor raises an alarm within the next ten minutes.

Each minute in which a monitor measured vital signs is described by what was known
at its end. A logistic regression learns from earlier minutes, of which the outcome
is known. Alarms are rare and one alarm marks ten minutes, so the weights are held
back: without a clear signal the risk stays near the general share of alarms.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.operators.episodes import limit_side
from casetrail.operators.vitals import MINUTE_MS, last_sample

AHEAD_MIN = 10
"""Minutes, after the one described, in which an alarm counts."""

BACK_MIN = 60
"""Minutes for which an alarm is remembered, that of the alarm included."""

FEATURES = ["share_outside", "alarms_lately", "alarms_in_hour"]
PRIOR_MINUTES = 1_000
"""How many minutes of evidence the assumption weighs that the features say nothing."""


def minute_of(ts: Column) -> Column:
    """Start of the UTC minute of an epoch-ms time."""
    return ts - F.pmod(ts, F.lit(MINUTE_MS))


def monitored_minutes(packets: DataFrame) -> DataFrame:
    """Minutes with a numeric value per device, with the share of values outside their normal limits."""
    value = last_sample(F.col("val"))
    outside = limit_side(F.col("name"), value).isNotNull().cast("double")
    return packets.where((F.col("format") == F.lit("num")) & value.isNotNull()) \
        .groupBy("device_id", minute_of(F.col("ts")).alias("minute_ts")).agg(F.avg(outside).alias("share_outside"))


def with_alarms(minutes: DataFrame, alarm_rows: DataFrame) -> DataFrame:
    """``minutes`` with the alarms of the last ten minutes and of the last hour, and ``alarm_follows``.

    Every alarm is listed under the minutes that it concerns, so this is a join on
    device and minute.
    """
    near = alarm_rows.select("device_id", minute_of(F.col("alarm_ts")).alias("_at"),
                             F.explode(F.sequence(F.lit(-AHEAD_MIN), F.lit(BACK_MIN - 1))).alias("_age"))
    concerned = near.groupBy("device_id", (F.col("_at") + F.col("_age") * F.lit(MINUTE_MS)).alias("minute_ts")).agg(
        F.count_if((F.col("_age") >= 0) & (F.col("_age") < AHEAD_MIN)).alias("alarms_lately"),
        F.count_if(F.col("_age") >= 0).alias("alarms_in_hour"), F.max(F.col("_age") < 0).alias("alarm_follows"))
    return minutes.join(concerned, ["device_id", "minute_ts"], "left") \
        .fillna({"alarms_lately": 0, "alarms_in_hour": 0, "alarm_follows": False})


def learn_alarm_risk(minutes: DataFrame, prior_minutes: float = PRIOR_MINUTES) -> PipelineModel:
    """The model fitted to ``minutes`` from :func:`with_alarms`, whose ten minutes ahead must be over.

    The penalty on the weights is ``prior_minutes`` over the number of minutes, so
    it fades as recordings grow.

    Half a quiet minute with an alarm ahead and half a one without are added, so
    the risk is never quite 0 or 1, also when there is nothing to learn from.
    """
    rows = minutes.select(*(F.col(name).cast("double").alias(name) for name in FEATURES),
                          F.col("alarm_follows").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    added = minutes.sparkSession.createDataFrame([(0.0, 0.0, 0.0, label, 0.5) for label in (0.0, 1.0)], rows.schema)
    regression = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                    regParam=prior_minutes / (minutes.count() + 1))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]) \
        .fit(rows.unionByName(added))


def alarm_forecast(minutes: DataFrame, model: PipelineModel) -> DataFrame:
    """The risk of each minute beside what really followed: device_id, minute_ts, alarm_follows, risk."""
    return model.transform(minutes).select(
        "device_id", "minute_ts", "alarm_follows", vector_to_array("probability")[1].alias("risk"))
