"""The alarm forecast: its minutes against plain comparisons, and its gain on minutes it has not seen."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from casetrail.operators import forecast
from casetrail.plans import catalog

MINUTE = 60_000
ALARMS = "device_id string, alarm_ts bigint, alarm string"


def test_minutes_know_the_alarms_around_them(spark):
    rng = random.Random(16)
    packets = [(rng.choice("ab"), rng.choice(["HR", "other", None]), rng.choice(["num", "num", "wav"]),
                rng.randrange(-90 * MINUTE, 90 * MINUTE), rng.choice([None, [None], [80.0], [80.0, 170.0, None]])) for _ in range(150)]
    alarms = [(rng.choice("abc"), rng.choice([rng.randrange(-90 * MINUTE, 99 * MINUTE), 5 * MINUTE]), None) for _ in range(9)]
    minutes = forecast.monitored_minutes(
        spark.createDataFrame(packets, "device_id string, name string, format string, ts bigint, val array<double>"))
    found = {(r.device_id, r.minute_ts): (r.share_outside, r.alarms_lately, r.alarms_in_hour, r.alarm_follows)
             for r in forecast.with_alarms(minutes, spark.createDataFrame(alarms, ALARMS)).collect()}
    expected = {}
    for device, _, form, ts, val in packets:
        at = ts // MINUTE * MINUTE
        outside = [name == "HR" and x[-1] > 100 for d, name, f, t, v in packets
                   if (d, f, t // MINUTE * MINUTE) == (device, "num", at) and (x := [y for y in v or [] if y is not None])]
        if outside:
            own = [t for d, t, _ in alarms if d == device]
            expected[device, at] = (pytest.approx(sum(outside) / len(outside)),
                                    sum(at - 9 * MINUTE <= t < at + MINUTE for t in own),
                                    sum(at - 59 * MINUTE <= t < at + MINUTE for t in own),
                                    any(at + MINUTE <= t < at + 11 * MINUTE for t in own))
    assert found == expected


def test_risk_follows_a_signal_and_is_never_certain(spark):
    rng = random.Random(17)
    rows = [("a", k, share, 0, 0, rng.random() < 0.1 + 0.6 * share) for k in range(3000) for share in (rng.choice([0.0, 1.0]),)]
    minutes = spark.createDataFrame(
        rows, "device_id string, minute_ts bigint, share_outside double, alarms_lately bigint, alarms_in_hour bigint, "
              "alarm_follows boolean")
    risk = dict(forecast.alarm_forecast(minutes, forecast.learn_alarm_risk(minutes, prior_minutes=3))
                .groupBy(F.col("minute_ts").isin([r[1] for r in rows if r[2]])).agg(F.avg("risk")).collect())
    assert risk[True] == pytest.approx(0.7, abs=0.05) and risk[False] == pytest.approx(0.1, abs=0.05)
    for known in (minutes.limit(0), minutes.where("NOT alarm_follows")):
        lone = forecast.alarm_forecast(minutes, forecast.learn_alarm_risk(known)).agg(F.min("risk"), F.max("risk")).first()
        assert 0 < lone[0] <= lone[1] < 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_the_general_share(spark, data_dir, folder):
    found = catalog.alarm_forecast(spark, os.path.join(data_dir, folder))
    earlier = catalog.alarm_forecast(spark, os.path.join(data_dir, folder), split=catalog.SPAN_FROM,
                                     hi=catalog.LEARN_UNTIL - 11 * MINUTE + 1)
    share = earlier.agg(F.avg(F.col("alarm_follows").cast("int"))).first()[0]

    def loss(risk):
        return F.avg(-F.log(F.when(F.col("alarm_follows"), risk).otherwise(1 - risk)))

    learned, plain = found.agg(loss(F.col("risk")), loss(F.lit(share))).first()
    assert math.isfinite(learned) and learned <= 1.05 * plain
