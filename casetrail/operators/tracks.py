"""Explosion of monitor track messages into packets, and views over packets.

A message holds several tracks; each track holds several packets. The
explosion is two chained generators (tracks, then the packets of each track),
so a message with tracks of 2 and 3 packets yields 5 rows, never a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.functions.timefmt import utc_day
from casetrail.functions.tracks import (
    TRACK_ATTRIBUTES,
    looks_like_array,
    message_problem,
    packet_ts_ms,
    parse_message,
    parse_samples,
)

PACKET_COLUMNS = ("device_id", *TRACK_ATTRIBUTES, "ts", "val")


def explode_tracks(raw_tracks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data packet of every track of every message that is a JSON array.

    Columns: device_id, type, name, format, unit, srate (text), ts (ms, floored
    from packet seconds) and val (ARRAY<DOUBLE>). Packets without a numeric ts
    are left out; tracks with empty, null or absent data give no rows. ``keep``
    names further columns of the messages that each packet carries.
    """
    # The array check sits inside the generator rather than in a filter, so it
    # runs after any repartition of the input instead of being pushed below it.
    text = F.col("track_data")
    tracks = raw_tracks.select("device_id", *keep, F.explode(F.when(looks_like_array(text), parse_message(text))).alias("t"))
    packets = tracks.select(
        "device_id", *keep, *[F.col(f"t.{a}").alias(a) for a in TRACK_ATTRIBUTES], F.explode(F.col("t.data")).alias("p"),
    )
    return packets.select(
        "device_id", *keep, *TRACK_ATTRIBUTES,
        packet_ts_ms(F.col("p.ts")).alias("ts"),
        parse_samples(F.col("p.val")).alias("val"),
    ).where(F.col("ts").isNotNull())


def track_quarantine(raw_tracks: DataFrame) -> DataFrame:
    """Messages that are not NULL and not a JSON array, with reason 'malformed' or 'not_array'."""
    return raw_tracks.select("device_id", "ts", "track_data",
                             message_problem(F.col("track_data")).alias("reason")) \
        .where(F.col("reason").isNotNull())


def packet_samples(packets: DataFrame) -> DataFrame:
    """One row per sample value with its 1-based position in the packet."""
    return packets.select(
        "device_id", *TRACK_ATTRIBUTES, "ts", F.posexplode("val").alias("pos0", "value")
    ).select("device_id", *TRACK_ATTRIBUTES, "ts", (F.col("pos0") + 1).cast("int").alias("pos"), "value")


def sample_count(val):
    """Number of elements of a sample array, 0 for NULL."""
    return F.when(val.isNull(), F.lit(0)).otherwise(F.size(val)).cast("bigint")


def track_type_catalog(packets: DataFrame) -> DataFrame:
    """Each distinct track description with packets, devices and time range."""
    return packets.groupBy(*TRACK_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n_packets"),
        F.count_distinct("device_id").alias("n_devices"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def daily_track_volume(packets: DataFrame) -> DataFrame:
    """Packets and samples per device, UTC day and track format."""
    return packets.groupBy("device_id", utc_day(F.col("ts")).alias("day"), "format").agg(
        F.count(F.lit(1)).alias("n_packets"),
        F.sum(sample_count(F.col("val"))).alias("n_samples"),
    )


def clock_skew_per_device(raw_tracks: DataFrame) -> DataFrame:
    """Per device, lag between message storage time and its first packet time.

    The first packet time is taken per message with higher-order functions on
    the parsed array, so no explode or row identifier is needed.
    """
    tracks = parse_message(F.col("track_data"))
    packet_times = F.flatten(F.transform(
        F.filter(tracks, lambda t: t.isNotNull() & t["data"].isNotNull()),
        lambda t: F.transform(t["data"], lambda p: packet_ts_ms(p["ts"])),
    ))
    lag = F.when(looks_like_array(F.col("track_data")), F.col("ts") - F.array_min(packet_times))
    first = raw_tracks.select("device_id", lag.alias("lag_ms")).where(F.col("lag_ms").isNotNull())
    return first.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
