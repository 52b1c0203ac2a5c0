"""casetrail: session-oriented telemetry ETL on Spark.

The library turns an entity-attribute-value telemetry table (one value per
entity, attribute and time) into per-device cases (sessions), joins the
monitor track packets that fall inside each case, builds one nested,
time-ordered record per case, writes it once to date-partitioned storage with
a ledger of what was written, and keeps a per-device state table that says
where the next daily run resumes.

Every operator is a function from DataFrames to a DataFrame and runs on Spark;
the daily jobs in :mod:`casetrail.plans` compose them and persist dated
outputs so that a run can be repeated or resumed for the same date.
"""

DEFAULT_MARK = 1648738800000
"""Start of loading when no state exists yet: 2022-03-31 15:00:00 UTC in epoch ms."""
