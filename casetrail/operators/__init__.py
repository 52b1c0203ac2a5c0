"""DataFrame operators of the telemetry, case, export and state jobs.

Each function takes DataFrames (and plain parameters) and returns a lazy
DataFrame; none of them triggers a Spark action.
"""
