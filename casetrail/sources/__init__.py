"""Readers for the telemetry tables, the state tables and the upload ledger."""
