"""Structured Streaming form of the track load: packets as telemetry rows arrive."""
