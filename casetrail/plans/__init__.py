"""Composed jobs: the lazy track plan, the daily jobs with dated storage, and the query catalogue."""
