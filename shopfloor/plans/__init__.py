"""Materialized results: inventory snapshots, their refresh and the change
capture that drives incremental refresh."""
