"""Batch jobs on stored data: backfills, repairs, merges, archives and forecasts."""
