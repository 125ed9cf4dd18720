-- The events that the snapshots give.
SELECT *, fetched_at AS arrived_at, snapshot_id AS id FROM {{readings}} JOIN {{points}} USING (tmc_code)
