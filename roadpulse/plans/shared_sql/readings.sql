-- The valid readings of all snapshots.
SELECT * FROM {{branches}} WHERE fault IS NULL AND cf_no IS NOT NULL
