-- Each result's row at its greatest version, when that row is an upsert.
SELECT * FROM {{snapshot_latest}} AS s
