-- Every change row with its landing-date partition.
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', commit_ts) AS commit_ts, timezone('UTC', ingest_ts) AS ingest_ts) FROM (
SELECT *, strftime(ingest_ts AT TIME ZONE 'UTC', '%Y%m%d') AS dt_particao FROM cliente_cdc
) AS q
