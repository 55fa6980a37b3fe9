-- Events that landed after a later event of the same key had landed (brute force).
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', commit_ts) AS commit_ts, timezone('UTC', first_ingest_ts) AS first_ingest_ts) FROM (
WITH e AS (SELECT change_seq, op, commit_ts, source_table, cod_cliente, min(ingest_ts) AS first_ingest_ts
           FROM cliente_cdc GROUP BY ALL)
SELECT change_seq, op, source_table, cod_cliente, commit_ts, first_ingest_ts,
       CAST(floor((epoch_us(first_ingest_ts) - epoch_us(commit_ts)) / 1000000.0) AS BIGINT) AS atraso_s
FROM e WHERE EXISTS (
  SELECT 1 FROM e f WHERE f.source_table = e.source_table AND f.cod_cliente = e.cod_cliente
    AND (f.commit_ts > e.commit_ts OR (f.commit_ts = e.commit_ts AND f.change_seq > e.change_seq))
    AND f.first_ingest_ts < e.first_ingest_ts)
) AS q
