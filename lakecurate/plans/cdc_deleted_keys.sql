-- Keys whose last event is a delete.
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', deleted_at) AS deleted_at) FROM (
WITH e AS (SELECT DISTINCT change_seq, op, commit_ts, source_table, cod_cliente FROM cliente_cdc),
l AS (SELECT *, row_number() OVER (PARTITION BY source_table, cod_cliente ORDER BY commit_ts DESC, change_seq DESC) AS rn, count(*) OVER (PARTITION BY source_table, cod_cliente) AS num_eventos FROM e)
SELECT source_table, cod_cliente, commit_ts AS deleted_at, num_eventos FROM l WHERE rn = 1 AND op = 'D'
) AS q
