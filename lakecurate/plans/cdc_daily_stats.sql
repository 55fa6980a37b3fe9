-- Daily events, keys and deliveries per table and op.
WITH e AS (SELECT change_seq, op, commit_ts, source_table, cod_cliente, count(*) AS n FROM cliente_cdc GROUP BY ALL)
SELECT CAST(commit_ts AT TIME ZONE 'UTC' AS DATE) AS dia, source_table, op, count(*) AS num_eventos,
       count(DISTINCT cod_cliente) AS num_chaves, CAST(sum(n) AS BIGINT) AS num_entregas
FROM e GROUP BY ALL
