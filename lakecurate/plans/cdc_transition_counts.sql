-- Events per table, op and the key's state just before them (full load counts as inserts).
WITH ev AS (
  SELECT source_table, cod_cliente, snapshot_ts AS commit_ts, 0::BIGINT AS change_seq, 'I' AS op FROM cliente_snapshot
  UNION ALL
  SELECT DISTINCT source_table, cod_cliente, commit_ts, change_seq, op FROM cliente_cdc),
p AS (SELECT *, lag(op) OVER (PARTITION BY source_table, cod_cliente ORDER BY commit_ts, change_seq) AS prev FROM ev),
s AS (SELECT source_table, op,
             CASE WHEN prev IS NULL THEN 'ausente' WHEN prev = 'D' THEN 'removido' ELSE 'vivo' END AS estado_anterior
      FROM p WHERE change_seq > 0)
SELECT source_table, op, estado_anterior, count(*) AS num_eventos,
       (op = 'I' AND estado_anterior IN ('ausente', 'removido')) OR (op <> 'I' AND estado_anterior = 'vivo') AS consistente
FROM s GROUP BY ALL
