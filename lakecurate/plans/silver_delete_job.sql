-- Silver rows but for customers whose every source key ends in a delete.
WITH eventos AS (
  SELECT source_table, cod_cliente, snapshot_ts AS commit_ts, 0::BIGINT AS change_seq, 'I' AS op FROM cliente_snapshot
  UNION ALL SELECT source_table, cod_cliente, commit_ts, change_seq, op FROM cliente_cdc),
ultimos AS (
  SELECT * FROM eventos
  QUALIFY row_number() OVER (PARTITION BY source_table, cod_cliente ORDER BY commit_ts DESC, change_seq DESC) = 1)
SELECT * FROM cliente_silver
WHERE cod_cliente NOT IN (SELECT cod_cliente FROM ultimos GROUP BY 1 HAVING bool_and(op = 'D'))
