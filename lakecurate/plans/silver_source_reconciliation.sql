-- Customers on which Silver and the live source rows disagree.
WITH eventos AS (
  SELECT source_table, cod_cliente, snapshot_ts AS commit_ts, 0::BIGINT AS change_seq, 'I' AS op, dt_atualizacao FROM cliente_snapshot
  UNION ALL
  SELECT source_table, cod_cliente, commit_ts, change_seq, op, dt_atualizacao FROM (
    SELECT * FROM cliente_cdc QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY ingest_ts, arquivo) = 1)),
vivos AS (
  SELECT * FROM eventos
  QUALIFY row_number() OVER (PARTITION BY source_table, cod_cliente ORDER BY commit_ts DESC, change_seq DESC) = 1 AND op <> 'D'),
origem AS (SELECT cod_cliente, max(dt_atualizacao) AS dt_origem, 1 AS tem_origem FROM vivos GROUP BY 1),
silver AS (SELECT cod_cliente, max(dt_atualizacao) AS dt_silver, 1 AS tem_silver FROM cliente_silver GROUP BY 1),
ambos AS (
  SELECT *, coalesce(dt_origem, DATE '0001-01-01') AS o, coalesce(dt_silver, DATE '0001-01-01') AS s
  FROM origem FULL JOIN silver USING (cod_cliente))
SELECT cod_cliente,
       CASE WHEN tem_silver IS NULL THEN 'ausente' WHEN tem_origem IS NULL THEN 'sobra' WHEN o > s THEN 'atrasado' ELSE 'adiantado' END AS situacao,
       dt_silver, dt_origem
FROM ambos WHERE tem_silver IS NULL OR tem_origem IS NULL OR o <> s
