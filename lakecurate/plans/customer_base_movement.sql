-- Live keys at every month's start and end, each found from all earlier events.
WITH eventos AS (
  SELECT source_table, cod_cliente, snapshot_ts AS commit_ts, 0::BIGINT AS change_seq, 'I' AS op FROM cliente_snapshot
  UNION ALL SELECT source_table, cod_cliente, commit_ts, change_seq, op FROM cliente_cdc),
meses AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(snapshot_ts)) FROM cliente_snapshot)::TIMESTAMP,
                                (SELECT date_trunc('month', max(commit_ts)) FROM eventos)::TIMESTAMP, INTERVAL 1 MONTH)) AS mes),
fim AS (
  SELECT mes, source_table, cod_cliente FROM meses JOIN eventos ON commit_ts::TIMESTAMP < mes + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY mes, source_table, cod_cliente ORDER BY commit_ts DESC, change_seq DESC) = 1 AND op <> 'D'),
inicio AS (
  SELECT mes + INTERVAL 1 MONTH AS mes, source_table, cod_cliente FROM fim
  UNION ALL SELECT DISTINCT (SELECT min(mes) FROM meses), source_table, cod_cliente FROM cliente_snapshot),
ambos AS (
  SELECT mes, source_table, i.cod_cliente AS antes, f.cod_cliente AS depois
  FROM inicio i FULL JOIN fim f USING (mes, source_table, cod_cliente))
SELECT t.source_table, m.mes::DATE AS mes, count(antes) AS ativos_inicio,
       count(depois) FILTER (antes IS NULL) AS entradas, count(antes) FILTER (depois IS NULL) AS saidas, count(depois) AS ativos_fim
FROM meses m CROSS JOIN (SELECT DISTINCT source_table FROM eventos) t
LEFT JOIN ambos a ON a.mes = m.mes AND a.source_table = t.source_table
GROUP BY ALL
