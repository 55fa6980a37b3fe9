-- The metrics of each group after every landing day on which a key of it got another greatest event.
-- Unlike the job, this counts each group anew on each such day, over all keys in force on it.
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY ingest_ts, arquivo) AS copy FROM cliente_cdc),
ev AS (
  SELECT DATE '1970-01-01' AS dia, 0::BIGINT AS change_seq, 'I' AS op, snapshot_ts AS commit_ts, source_table, cod_cliente,
         nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda
  FROM cliente_snapshot
  UNION ALL
  SELECT timezone('UTC', ingest_ts)::DATE, change_seq, op, commit_ts, source_table, cod_cliente,
         nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda
  FROM copies WHERE copy = 1),
-- An event is in force from its day on if it is greater than all that landed up to then.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, cod_cliente, dia ORDER BY commit_ts DESC, change_seq DESC) AS r FROM ev),
best AS (
  SELECT *, max(struct_pack(c := commit_ts, s := change_seq)) OVER (PARTITION BY source_table, cod_cliente ORDER BY dia ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM ranked WHERE r = 1),
force AS (
  SELECT *, lead(dia) OVER (PARTITION BY source_table, cod_cliente ORDER BY dia) AS past
  FROM best WHERE earlier IS NULL OR struct_pack(c := commit_ts, s := change_seq) > earlier),
rows AS (
  SELECT dia, past, op, nm_pais_cliente, tp_pessoa, vl_renda,
         floor(date_diff('day', dt_nascimento_cliente, DATE '2025-01-01') / 365.25)::BIGINT AS idade,
         coalesce(nm_cliente IS NOT NULL AND nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL
           AND regexp_full_match(telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}')
           AND coalesce(dt_nascimento_cliente <= DATE '2025-01-01', true) AND tp_pessoa IN ('PF', 'PJ')
           AND (tp_pessoa <> 'PF' OR dt_nascimento_cliente IS NOT NULL) AND dt_atualizacao <= DATE '2025-01-01', false) AS bom
  FROM force),
touched AS (
  SELECT DISTINCT dia, nm_pais_cliente, tp_pessoa FROM (
    SELECT dia, nm_pais_cliente, tp_pessoa FROM rows WHERE op <> 'D'
    UNION ALL
    SELECT past, nm_pais_cliente, tp_pessoa FROM rows WHERE op <> 'D' AND past IS NOT NULL)
  WHERE dia > DATE '1970-01-01')
SELECT t.dia, t.nm_pais_cliente, t.tp_pessoa, count(r.dia) AS num_clientes, avg(r.idade) AS idade_media, sum(r.vl_renda::DECIMAL(28,6))::DOUBLE / nullif(count(r.vl_renda), 0) AS renda_media,
       avg(r.bom::INT) AS pct_bons
FROM touched t LEFT JOIN rows r
  ON r.nm_pais_cliente IS NOT DISTINCT FROM t.nm_pais_cliente AND r.tp_pessoa IS NOT DISTINCT FROM t.tp_pessoa
 AND r.op <> 'D' AND r.dia <= t.dia AND (r.past IS NULL OR r.past > t.dia)
GROUP BY ALL
