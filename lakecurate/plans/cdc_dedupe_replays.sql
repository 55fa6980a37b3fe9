-- Each event once, with its first landing and number of deliveries.
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', commit_ts) AS commit_ts, timezone('UTC', first_ingest_ts) AS first_ingest_ts) FROM (
SELECT change_seq, op, commit_ts, source_table, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, first_ingest_ts, num_entregas FROM (
  SELECT *, min(ingest_ts) OVER (PARTITION BY change_seq) AS first_ingest_ts,
         count(*) OVER (PARTITION BY change_seq) AS num_entregas,
         row_number() OVER (PARTITION BY change_seq ORDER BY ingest_ts, arquivo) AS rn
  FROM cliente_cdc) WHERE rn = 1
) AS q
