-- Columns that every event changed, against the key's previous event.
WITH imagens AS (
  SELECT 0::BIGINT AS change_seq, 'I' AS op, snapshot_ts AS commit_ts, source_table, cod_cliente, vl_renda AS renda, nm_cliente::VARCHAR AS nm_cliente, nm_pais_cliente::VARCHAR AS nm_pais_cliente, nm_cidade_cliente::VARCHAR AS nm_cidade_cliente, nm_rua_cliente::VARCHAR AS nm_rua_cliente, num_casa_cliente::VARCHAR AS num_casa_cliente, telefone_cliente::VARCHAR AS telefone_cliente, dt_nascimento_cliente::VARCHAR AS dt_nascimento_cliente, dt_atualizacao::VARCHAR AS dt_atualizacao, tp_pessoa::VARCHAR AS tp_pessoa, vl_renda::VARCHAR AS vl_renda FROM cliente_snapshot
  UNION ALL
  SELECT change_seq, op, commit_ts, source_table, cod_cliente, vl_renda, nm_cliente::VARCHAR AS nm_cliente, nm_pais_cliente::VARCHAR AS nm_pais_cliente, nm_cidade_cliente::VARCHAR AS nm_cidade_cliente, nm_rua_cliente::VARCHAR AS nm_rua_cliente, num_casa_cliente::VARCHAR AS num_casa_cliente, telefone_cliente::VARCHAR AS telefone_cliente, dt_nascimento_cliente::VARCHAR AS dt_nascimento_cliente, dt_atualizacao::VARCHAR AS dt_atualizacao, tp_pessoa::VARCHAR AS tp_pessoa, vl_renda::VARCHAR AS vl_renda FROM (
    SELECT * FROM cliente_cdc QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY ingest_ts, arquivo) = 1)),
valores AS (FROM imagens UNPIVOT INCLUDE NULLS (valor FOR coluna IN (nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda))),
pares AS (
  SELECT *, lag(valor) OVER w AS antes, lag(renda) OVER w AS renda_antes
  FROM valores WINDOW w AS (PARTITION BY source_table, cod_cliente, coluna ORDER BY commit_ts, change_seq))
SELECT change_seq, op, commit_ts, source_table, cod_cliente, coluna,
       CASE WHEN coluna <> 'vl_renda' THEN antes END AS valor_antes,
       CASE WHEN coluna <> 'vl_renda' THEN valor END AS valor_depois,
       CASE WHEN coluna = 'vl_renda' THEN renda_antes END AS renda_antes,
       CASE WHEN coluna = 'vl_renda' THEN renda END AS renda_depois
FROM pares WHERE change_seq > 0 AND antes IS DISTINCT FROM valor
