-- Last event per key, deletes kept as tombstones.
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', commit_ts) AS commit_ts) FROM (
SELECT source_table, cod_cliente, op, commit_ts, change_seq, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda FROM (SELECT *, row_number() OVER (PARTITION BY source_table, cod_cliente ORDER BY commit_ts DESC, change_seq DESC, ingest_ts, arquivo) AS rn FROM cliente_cdc) WHERE rn = 1
) AS q
