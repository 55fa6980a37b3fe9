-- The full load as insert events with their landing partition.
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', commit_ts) AS commit_ts) FROM (
SELECT 'I' AS op, snapshot_ts AS commit_ts, 0::BIGINT AS change_seq, source_table, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda,
       strftime(snapshot_ts AT TIME ZONE 'UTC', '%Y%m%d') AS dt_particao
FROM cliente_snapshot
) AS q
