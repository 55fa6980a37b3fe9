-- Full load plus change log: the greatest event per key wins; deleted keys removed.
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', last_commit_ts) AS last_commit_ts) FROM (
WITH ev AS (SELECT 0::BIGINT AS change_seq, 'I' AS op, snapshot_ts AS commit_ts, source_table, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, snapshot_ts AS ingest_ts, NULL::VARCHAR AS arquivo FROM cliente_snapshot UNION ALL SELECT change_seq, op, commit_ts, source_table, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, ingest_ts, arquivo FROM cliente_cdc)
SELECT source_table, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, commit_ts AS last_commit_ts FROM (SELECT *, row_number() OVER (PARTITION BY source_table, cod_cliente ORDER BY commit_ts DESC, change_seq DESC, ingest_ts, arquivo) AS rn FROM ev) WHERE rn = 1 AND op <> 'D'
) AS q
