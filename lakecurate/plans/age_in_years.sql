-- Age in whole 365.25-day years at 2025-01-01.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda,
       CAST(floor(CAST(date_diff('day', dt_nascimento_cliente, DATE '2025-01-01') AS DOUBLE) / CAST(365.25 AS DOUBLE)) AS BIGINT) AS idade_cliente
FROM cadastro_versions
