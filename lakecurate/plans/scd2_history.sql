-- Validity interval of every distinct dated version.
WITH v AS (SELECT DISTINCT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda FROM cadastro_versions WHERE dt_atualizacao IS NOT NULL),
d AS (SELECT cod_cliente, dt_atualizacao, lead(dt_atualizacao) OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao) AS nxt
      FROM (SELECT DISTINCT cod_cliente, dt_atualizacao FROM v))
SELECT v.*, v.dt_atualizacao AS valid_from, d.nxt AS valid_to, d.nxt IS NULL AS is_current
FROM v JOIN d ON v.cod_cliente = d.cod_cliente AND v.dt_atualizacao = d.dt_atualizacao
