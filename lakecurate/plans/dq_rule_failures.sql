-- Failures and undecided rows per rule on Silver.
WITH r AS (SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, anomesdia, nm_cliente IS NOT NULL AS is_nome_preenchido,
       nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL AS is_endereco_minimo,
       num_telefone_cliente IS NOT NULL AS has_contato,
       coalesce(regexp_full_match(num_telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}'), true) AS is_telefone_valido,
       coalesce(dt_nascimento_cliente <= DATE '2025-01-01', true) AS is_dt_nascimento_valida,
       tp_pessoa IN ('PF', 'PJ') AS is_tp_pessoa_valido,
       NOT (tp_pessoa IS NOT DISTINCT FROM 'PF') OR dt_nascimento_cliente IS NOT NULL AS is_consistente,
       coalesce(dt_atualizacao <= DATE '2025-01-01', false) AS is_atual FROM cliente_silver)
SELECT 'is_nome_preenchido' AS regra, 'completude' AS dimensao, count(*) FILTER (WHERE NOT is_nome_preenchido) AS num_falhas, count(*) FILTER (WHERE is_nome_preenchido IS NULL) AS num_nulos FROM r
UNION ALL
SELECT 'is_endereco_minimo' AS regra, 'completude' AS dimensao, count(*) FILTER (WHERE NOT is_endereco_minimo) AS num_falhas, count(*) FILTER (WHERE is_endereco_minimo IS NULL) AS num_nulos FROM r
UNION ALL
SELECT 'has_contato' AS regra, 'completude' AS dimensao, count(*) FILTER (WHERE NOT has_contato) AS num_falhas, count(*) FILTER (WHERE has_contato IS NULL) AS num_nulos FROM r
UNION ALL
SELECT 'is_telefone_valido' AS regra, 'validade' AS dimensao, count(*) FILTER (WHERE NOT is_telefone_valido) AS num_falhas, count(*) FILTER (WHERE is_telefone_valido IS NULL) AS num_nulos FROM r
UNION ALL
SELECT 'is_dt_nascimento_valida' AS regra, 'validade' AS dimensao, count(*) FILTER (WHERE NOT is_dt_nascimento_valida) AS num_falhas, count(*) FILTER (WHERE is_dt_nascimento_valida IS NULL) AS num_nulos FROM r
UNION ALL
SELECT 'is_tp_pessoa_valido' AS regra, 'validade' AS dimensao, count(*) FILTER (WHERE NOT is_tp_pessoa_valido) AS num_falhas, count(*) FILTER (WHERE is_tp_pessoa_valido IS NULL) AS num_nulos FROM r
UNION ALL
SELECT 'is_consistente' AS regra, 'consistencia' AS dimensao, count(*) FILTER (WHERE NOT is_consistente) AS num_falhas, count(*) FILTER (WHERE is_consistente IS NULL) AS num_nulos FROM r
UNION ALL
SELECT 'is_atual' AS regra, 'atualidade' AS dimensao, count(*) FILTER (WHERE NOT is_atual) AS num_falhas, count(*) FILTER (WHERE is_atual IS NULL) AS num_nulos FROM r
