-- History rows with the is_endereco_minimo rule flag.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, is_endereco_minimo FROM (SELECT *, nm_cliente IS NOT NULL AS is_nome_preenchido,
       nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL AS is_endereco_minimo,
       telefone_cliente IS NOT NULL AS has_contato,
       coalesce(regexp_full_match(telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}'), true) AS is_telefone_valido,
       coalesce(dt_nascimento_cliente <= DATE '2025-01-01', true) AS is_dt_nascimento_valida,
       tp_pessoa IN ('PF', 'PJ') AS is_tp_pessoa_valido,
       NOT (tp_pessoa IS NOT DISTINCT FROM 'PF') OR dt_nascimento_cliente IS NOT NULL AS is_consistente,
       coalesce(dt_atualizacao <= DATE '2025-01-01', false) AS is_atual FROM cadastro_versions)
