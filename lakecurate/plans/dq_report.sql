-- Silver rows with their eight flags, score and verdict.
SELECT *, CAST(CAST(is_nome_preenchido AS INTEGER) + CAST(is_endereco_minimo AS INTEGER) + CAST(has_contato AS INTEGER) + CAST(is_telefone_valido AS INTEGER) + CAST(is_dt_nascimento_valida AS INTEGER) + CAST(is_tp_pessoa_valido AS INTEGER) + CAST(is_consistente AS INTEGER) + CAST(is_atual AS INTEGER) AS INTEGER) AS quality_score, is_nome_preenchido AND is_endereco_minimo AND has_contato AND is_telefone_valido AND is_dt_nascimento_valida AND is_tp_pessoa_valido AND is_consistente AND is_atual AS is_good_record
FROM (SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, anomesdia, nm_cliente IS NOT NULL AS is_nome_preenchido,
       nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL AS is_endereco_minimo,
       num_telefone_cliente IS NOT NULL AS has_contato,
       coalesce(regexp_full_match(num_telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}'), true) AS is_telefone_valido,
       coalesce(dt_nascimento_cliente <= DATE '2025-01-01', true) AS is_dt_nascimento_valida,
       tp_pessoa IN ('PF', 'PJ') AS is_tp_pessoa_valido,
       NOT (tp_pessoa IS NOT DISTINCT FROM 'PF') OR dt_nascimento_cliente IS NOT NULL AS is_consistente,
       coalesce(dt_atualizacao <= DATE '2025-01-01', false) AS is_atual FROM cliente_silver)
