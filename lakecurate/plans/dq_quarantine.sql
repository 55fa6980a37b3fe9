-- Silver rows that are not good records, with the rules they fail or leave undecided.
WITH r AS (SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, anomesdia, nm_cliente IS NOT NULL AS is_nome_preenchido,
       nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL AS is_endereco_minimo,
       num_telefone_cliente IS NOT NULL AS has_contato,
       coalesce(regexp_full_match(num_telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}'), true) AS is_telefone_valido,
       coalesce(dt_nascimento_cliente <= DATE '2025-01-01', true) AS is_dt_nascimento_valida,
       tp_pessoa IN ('PF', 'PJ') AS is_tp_pessoa_valido,
       NOT (tp_pessoa IS NOT DISTINCT FROM 'PF') OR dt_nascimento_cliente IS NOT NULL AS is_consistente,
       coalesce(dt_atualizacao <= DATE '2025-01-01', false) AS is_atual FROM cliente_silver)
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, anomesdia,
       list_filter([CASE WHEN NOT is_nome_preenchido THEN 'is_nome_preenchido' END, CASE WHEN NOT is_endereco_minimo THEN 'is_endereco_minimo' END, CASE WHEN NOT has_contato THEN 'has_contato' END, CASE WHEN NOT is_telefone_valido THEN 'is_telefone_valido' END, CASE WHEN NOT is_dt_nascimento_valida THEN 'is_dt_nascimento_valida' END, CASE WHEN NOT is_tp_pessoa_valido THEN 'is_tp_pessoa_valido' END, CASE WHEN NOT is_consistente THEN 'is_consistente' END, CASE WHEN NOT is_atual THEN 'is_atual' END], lambda x: x IS NOT NULL) AS regras_falhas,
       list_filter([CASE WHEN is_nome_preenchido IS NULL THEN 'is_nome_preenchido' END, CASE WHEN is_endereco_minimo IS NULL THEN 'is_endereco_minimo' END, CASE WHEN has_contato IS NULL THEN 'has_contato' END, CASE WHEN is_telefone_valido IS NULL THEN 'is_telefone_valido' END, CASE WHEN is_dt_nascimento_valida IS NULL THEN 'is_dt_nascimento_valida' END, CASE WHEN is_tp_pessoa_valido IS NULL THEN 'is_tp_pessoa_valido' END, CASE WHEN is_consistente IS NULL THEN 'is_consistente' END, CASE WHEN is_atual IS NULL THEN 'is_atual' END], lambda x: x IS NOT NULL) AS regras_indefinidas
FROM r WHERE NOT coalesce(is_nome_preenchido AND is_endereco_minimo AND has_contato AND is_telefone_valido AND is_dt_nascimento_valida AND is_tp_pessoa_valido AND is_consistente AND is_atual, false)
