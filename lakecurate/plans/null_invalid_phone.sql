-- Phones kept only when wholly in the standard shape.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente,
       CASE WHEN regexp_full_match(telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}') THEN telefone_cliente END AS telefone_cliente,
       dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda
FROM cadastro_versions
