-- Names upper-cased in place; every other column unchanged.
SELECT cod_cliente, upper(nm_cliente) AS nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente,
       num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda
FROM cadastro_versions
