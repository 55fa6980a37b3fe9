-- The phone column under its curated name, same position and values.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente,
       telefone_cliente AS num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda
FROM cadastro_versions
