-- Rows that carry a birth date.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda FROM cadastro_versions WHERE dt_nascimento_cliente IS NOT NULL
