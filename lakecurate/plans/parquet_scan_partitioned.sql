-- Silver read back from its partitioned folder equals the input.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, anomesdia FROM cliente_silver
