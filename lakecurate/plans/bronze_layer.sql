-- Bronze: upper-cased name, renamed phone, run-date stamp.
SELECT cod_cliente, upper(nm_cliente) AS nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente AS num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, '20250101' AS anomesdia FROM cadastro_versions
