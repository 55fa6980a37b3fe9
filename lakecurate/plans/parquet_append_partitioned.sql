-- One run under 20250101 and two appended runs under 20250102.
SELECT cod_cliente, upper(nm_cliente) AS nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente AS num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, '20250101' AS anomesdia FROM cadastro_versions
UNION ALL SELECT cod_cliente, upper(nm_cliente) AS nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente AS num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, '20250102' AS anomesdia FROM cadastro_versions
UNION ALL SELECT cod_cliente, upper(nm_cliente) AS nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente AS num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, '20250102' AS anomesdia FROM cadastro_versions
