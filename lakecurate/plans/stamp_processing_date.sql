-- Every row stamped with the run date 2025-01-01 as yyyyMMdd.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, '20250101' AS anomesdia FROM cadastro_versions
