-- Distinct rows stored at least twice.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, count(*) AS ocorrencias FROM cadastro_versions GROUP BY ALL HAVING count(*) >= 2
