-- Customers per number of versions.
SELECT num_atualizacoes, count(*) AS num_clientes
FROM (SELECT cod_cliente, count(*) AS num_atualizacoes FROM cadastro_versions GROUP BY cod_cliente)
GROUP BY num_atualizacoes
