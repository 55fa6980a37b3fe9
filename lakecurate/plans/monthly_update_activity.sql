-- Versions and distinct customers per update month.
SELECT strftime(dt_atualizacao, '%Y-%m') AS mes, count(*) AS num_linhas, count(DISTINCT cod_cliente) AS num_clientes
FROM cadastro_versions GROUP BY 1
