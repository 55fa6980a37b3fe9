-- Stored versions per customer.
SELECT cod_cliente, count(*) AS num_atualizacoes FROM cadastro_versions GROUP BY cod_cliente
