-- Ten keys with the most distinct events; ties go to the lower key.
WITH c AS (SELECT source_table, cod_cliente, count(DISTINCT change_seq) AS num_eventos FROM cliente_cdc GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY num_eventos DESC, source_table, cod_cliente) AS INTEGER) AS posicao,
       source_table, cod_cliente, num_eventos
FROM c ORDER BY num_eventos DESC, source_table, cod_cliente LIMIT 10
