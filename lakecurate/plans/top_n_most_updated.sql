-- Five customers with the most versions; ties go to the lower id.
SELECT CAST(row_number() OVER (ORDER BY num_atualizacoes DESC, cod_cliente ASC NULLS LAST) AS INTEGER) AS posicao,
       cod_cliente, num_atualizacoes
FROM (SELECT cod_cliente, count(*) AS num_atualizacoes FROM cadastro_versions GROUP BY cod_cliente)
ORDER BY num_atualizacoes DESC, cod_cliente ASC NULLS LAST
LIMIT 5
