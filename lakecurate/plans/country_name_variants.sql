-- Raw country spellings with their trimmed upper-case key.
SELECT nm_pais_cliente, upper(regexp_replace(nm_pais_cliente, '^\s+|\s+$', '', 'g')) AS chave,
       count(*) AS num_linhas, count(DISTINCT cod_cliente) AS num_clientes
FROM cadastro_versions GROUP BY nm_pais_cliente
