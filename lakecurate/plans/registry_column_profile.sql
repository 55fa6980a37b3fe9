-- Rows, nulls, blanks, distinct values and commonest value of every column.
WITH pares AS (
  SELECT 'cadastro_versions' AS tabela, coluna, valor
  FROM (SELECT COLUMNS(*)::VARCHAR FROM cadastro_versions) UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
  UNION ALL
  SELECT 'cliente_silver', coluna, valor
  FROM (SELECT COLUMNS(*)::VARCHAR FROM cliente_silver) UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))),
n AS (SELECT tabela, coluna, valor, count(*) AS n FROM pares GROUP BY ALL)
SELECT tabela, coluna, sum(n)::BIGINT AS num_linhas,
       coalesce(sum(n) FILTER (valor IS NULL), 0)::BIGINT AS num_nulos,
       CASE WHEN coluna LIKE 'nm\_%' ESCAPE '\' OR coluna IN ('telefone_cliente', 'num_telefone_cliente', 'tp_pessoa', 'anomesdia')
            THEN coalesce(sum(n) FILTER (trim(valor, ' ') = ''), 0)::BIGINT END AS num_vazios,
       count(valor) AS num_distintos,
       coalesce(max(n) FILTER (valor IS NOT NULL), 0)::BIGINT AS maior_frequencia
FROM n GROUP BY tabela, coluna
