-- Each run against the one before: shares of NULLs, and the distance of the values' distributions.
WITH v AS (SELECT anomesdia, 'nm_pais_cliente' AS coluna, CAST(nm_pais_cliente AS VARCHAR) AS texto, CAST(NULL AS DOUBLE) AS numero FROM cliente_silver
  UNION ALL SELECT anomesdia, 'nm_cidade_cliente' AS coluna, CAST(nm_cidade_cliente AS VARCHAR) AS texto, CAST(NULL AS DOUBLE) AS numero FROM cliente_silver
  UNION ALL SELECT anomesdia, 'tp_pessoa' AS coluna, CAST(tp_pessoa AS VARCHAR) AS texto, CAST(NULL AS DOUBLE) AS numero FROM cliente_silver
  UNION ALL SELECT anomesdia, 'dt_nascimento_cliente' AS coluna, CAST(NULL AS VARCHAR) AS texto, CAST(date_diff('day', DATE '1970-01-01', dt_nascimento_cliente) AS DOUBLE) AS numero FROM cliente_silver
  UNION ALL SELECT anomesdia, 'dt_atualizacao' AS coluna, CAST(NULL AS VARCHAR) AS texto, CAST(date_diff('day', DATE '1970-01-01', dt_atualizacao) AS DOUBLE) AS numero FROM cliente_silver
  UNION ALL SELECT anomesdia, 'vl_renda' AS coluna, CAST(NULL AS VARCHAR) AS texto, CAST(vl_renda AS DOUBLE) AS numero FROM cliente_silver),
r AS (SELECT anomesdia, lag(anomesdia) OVER (ORDER BY anomesdia) AS anterior FROM (SELECT DISTINCT anomesdia FROM cliente_silver)),
t AS (SELECT anomesdia, coluna, count(*) AS n, count(texto) + count(numero) AS filled FROM v GROUP BY ALL),
c AS (SELECT r.anomesdia, r.anterior, coluna, texto, numero,
             count(*) FILTER (v.anomesdia = r.anomesdia) AS a, count(*) FILTER (v.anomesdia = r.anterior) AS b
      FROM r JOIN v ON v.anomesdia IN (r.anomesdia, r.anterior)
      WHERE r.anterior IS NOT NULL AND (texto IS NOT NULL OR numero IS NOT NULL) GROUP BY ALL),
s AS (SELECT c.*, a / x.filled AS share, b / y.filled AS share_before,
             sum(a) OVER w / x.filled AS upto, sum(b) OVER w / y.filled AS upto_before
      FROM c JOIN t x ON x.anomesdia = c.anomesdia AND x.coluna = c.coluna JOIN t y ON y.anomesdia = c.anterior AND y.coluna = c.coluna
      WINDOW w AS (PARTITION BY c.anomesdia, c.coluna ORDER BY numero)),
d AS (SELECT anomesdia, coluna, CASE WHEN count(texto) > 0 THEN sum(abs(share - share_before)) / 2 ELSE max(abs(upto - upto_before)) END AS distancia
      FROM s GROUP BY ALL)
SELECT r.anomesdia, r.anterior AS anomesdia_anterior, x.coluna, 1 - x.filled / x.n AS pct_nulos, 1 - y.filled / y.n AS pct_nulos_anterior,
       CASE WHEN x.filled > 0 AND y.filled > 0 THEN distancia END AS distancia
FROM r JOIN t x ON x.anomesdia = r.anomesdia JOIN t y ON y.anomesdia = r.anterior AND y.coluna = x.coluna
LEFT JOIN d ON d.anomesdia = r.anomesdia AND d.coluna = x.coluna
