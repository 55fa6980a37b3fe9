-- Mean integer age over each customer's newest row that has a birth date.
SELECT avg(CAST(floor(CAST(date_diff('day', dt_nascimento_cliente, DATE '2025-01-01') AS DOUBLE) / CAST(365.25 AS DOUBLE)) AS BIGINT)) AS idade_media
FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST, dt_nascimento_cliente ASC NULLS FIRST) AS rn
  FROM cadastro_versions)
WHERE rn = 1 AND dt_nascimento_cliente IS NOT NULL
