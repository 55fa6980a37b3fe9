-- Current row per customer over all Silver runs, with updates, age and score.
WITH atual AS (
  SELECT *, row_number() OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST, anomesdia DESC NULLS LAST,
      nm_cliente ASC NULLS FIRST, nm_pais_cliente ASC NULLS FIRST, nm_cidade_cliente ASC NULLS FIRST,
      nm_rua_cliente ASC NULLS FIRST, num_casa_cliente ASC NULLS FIRST, num_telefone_cliente ASC NULLS FIRST,
      dt_nascimento_cliente ASC NULLS FIRST, tp_pessoa ASC NULLS FIRST, vl_renda ASC NULLS FIRST) AS rn
  FROM cliente_silver),
n AS (SELECT cod_cliente, count(DISTINCT dt_atualizacao) AS num_atualizacoes FROM cliente_silver GROUP BY 1)
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao,
       tp_pessoa, vl_renda, anomesdia, num_atualizacoes,
       CAST(floor(CAST(date_diff('day', dt_nascimento_cliente, DATE '2025-01-01') AS DOUBLE) / CAST(365.25 AS DOUBLE)) AS BIGINT) AS idade_cliente,
       CAST(CAST(nm_cliente IS NOT NULL AS INTEGER)
          + CAST(nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL AS INTEGER)
          + CAST(num_telefone_cliente IS NOT NULL AS INTEGER)
          + CAST(coalesce(regexp_full_match(num_telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}'), true) AS INTEGER)
          + CAST(coalesce(dt_nascimento_cliente <= DATE '2025-01-01', true) AS INTEGER)
          + CAST(tp_pessoa IN ('PF', 'PJ') AS INTEGER)
          + CAST(NOT (tp_pessoa IS NOT DISTINCT FROM 'PF') OR dt_nascimento_cliente IS NOT NULL AS INTEGER)
          + CAST(coalesce(dt_atualizacao <= DATE '2025-01-01', false) AS INTEGER) AS INTEGER) AS quality_score
FROM atual JOIN n USING (cod_cliente) WHERE rn = 1
