-- Phones by their digits alone, one row per customer and phone.
WITH d AS (SELECT cod_cliente, dt_atualizacao,
                  regexp_replace(translate(telefone_cliente, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g') AS digits FROM cadastro_versions),
n AS (SELECT cod_cliente, dt_atualizacao, CASE WHEN length(digits) = 13 AND digits LIKE '55%' THEN substr(digits, 3) ELSE digits END AS digits FROM d),
p AS (SELECT cod_cliente, '(' || substr(digits, 1, 2) || ')' || substr(digits, 3, 5) || '-' || substr(digits, 8) AS num_telefone_cliente,
             count(*) AS num_versoes, min(dt_atualizacao) AS dt_primeira, max(dt_atualizacao) AS dt_ultima
      FROM n WHERE length(digits) = 11 GROUP BY ALL)
SELECT *, dt_ultima IS NOT DISTINCT FROM max(dt_ultima) OVER (PARTITION BY cod_cliente) AS atual FROM p
