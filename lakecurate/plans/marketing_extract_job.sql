-- Groups of ten customers or more, in as much detail as that allows.
WITH ev AS (SELECT 0::BIGINT AS change_seq, 'I' AS op, snapshot_ts AS commit_ts, source_table, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, snapshot_ts AS ingest_ts, NULL::VARCHAR AS arquivo FROM cliente_snapshot UNION ALL SELECT change_seq, op, commit_ts, source_table, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, ingest_ts, arquivo FROM (SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY ingest_ts, arquivo) AS k FROM cliente_cdc) WHERE k = 1),
w AS (SELECT *, row_number() OVER (PARTITION BY source_table, cod_cliente ORDER BY commit_ts DESC, change_seq DESC, ingest_ts, arquivo) AS rn,
             count(*) OVER (PARTITION BY source_table, cod_cliente) AS num_atualizacoes FROM ev),
s AS (SELECT source_table, cod_cliente, upper(nm_cliente) AS nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente,
             CASE WHEN regexp_full_match(telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}') THEN telefone_cliente END AS num_telefone_cliente,
             dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, num_atualizacoes
      FROM w WHERE rn = 1 AND op <> 'D'),
g AS (SELECT source_table, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, num_telefone_cliente,
             dt_nascimento_cliente, tp_pessoa, vl_renda, num_atualizacoes,
             CAST(floor(CAST(date_diff('day', dt_nascimento_cliente, DATE '2025-01-01') AS DOUBLE) / CAST(365.25 AS DOUBLE)) AS BIGINT) AS idade_cliente,
             CAST(CAST(nm_cliente IS NOT NULL AS INTEGER)
                + CAST(nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL AS INTEGER)
                + CAST(num_telefone_cliente IS NOT NULL AS INTEGER)
                + CAST(coalesce(regexp_full_match(num_telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}'), true) AS INTEGER)
                + CAST(coalesce(dt_nascimento_cliente <= DATE '2025-01-01', true) AS INTEGER)
                + CAST(tp_pessoa IN ('PF', 'PJ') AS INTEGER)
                + CAST(NOT (tp_pessoa IS NOT DISTINCT FROM 'PF') OR dt_nascimento_cliente IS NOT NULL AS INTEGER)
                + CAST(coalesce(dt_atualizacao <= DATE '2025-01-01', false) AS INTEGER) AS INTEGER) AS quality_score
      FROM s),
a AS (SELECT *, CAST(floor(idade_cliente / 10) * 10 AS BIGINT) AS faixa_idade FROM g),
l1 AS (SELECT *, count(*) OVER (PARTITION BY nm_pais_cliente, nm_cidade_cliente, tp_pessoa, faixa_idade) AS size1 FROM a),
r1 AS (SELECT * FROM l1 WHERE size1 < 10),
l2 AS (SELECT *, count(*) OVER (PARTITION BY nm_pais_cliente, tp_pessoa, faixa_idade) AS size2 FROM r1),
r2 AS (SELECT * FROM l2 WHERE size2 < 10),
l3 AS (SELECT *, count(*) OVER (PARTITION BY nm_pais_cliente, tp_pessoa) AS size3 FROM r2),
r3 AS (SELECT * FROM l3 WHERE size3 < 10),
l4 AS (SELECT *, count(*) OVER (PARTITION BY nm_pais_cliente) AS size4 FROM r3),
r4 AS (SELECT * FROM l4 WHERE size4 < 10),
l5 AS (SELECT *, count(*) OVER () AS size5 FROM r4),
r5 AS (SELECT * FROM l5 WHERE size5 < 10)
SELECT 1 AS nivel, nm_pais_cliente, nm_cidade_cliente, tp_pessoa, faixa_idade, count(*) AS num_clientes, CASE WHEN count(vl_renda) >= 10 THEN avg(vl_renda) END AS renda_media FROM l1 WHERE size1 >= 10 GROUP BY nm_pais_cliente, nm_cidade_cliente, tp_pessoa, faixa_idade
UNION ALL SELECT 2 AS nivel, nm_pais_cliente, NULL AS nm_cidade_cliente, tp_pessoa, faixa_idade, count(*) AS num_clientes, CASE WHEN count(vl_renda) >= 10 THEN avg(vl_renda) END AS renda_media FROM l2 WHERE size2 >= 10 GROUP BY nm_pais_cliente, tp_pessoa, faixa_idade
UNION ALL SELECT 3 AS nivel, nm_pais_cliente, NULL AS nm_cidade_cliente, tp_pessoa, NULL AS faixa_idade, count(*) AS num_clientes, CASE WHEN count(vl_renda) >= 10 THEN avg(vl_renda) END AS renda_media FROM l3 WHERE size3 >= 10 GROUP BY nm_pais_cliente, tp_pessoa
UNION ALL SELECT 4 AS nivel, nm_pais_cliente, NULL AS nm_cidade_cliente, NULL AS tp_pessoa, NULL AS faixa_idade, count(*) AS num_clientes, CASE WHEN count(vl_renda) >= 10 THEN avg(vl_renda) END AS renda_media FROM l4 WHERE size4 >= 10 GROUP BY nm_pais_cliente
UNION ALL SELECT 5 AS nivel, NULL AS nm_pais_cliente, NULL AS nm_cidade_cliente, NULL AS tp_pessoa, NULL AS faixa_idade, count(*) AS num_clientes, CASE WHEN count(vl_renda) >= 10 THEN avg(vl_renda) END AS renda_media FROM l5 WHERE size5 >= 10 GROUP BY () HAVING count(*) > 0
