-- Customers per role, table and granted column.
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
b AS (SELECT * RENAME (telefone_cliente AS num_telefone_cliente), '20250101' AS anomesdia FROM cadastro_versions),
cells AS (SELECT 'bronze_clientes' AS tabela, cliente, pais, coluna, filled FROM (UNPIVOT (SELECT cod_cliente AS cliente, nm_pais_cliente AS pais, COLUMNS(*) IS NOT NULL AS '\0' FROM b) ON COLUMNS(* EXCLUDE (cliente, pais)) INTO NAME coluna VALUE filled)
  UNION ALL SELECT 'silver_clientes' AS tabela, cliente, pais, coluna, filled FROM (UNPIVOT (SELECT cod_cliente AS cliente, nm_pais_cliente AS pais, COLUMNS(*) IS NOT NULL AS '\0' FROM cliente_silver) ON COLUMNS(* EXCLUDE (cliente, pais)) INTO NAME coluna VALUE filled)
  UNION ALL SELECT 'gold_clientes' AS tabela, cliente, pais, coluna, filled FROM (UNPIVOT (SELECT cod_cliente AS cliente, nm_pais_cliente AS pais, COLUMNS(*) IS NOT NULL AS '\0' FROM g) ON COLUMNS(* EXCLUDE (cliente, pais)) INTO NAME coluna VALUE filled)),
everyone AS (SELECT tabela, coluna, count(DISTINCT cliente) AS total_clientes FROM cells GROUP BY ALL)
SELECT p.perfil, p.tabela, p.coluna,
       (SELECT count(DISTINCT cliente) FROM cells c JOIN perfil_paises s ON s.nm_pais_cliente IN (c.pais, '*')
        WHERE c.filled AND s.perfil = p.perfil AND c.tabela = p.tabela AND c.coluna = p.coluna) AS num_clientes, total_clientes
FROM (SELECT DISTINCT perfil, tabela, coluna FROM perfil_colunas) p JOIN everyone e ON e.tabela = p.tabela AND e.coluna = p.coluna
