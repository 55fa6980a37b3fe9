-- Silver: newest Bronze row per customer, then phone validation.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente,
       CASE WHEN regexp_full_match(num_telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}') THEN num_telefone_cliente END AS num_telefone_cliente,
       dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, anomesdia
FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST,
      nm_cliente ASC NULLS FIRST, nm_pais_cliente ASC NULLS FIRST, nm_cidade_cliente ASC NULLS FIRST,
      nm_rua_cliente ASC NULLS FIRST, num_casa_cliente ASC NULLS FIRST, num_telefone_cliente ASC NULLS FIRST,
      dt_nascimento_cliente ASC NULLS FIRST, tp_pessoa ASC NULLS FIRST, vl_renda ASC NULLS FIRST,
      anomesdia ASC NULLS FIRST) AS rn
  FROM (SELECT cod_cliente, upper(nm_cliente) AS nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente AS num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, '20250101' AS anomesdia FROM cadastro_versions)) WHERE rn = 1
