-- Version in force at 2020-01-01 per customer.
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente, telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST, nm_cliente ASC NULLS FIRST, nm_pais_cliente ASC NULLS FIRST, nm_cidade_cliente ASC NULLS FIRST, nm_rua_cliente ASC NULLS FIRST, num_casa_cliente ASC NULLS FIRST, telefone_cliente ASC NULLS FIRST, dt_nascimento_cliente ASC NULLS FIRST, tp_pessoa ASC NULLS FIRST, vl_renda ASC NULLS FIRST) AS rn
  FROM cadastro_versions WHERE dt_atualizacao IS NOT NULL AND dt_atualizacao <= DATE '2020-01-01') WHERE rn = 1
