-- Distinct phones, addresses, incomes and normalised names per customer.
SELECT cod_cliente,
       count(*) AS num_versoes,
       count(DISTINCT telefone_cliente) AS num_telefones,
       count(DISTINCT CASE WHEN nm_rua_cliente IS NOT NULL THEN struct_pack(r := nm_rua_cliente, n := num_casa_cliente) END) AS num_enderecos,
       count(DISTINCT vl_renda) AS num_rendas,
       count(DISTINCT upper(regexp_replace(regexp_replace(nm_cliente, '\s+', ' ', 'g'), '^ | $', '', 'g'))) AS num_nomes
FROM cadastro_versions GROUP BY cod_cliente
