-- Customers whose newest update date holds two or more distinct rows.
WITH m AS (SELECT cod_cliente, max(dt_atualizacao) AS d FROM cadastro_versions GROUP BY cod_cliente HAVING max(dt_atualizacao) IS NOT NULL),
r AS (SELECT c.* FROM cadastro_versions c JOIN m ON c.cod_cliente = m.cod_cliente AND c.dt_atualizacao = m.d)
SELECT cod_cliente, dt_atualizacao, count(*) AS num_linhas,
       count(DISTINCT struct_pack(a := nm_cliente, b := nm_pais_cliente, c := nm_cidade_cliente, d := nm_rua_cliente,
             e := num_casa_cliente, f := telefone_cliente, g := dt_nascimento_cliente, h := tp_pessoa, i := vl_renda)) AS num_distintas
FROM r GROUP BY cod_cliente, dt_atualizacao HAVING num_distintas >= 2
