-- (run, customer) pairs written more than once in one Silver run.
SELECT anomesdia, cod_cliente, count(*) AS num_linhas,
       count(DISTINCT struct_pack(a := nm_cliente, b := nm_pais_cliente, c := nm_cidade_cliente, d := nm_rua_cliente,
             e := num_casa_cliente, f := num_telefone_cliente, g := dt_nascimento_cliente, h := dt_atualizacao,
             i := tp_pessoa, j := vl_renda)) AS num_distintas
FROM cliente_silver GROUP BY anomesdia, cod_cliente HAVING count(*) > 1
