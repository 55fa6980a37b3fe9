-- Stored Silver with known country names, person types, upper-cased names and checked phones, equal rows once.
WITH k AS (SELECT upper(trim(regexp_replace(strip_accents(nm_pais_cliente), '\s+', ' ', 'g'))) AS country_key, min(nm_pais_cliente) AS known
           FROM perfil_paises WHERE nm_pais_cliente <> '*' GROUP BY 1 HAVING count(DISTINCT nm_pais_cliente) = 1)
SELECT DISTINCT cod_cliente, upper(nm_cliente) AS nm_cliente, coalesce(known, nm_pais_cliente) AS nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente,
       CASE WHEN regexp_full_match(num_telefone_cliente, '\([0-9]{2}\)[0-9]{5}-[0-9]{4}') THEN num_telefone_cliente END AS num_telefone_cliente,
       dt_nascimento_cliente, dt_atualizacao,
       CASE WHEN upper(trim(tp_pessoa)) IN ('PF', 'PJ') THEN upper(trim(tp_pessoa)) ELSE tp_pessoa END AS tp_pessoa, vl_renda, anomesdia
FROM cliente_silver LEFT JOIN k ON upper(trim(regexp_replace(strip_accents(nm_pais_cliente), '\s+', ' ', 'g'))) = country_key
