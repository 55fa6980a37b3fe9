-- Rows per run date visible through the catalog table.
SELECT anomesdia, count(*) AS num_linhas FROM cliente_silver GROUP BY anomesdia
