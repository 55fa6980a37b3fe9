-- Income statistics per raw person type of the full load.
SELECT tp_pessoa, count(*) AS num_clientes, count(*) FILTER (WHERE vl_renda IS NULL) AS num_sem_renda,
       min(vl_renda) AS renda_min, max(vl_renda) AS renda_max, avg(vl_renda) AS renda_media
FROM cliente_snapshot GROUP BY tp_pessoa
