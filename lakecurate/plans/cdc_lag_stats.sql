-- Capture latency per source table.
WITH e AS (SELECT change_seq, source_table, commit_ts, min(ingest_ts) AS landed, count(*) AS n FROM cliente_cdc GROUP BY ALL),
l AS (SELECT *, (epoch_us(landed) - epoch_us(commit_ts)) / 1000000.0 AS lag FROM e)
SELECT source_table, count(*) AS num_eventos, avg(lag) AS atraso_medio_s, max(lag) AS atraso_max_s,
       count(*) FILTER (WHERE lag > 3600) AS num_atrasados_1h, count(*) FILTER (WHERE n > 1) AS num_reentregas
FROM l GROUP BY source_table
