-- Keys inserted again after a delete.
WITH e AS (SELECT DISTINCT change_seq, op, commit_ts, source_table, cod_cliente FROM cliente_cdc),
l AS (SELECT *, row_number() OVER (PARTITION BY source_table, cod_cliente ORDER BY commit_ts DESC, change_seq DESC) AS rn FROM e)
SELECT l.source_table, l.cod_cliente,
       (SELECT count(*) FROM e d WHERE d.source_table = l.source_table AND d.cod_cliente = l.cod_cliente AND d.op = 'D') AS num_delecoes,
       l.op AS last_op
FROM l WHERE l.rn = 1 AND EXISTS (
  SELECT 1 FROM e i JOIN e d ON i.source_table = d.source_table AND i.cod_cliente = d.cod_cliente
  WHERE i.source_table = l.source_table AND i.cod_cliente = l.cod_cliente AND i.op = 'I' AND d.op = 'D'
    AND (i.commit_ts > d.commit_ts OR (i.commit_ts = d.commit_ts AND i.change_seq > d.change_seq)))
