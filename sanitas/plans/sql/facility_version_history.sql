-- Validity history of every distinct registry record.
WITH records AS (SELECT DISTINCT * FROM estabelecimentos WHERE co_unidade IS NOT NULL),
times AS (
  SELECT co_unidade, dt_atualizacao,
         lead(dt_atualizacao) OVER (PARTITION BY co_unidade ORDER BY dt_atualizacao) AS valid_to
  FROM (SELECT DISTINCT co_unidade, dt_atualizacao FROM records))
SELECT r.co_unidade, r.dt_atualizacao AS valid_from, t.valid_to, t.valid_to IS NULL AS is_current,
       r.no_fantasia, r.no_bairro, r.tipo_estabelecimento, r.tipo_prestador, r.atende_sus
FROM records r JOIN times t ON r.co_unidade = t.co_unidade AND r.dt_atualizacao = t.dt_atualizacao
