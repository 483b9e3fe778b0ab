-- Service codes carrying more than one description (compared ignoring case).
SELECT co_servico, COUNT(DISTINCT lower(ds_servico_especializado)) AS n_descriptions, COUNT(*) AS n_rows
FROM estabelecimentos_servicos
WHERE co_servico IS NOT NULL AND ds_servico_especializado IS NOT NULL
GROUP BY co_servico
HAVING COUNT(DISTINCT lower(ds_servico_especializado)) > 1
