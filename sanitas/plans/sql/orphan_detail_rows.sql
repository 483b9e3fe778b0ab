-- Detail rows whose unit code is not in the registry.
SELECT 'rl_estab_complementar' AS table_name, co_unidade, COUNT(*) AS n_rows FROM rl_estab_complementar d
WHERE NOT EXISTS (SELECT 1 FROM estabelecimentos e WHERE e.co_unidade = d.co_unidade) GROUP BY co_unidade
UNION ALL
SELECT 'estabelecimentos_servicos', co_unidade, COUNT(*) FROM estabelecimentos_servicos d
WHERE NOT EXISTS (SELECT 1 FROM estabelecimentos e WHERE e.co_unidade = d.co_unidade) GROUP BY co_unidade
UNION ALL
SELECT 'estabelecimentos_habilitacoes', co_unidade, COUNT(*) FROM estabelecimentos_habilitacoes d
WHERE NOT EXISTS (SELECT 1 FROM estabelecimentos e WHERE e.co_unidade = d.co_unidade) GROUP BY co_unidade
