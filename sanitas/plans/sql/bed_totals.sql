-- Total and public beds of the unit with most lines, for 2024/03.
WITH busiest AS (
  SELECT co_unidade FROM rl_estab_complementar GROUP BY co_unidade
  ORDER BY COUNT(*) DESC, co_unidade LIMIT 1)
SELECT b.co_unidade, CAST(SUM(b.qt_exist) AS BIGINT) AS leitos, CAST(SUM(b.qt_sus) AS BIGINT) AS leitos_sus, b.competencia
FROM rl_estab_complementar b JOIN busiest u ON b.co_unidade = u.co_unidade
WHERE b.competencia = '2024/03'
GROUP BY b.co_unidade, b.competencia
