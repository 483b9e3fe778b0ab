-- Raw bed lines of the unit with most lines, for 2024/03.
WITH busiest AS (
  SELECT co_unidade FROM rl_estab_complementar GROUP BY co_unidade
  ORDER BY COUNT(*) DESC, co_unidade LIMIT 1)
SELECT b.co_unidade, b.competencia, b.co_leito, b.co_tipo_leito, b.qt_exist, b.qt_sus, b.dt_atualizacao
FROM rl_estab_complementar b JOIN busiest u ON b.co_unidade = u.co_unidade
WHERE b.competencia = '2024/03'
ORDER BY b.co_unidade, b.competencia
