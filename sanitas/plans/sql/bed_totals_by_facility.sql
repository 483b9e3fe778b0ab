-- Beds per in-scope registered unit for 2024/03, one count per registry row of the unit.
SELECT e.co_unidade, CAST(SUM(b.qt_exist) AS BIGINT) AS leitos, CAST(SUM(b.qt_sus) AS BIGINT) AS leitos_sus,
       '2024/03' AS competencia
FROM estabelecimentos e
JOIN (SELECT DISTINCT municipio_cod_correios FROM localidades) m
  ON substr(e.co_unidade, 1, 6) = CAST(m.municipio_cod_correios AS VARCHAR)
JOIN rl_estab_complementar b ON b.co_unidade = e.co_unidade AND b.competencia = '2024/03'
GROUP BY e.co_unidade
