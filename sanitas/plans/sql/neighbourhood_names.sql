-- Distinct raw neighbourhood spellings of in-scope registry rows per municipality.
SELECT DISTINCT CAST(m.municipio_cod_correios AS INTEGER) AS municipio_cod_correios, e.no_bairro
FROM estabelecimentos e
JOIN (SELECT DISTINCT municipio_cod_correios FROM localidades) m
  ON substr(e.co_unidade, 1, 6) = CAST(m.municipio_cod_correios AS VARCHAR)
ORDER BY 1, 2 NULLS LAST
