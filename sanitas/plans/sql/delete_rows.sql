-- Raw registry without in-scope rows whose neighbourhood a delete rule lists.
SELECT e.*
FROM estabelecimentos e
LEFT JOIN (SELECT DISTINCT municipio_cod_correios FROM localidades) m
  ON substr(e.co_unidade, 1, 6) = CAST(m.municipio_cod_correios AS VARCHAR)
WHERE NOT EXISTS (
  SELECT 1 FROM regras_bairro r
  WHERE r.acao = 'delete' AND r.municipio_cod_correios = m.municipio_cod_correios
    AND r.from_value = e.no_bairro)
