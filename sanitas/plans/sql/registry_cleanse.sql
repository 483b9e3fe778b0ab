-- Registry after the ordered update rules of each row's municipality, then the delete rules.
-- Each in-scope row walks its rules one firing at a time: the next rule is the lowest seq above
-- the last fired one whose from_value equals the current name and whose qualifier is NULL or
-- equals the street number.
WITH RECURSIVE
scoped AS (
  SELECT row_number() OVER () AS rid, e.*, m.municipio_cod_correios AS mun
  FROM estabelecimentos e
  LEFT JOIN (SELECT DISTINCT municipio_cod_correios FROM localidades) m
    ON substr(e.co_unidade, 1, 6) = CAST(m.municipio_cod_correios AS VARCHAR)),
upd AS (SELECT * FROM regras_bairro WHERE acao = 'update'),
walk(rid, mun, num, name, last_seq, hops) AS (
  SELECT rid, mun, nu_endereco, no_bairro, CAST(0 AS BIGINT), 0 FROM scoped WHERE mun IS NOT NULL
  UNION ALL
  SELECT w.rid, w.mun, w.num, r.to_value, r.seq, w.hops + 1
  FROM walk w JOIN upd r
    ON r.municipio_cod_correios = w.mun AND r.from_value = w.name
   AND r.seq = (SELECT min(r2.seq) FROM upd r2
                WHERE r2.municipio_cod_correios = w.mun AND r2.from_value = w.name AND r2.seq > w.last_seq
                  AND (r2.qualifier IS NULL OR r2.qualifier = w.num))),
final AS (SELECT rid, arg_max_null(name, hops) AS name FROM walk GROUP BY rid),
updated AS (
  SELECT s.* EXCLUDE (no_bairro, rid), CASE WHEN s.mun IS NULL THEN s.no_bairro ELSE f.name END AS no_bairro
  FROM scoped s LEFT JOIN final f ON s.rid = f.rid)
SELECT co_unidade, co_cnes, no_razao_social, no_fantasia, no_logradouro, nu_endereco, no_complemento, co_cep,
       nu_latitude, nu_longitude, no_bairro, tipo_estabelecimento, tipo_prestador, atende_sus, dt_atualizacao
FROM updated u
WHERE NOT EXISTS (SELECT 1 FROM regras_bairro d WHERE d.acao = 'delete'
                  AND d.municipio_cod_correios = u.mun AND d.from_value = u.no_bairro)
