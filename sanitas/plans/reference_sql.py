"""Reference SQL (DuckDB dialect) that states what several jobs return.

The tests run these statements over the raw tables, registered as views under
their own names, and compare the results with the Spark jobs.  The SQL walks
the rules row by row with a recursive query and joins bed lines row by row, so
it shares no shortcut with the Spark plans it checks.  Test parameters: month
2024/03.
"""

# In-scope registry rows walk their municipality's update rules one firing at
# a time; ``cleaned`` holds every row after updates and deletes, with ``mun``.
_CLEANED = """
WITH RECURSIVE
scoped0 AS (
  SELECT row_number() OVER () AS rid, e.*, m.municipio_cod_correios AS mun
  FROM estabelecimentos e
  LEFT JOIN (SELECT DISTINCT municipio_cod_correios FROM localidades) m
    ON substr(e.co_unidade, 1, 6) = CAST(m.municipio_cod_correios AS VARCHAR)),
upd AS (SELECT * FROM regras_bairro WHERE acao = 'update'),
walk(rid, mun, num, name, last_seq, hops) AS (
  SELECT rid, mun, nu_endereco, no_bairro, CAST(0 AS BIGINT), 0 FROM scoped0 WHERE mun IS NOT NULL
  UNION ALL
  SELECT w.rid, w.mun, w.num, r.to_value, r.seq, w.hops + 1
  FROM walk w JOIN upd r
    ON r.municipio_cod_correios = w.mun AND r.from_value = w.name
   AND r.seq = (SELECT min(r2.seq) FROM upd r2
                WHERE r2.municipio_cod_correios = w.mun AND r2.from_value = w.name AND r2.seq > w.last_seq
                  AND (r2.qualifier IS NULL OR r2.qualifier = w.num))),
final AS (SELECT rid, arg_max_null(name, hops) AS name FROM walk GROUP BY rid),
updated AS (
  SELECT s.* EXCLUDE (no_bairro), CASE WHEN s.mun IS NULL THEN s.no_bairro ELSE f.name END AS no_bairro
  FROM scoped0 s LEFT JOIN final f ON s.rid = f.rid),
cleaned AS (
  SELECT * FROM updated u
  WHERE NOT EXISTS (SELECT 1 FROM regras_bairro d WHERE d.acao = 'delete'
                    AND d.municipio_cod_correios = u.mun AND d.from_value = u.no_bairro)),
scoped AS (SELECT * FROM cleaned WHERE mun IS NOT NULL),
matched AS (
  SELECT s.*, EXISTS (SELECT 1 FROM localidades l WHERE l.municipio_cod_correios = s.mun
                      AND l.bairro_nome = s.no_bairro) AS is_matched
  FROM scoped s)
"""

# The capacity fact of 2024/03 with natural keys in place of ids: every
# combination of registry row, locality, facility-dimension row (a distinct
# in-scope record), types and bed line, summed per fact group.
_CAPACITY = _CLEANED + """,
ft AS (SELECT lower(tipo_estabelecimento) AS k, min(tipo_estabelecimento) AS nome FROM cleaned
       WHERE tipo_estabelecimento IS NOT NULL AND tipo_estabelecimento <> '' GROUP BY 1),
pt AS (SELECT lower(tipo_prestador) AS k, min(tipo_prestador) AS nome FROM cleaned
       WHERE tipo_prestador IS NOT NULL AND tipo_prestador <> '' GROUP BY 1),
dimfac AS (
  SELECT row_number() OVER () AS did, * FROM (
    SELECT DISTINCT co_unidade, co_cnes, no_razao_social, no_fantasia, no_logradouro, nu_endereco, no_complemento,
           co_cep, nu_latitude, nu_longitude, no_bairro, tipo_estabelecimento, tipo_prestador, atende_sus,
           dt_atualizacao FROM scoped)),
beds AS (SELECT co_unidade, qt_exist, qt_sus FROM rl_estab_complementar WHERE competencia = '2024/03'),
cap AS (
  SELECT l.bairro_cod_correios AS loc, d.did, ft.k AS ftk, pt.nome AS provider, r.atende_sus AS flag,
         SUM(b.qt_exist) AS leitos, SUM(b.qt_sus) AS leitos_sus
  FROM scoped r
  JOIN localidades l ON l.municipio_cod_correios = r.mun AND l.bairro_nome = r.no_bairro
  JOIN ft ON ft.k = lower(r.tipo_estabelecimento)
  JOIN pt ON pt.k = lower(r.tipo_prestador)
  JOIN dimfac d ON d.co_unidade = r.co_unidade
  LEFT JOIN beds b ON b.co_unidade = r.co_unidade
  GROUP BY l.bairro_cod_correios, d.did, ft.k, pt.nome, r.atende_sus),
star AS (SELECT c.*, l.* FROM cap c JOIN localidades l ON l.bairro_cod_correios = c.loc)
"""

REGION_PROVIDER_COUNTS_SQL = _CAPACITY + """
SELECT CAST(municipio_cod_correios AS INTEGER) AS municipio_cod_correios, regiao_nome, regiao_descricao,
       provider AS tipo_prestador, COUNT(*) AS n_facilities
FROM star GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
"""

REGION_PROVIDER_PROFILE_SQL = _CAPACITY + """
SELECT CAST(municipio_cod_correios AS INTEGER) AS municipio_cod_correios, regiao_nome, regiao_descricao,
       provider AS tipo_prestador,
       CAST(SUM(bairro_area_ha) AS DECIMAL(22,2)) AS area_ha,
       CAST(SUM(bairro_popalacao) AS BIGINT) AS populacao,
       CAST(SUM(bairro_renda_media) AS DOUBLE) / COUNT(bairro_renda_media) AS renda_media,
       CAST(SUM(bairro_popalacao) * SUM(bairro_renda_media) AS DOUBLE) / COUNT(bairro_renda_media) AS poder_aquisitivo,
       COUNT(*) AS n_facilities
FROM star GROUP BY 1, 2, 3, 4
"""

PROVIDER_TYPE_SHARE_BY_REGION_SQL = _CAPACITY + """
SELECT *, CAST(n_facilities AS DOUBLE) / SUM(n_facilities) OVER (
         PARTITION BY municipio_cod_correios, regiao_nome, regiao_descricao) AS share
FROM (SELECT CAST(municipio_cod_correios AS INTEGER) AS municipio_cod_correios, regiao_nome, regiao_descricao,
             provider AS tipo_prestador, COUNT(*) AS n_facilities
      FROM star GROUP BY 1, 2, 3, 4)
"""

REGION_BED_SUPPLY_SQL = _CAPACITY + """,
per_region AS (
  SELECT municipio_cod_correios, regiao_nome, regiao_descricao, COUNT(*) AS n,
         SUM(leitos) AS b, SUM(leitos_sus) AS bs
  FROM star GROUP BY 1, 2, 3),
regions AS (
  SELECT municipio_cod_correios, regiao_nome, regiao_descricao, SUM(bairro_popalacao) AS populacao
  FROM localidades GROUP BY 1, 2, 3)
SELECT CAST(g.municipio_cod_correios AS INTEGER) AS municipio_cod_correios, g.regiao_nome, g.regiao_descricao,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS n_facilities, CAST(COALESCE(p.b, 0) AS BIGINT) AS leitos,
       CAST(COALESCE(p.bs, 0) AS BIGINT) AS leitos_sus, CAST(g.populacao AS BIGINT) AS populacao,
       CASE WHEN g.populacao > 0 THEN 1000.0 * CAST(COALESCE(p.b, 0) AS DOUBLE) / g.populacao END AS leitos_per_1000
FROM regions g LEFT JOIN per_region p
  ON p.municipio_cod_correios = g.municipio_cod_correios AND p.regiao_nome = g.regiao_nome
 AND p.regiao_descricao = g.regiao_descricao
"""

NEIGHBOURHOOD_FACILITY_DENSITY_SQL = _CAPACITY + """,
per_loc AS (SELECT loc, COUNT(*) AS n FROM cap GROUP BY loc)
SELECT CAST(l.bairro_cod_correios AS INTEGER) AS bairro_cod_correios, l.bairro_nome,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS n_facilities,
       CASE WHEN l.bairro_area_ha > 0 THEN COALESCE(p.n, 0) / (CAST(l.bairro_area_ha AS DOUBLE) / 100.0) END AS per_km2,
       CASE WHEN l.bairro_popalacao > 0 THEN 10000.0 * COALESCE(p.n, 0) / l.bairro_popalacao END AS per_10k
FROM localidades l LEFT JOIN per_loc p ON p.loc = l.bairro_cod_correios
"""

MUNICIPALITY_COVERAGE_SUMMARY_SQL = _CAPACITY + """,
muns AS (SELECT DISTINCT municipio_cod_correios AS mun FROM localidades),
scope_units AS (SELECT mun, COUNT(DISTINCT co_unidade) AS n_scope, COUNT(*) AS n_all FROM updated
                WHERE mun IS NOT NULL GROUP BY mun),
kept AS (SELECT mun, COUNT(*) AS n_kept FROM scoped GROUP BY mun),
fact_units AS (SELECT s.municipio_cod_correios AS mun, COUNT(DISTINCT d.co_unidade) AS n_fact
               FROM star s JOIN dimfac d ON d.did = s.did GROUP BY 1)
SELECT CAST(m.mun AS INTEGER) AS municipio_cod_correios, CAST(COALESCE(n_scope, 0) AS BIGINT) AS n_scope_units,
       CAST(COALESCE(n_all, 0) - COALESCE(n_kept, 0) AS BIGINT) AS n_deleted_rows,
       CAST(COALESCE(n_fact, 0) AS BIGINT) AS n_fact_units,
       CAST(COALESCE(n_scope, 0) - COALESCE(n_fact, 0) AS BIGINT) AS n_lost_units
FROM muns m LEFT JOIN scope_units USING (mun) LEFT JOIN kept USING (mun) LEFT JOIN fact_units USING (mun)
"""

UNMATCHED_NEIGHBOURHOODS_SQL = _CLEANED + """
SELECT CAST(mun AS INTEGER) AS municipio_cod_correios, no_bairro, COUNT(*) AS n_rows,
       COUNT(DISTINCT co_unidade) AS n_units
FROM matched WHERE NOT is_matched GROUP BY 1, 2
"""

FACILITY_REJECTS_SQL = _CLEANED + """
SELECT co_unidade, no_bairro, tipo_estabelecimento, tipo_prestador, reason, COUNT(*) AS n_rows FROM (
  SELECT *, CASE WHEN NOT is_matched THEN 'locality'
                 WHEN tipo_estabelecimento IS NULL OR tipo_estabelecimento = '' THEN 'facility_type'
                 WHEN tipo_prestador IS NULL OR tipo_prestador = '' THEN 'provider_type' END AS reason
  FROM matched)
WHERE reason IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

RULE_HIT_COUNTS_SQL = _CLEANED + """,
update_hits AS (SELECT last_seq AS seq, COUNT(*) AS n FROM walk WHERE hops > 0 GROUP BY 1),
first_delete AS (SELECT municipio_cod_correios AS mun, from_value, min(seq) AS seq FROM regras_bairro
                 WHERE acao = 'delete' GROUP BY 1, 2),
delete_hits AS (SELECT f.seq, COUNT(*) AS n FROM updated u JOIN first_delete f
                ON f.mun = u.mun AND f.from_value = u.no_bairro GROUP BY 1),
hits AS (SELECT * FROM update_hits UNION ALL SELECT * FROM delete_hits)
SELECT r.seq, r.municipio_cod_correios, r.acao, CAST(COALESCE(h.n, 0) AS BIGINT) AS n_rows,
       CASE WHEN r.acao = 'update' THEN EXISTS (SELECT 1 FROM localidades l
            WHERE l.municipio_cod_correios = r.municipio_cod_correios AND l.bairro_nome = r.to_value) END AS writes_known
FROM regras_bairro r LEFT JOIN hits h ON h.seq = r.seq
"""

RESOLVE_RULE_CHAINS_SQL = """
WITH RECURSIVE
upd AS (SELECT * FROM regras_bairro WHERE acao = 'update'),
starts AS (SELECT DISTINCT municipio_cod_correios AS mun, from_value, qualifier FROM upd),
walk(mun, from_value, qualifier, name, last_seq, hops) AS (
  SELECT mun, from_value, qualifier, from_value, CAST(0 AS BIGINT), 0 FROM starts
  UNION ALL
  SELECT w.mun, w.from_value, w.qualifier, r.to_value, r.seq, w.hops + 1
  FROM walk w JOIN upd r
    ON r.municipio_cod_correios = w.mun AND r.from_value = w.name
   AND r.seq = (SELECT min(r2.seq) FROM upd r2
                WHERE r2.municipio_cod_correios = w.mun AND r2.from_value = w.name AND r2.seq > w.last_seq
                  AND (r2.qualifier IS NULL OR r2.qualifier = w.qualifier))),
final AS (SELECT mun, from_value, qualifier, arg_max_null(name, hops) AS final_value, max(hops) AS hops
          FROM walk GROUP BY 1, 2, 3)
SELECT mun AS municipio_cod_correios, from_value, qualifier, final_value, CAST(hops AS INTEGER) AS hops,
       EXISTS (SELECT 1 FROM regras_bairro d WHERE d.acao = 'delete' AND d.municipio_cod_correios = f.mun
               AND d.from_value = f.final_value) AS deleted
FROM final f
"""

SUGGEST_ALIAS_RULES_SQL = UNMATCHED_NEIGHBOURHOODS_SQL.replace(
    "SELECT CAST(mun AS INTEGER) AS municipio_cod_correios, no_bairro, COUNT(*) AS n_rows,",
    ", unmatched AS (SELECT CAST(mun AS INTEGER) AS municipio_cod_correios, no_bairro, COUNT(*) AS n_rows,",
).replace("FROM matched WHERE NOT is_matched GROUP BY 1, 2", "FROM matched WHERE NOT is_matched GROUP BY 1, 2)") + """
SELECT u.municipio_cod_correios, u.no_bairro AS from_value, l.bairro_nome AS to_value, u.n_rows
FROM unmatched u JOIN (SELECT DISTINCT municipio_cod_correios, bairro_nome FROM localidades) l
  ON l.municipio_cod_correios = u.municipio_cod_correios
 AND regexp_replace(trim(upper(strip_accents(u.no_bairro))), '\\s+', ' ', 'g')
   = regexp_replace(trim(upper(strip_accents(l.bairro_nome))), '\\s+', ' ', 'g')
WHERE u.no_bairro IS NOT NULL AND trim(u.no_bairro) <> ''
"""

REGION_PUBLIC_SERVICE_SHARE_SQL = _CAPACITY + """
SELECT CAST(municipio_cod_correios AS INTEGER) AS municipio_cod_correios, regiao_nome, regiao_descricao,
       COUNT(*) AS n_facilities, COUNT(*) FILTER (WHERE flag = 'Sim') AS n_public,
       CAST(COUNT(*) FILTER (WHERE flag = 'Sim') AS DOUBLE) / COUNT(*) AS public_share,
       CASE WHEN SUM(leitos) > 0 THEN CAST(SUM(leitos_sus) AS DOUBLE) / SUM(leitos) END AS public_bed_share
FROM star GROUP BY 1, 2, 3
"""

_LATEST_BEDS = """
latest AS (SELECT * FROM rl_estab_complementar WHERE regexp_full_match(competencia, '[0-9]{4}/(0[1-9]|1[0-2])')
           QUALIFY row_number() OVER (PARTITION BY co_unidade, competencia, co_leito
             ORDER BY dt_atualizacao DESC, qt_exist DESC NULLS LAST, qt_sus DESC NULLS LAST) = 1)
"""

FACILITY_DIRECTORY_SQL = _CLEANED + "," + _LATEST_BEDS + """,
newest AS (SELECT co_unidade, max(dt_atualizacao) AS dt_atualizacao FROM estabelecimentos GROUP BY 1),
units AS (SELECT co_unidade, first(no_fantasia) AS no_fantasia, first(no_bairro) AS no_bairro,
                 first(tipo_estabelecimento) AS tipo_estabelecimento, first(tipo_prestador) AS tipo_prestador
          FROM scoped JOIN newest USING (co_unidade, dt_atualizacao) GROUP BY 1)
SELECT u.*,
       (SELECT sum(qt_exist) FROM latest b WHERE b.co_unidade = u.co_unidade AND competencia = '2024/03') AS leitos,
       (SELECT sum(qt_sus) FROM latest b WHERE b.co_unidade = u.co_unidade AND competencia = '2024/03') AS leitos_sus,
       list_sort(array(SELECT DISTINCT co_servico FROM estabelecimentos_servicos s
                       WHERE s.co_unidade = u.co_unidade AND co_servico IS NOT NULL)) AS servicos,
       list_sort(array(SELECT DISTINCT co_servico FROM estabelecimentos_servicos s
                       WHERE s.co_unidade = u.co_unidade AND co_servico IS NOT NULL
                         AND (ambulatorial_sus = 'Sim' OR hospitalar_sus = 'Sim'))) AS servicos_sus,
       list_sort(array(SELECT DISTINCT CASE upper(no_habilitacao) WHEN 'NÃO ACHOU' THEN 'DESCONHECIDO'
                                       ELSE upper(no_habilitacao) END
                       FROM estabelecimentos_habilitacoes h
                       WHERE h.co_unidade = u.co_unidade AND no_habilitacao IS NOT NULL)) AS habilitacoes
FROM units u
"""

# Every month asks anew which registry rows were the newest before its end.
REGION_CAPACITY_HISTORY_SQL = _CLEANED + "," + _LATEST_BEDS + """,
months AS (SELECT DISTINCT competencia, strptime(competencia || '/01', '%Y/%m/%d') AS first_day FROM latest),
newest AS (SELECT competencia, co_unidade, max(dt_atualizacao) AS dt_atualizacao
           FROM months JOIN estabelecimentos ON dt_atualizacao < first_day + INTERVAL 1 MONTH GROUP BY 1, 2),
members AS (SELECT DISTINCT n.competencia, s.co_unidade, l.municipio_cod_correios, l.regiao_nome, l.regiao_descricao
            FROM newest n JOIN scoped s USING (co_unidade, dt_atualizacao)
            JOIN localidades l ON l.municipio_cod_correios = s.mun AND l.bairro_nome = s.no_bairro),
history AS (SELECT m.competencia, municipio_cod_correios, regiao_nome, regiao_descricao,
                   count(DISTINCT m.co_unidade) AS n_units, sum(qt_exist) AS leitos, sum(qt_sus) AS leitos_sus
            FROM members m LEFT JOIN latest b ON b.co_unidade = m.co_unidade AND b.competencia = m.competencia
            GROUP BY 1, 2, 3, 4)
SELECT h.*, h.leitos - p.leitos AS change
FROM history h LEFT JOIN history p
  ON p.municipio_cod_correios = h.municipio_cod_correios AND p.regiao_nome = h.regiao_nome
 AND p.regiao_descricao = h.regiao_descricao
 AND p.competencia = strftime(strptime(h.competencia || '/01', '%Y/%m/%d') - INTERVAL 1 MONTH, '%Y/%m')
"""

WAREHOUSE_SQL_REPORT_SQL = _CAPACITY + """
SELECT municipio_cod_correios, regiao_nome, regiao_descricao, upper(ftk) AS tipo_estabelecimento,
       count(*) AS n_facilities, sum(leitos) AS leitos, sum(leitos_sus) AS leitos_sus
FROM star GROUP BY 1, 2, 3, 4
"""

REFERENCE_SQL = {
    "facility_directory": FACILITY_DIRECTORY_SQL,
    "region_capacity_history": REGION_CAPACITY_HISTORY_SQL,
    "warehouse_sql_report": WAREHOUSE_SQL_REPORT_SQL,
    "region_public_service_share": REGION_PUBLIC_SERVICE_SHARE_SQL,
    "region_provider_counts": REGION_PROVIDER_COUNTS_SQL,
    "facility_counts_from_raw": REGION_PROVIDER_COUNTS_SQL,
    "region_provider_profile": REGION_PROVIDER_PROFILE_SQL,
    "provider_type_share_by_region": PROVIDER_TYPE_SHARE_BY_REGION_SQL,
    "region_bed_supply": REGION_BED_SUPPLY_SQL,
    "neighbourhood_facility_density": NEIGHBOURHOOD_FACILITY_DENSITY_SQL,
    "municipality_coverage_summary": MUNICIPALITY_COVERAGE_SUMMARY_SQL,
    "unmatched_neighbourhoods": UNMATCHED_NEIGHBOURHOODS_SQL,
    "facility_rejects": FACILITY_REJECTS_SQL,
    "rule_hit_counts": RULE_HIT_COUNTS_SQL,
    "resolve_rule_chains": RESOLVE_RULE_CHAINS_SQL,
    "suggest_alias_rules": SUGGEST_ALIAS_RULES_SQL,
}
