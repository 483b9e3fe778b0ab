-- Monthly bed supply per municipality code, over the latest lines.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY co_unidade, competencia, co_leito
      ORDER BY dt_atualizacao DESC, qt_exist DESC NULLS LAST, qt_sus DESC NULLS LAST,
               co_tipo_leito DESC NULLS LAST) AS rn
    FROM rl_estab_complementar
    WHERE regexp_full_match(competencia, '[0-9]{4}/(0[1-9]|1[0-2])')
  ) WHERE rn = 1)
SELECT substr(co_unidade, 1, 6) AS municipio, competencia,
       COUNT(DISTINCT co_unidade) AS n_units, COUNT(*) AS n_lines,
       CAST(SUM(qt_exist) AS BIGINT) AS leitos, CAST(SUM(qt_sus) AS BIGINT) AS leitos_sus
FROM latest GROUP BY 1, 2
