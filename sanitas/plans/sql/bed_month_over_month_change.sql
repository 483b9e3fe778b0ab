-- Each unit's month total of the latest lines against the previous calendar month.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY co_unidade, competencia, co_leito
      ORDER BY dt_atualizacao DESC, qt_exist DESC NULLS LAST, qt_sus DESC NULLS LAST,
               co_tipo_leito DESC NULLS LAST) AS rn
    FROM rl_estab_complementar
    WHERE regexp_full_match(competencia, '[0-9]{4}/(0[1-9]|1[0-2])')
  ) WHERE rn = 1),
monthly AS (
  SELECT co_unidade, competencia, CAST(SUM(qt_exist) AS BIGINT) AS leitos,
         CASE WHEN substr(competencia, 6, 2) = '01'
              THEN printf('%04d/12', CAST(substr(competencia, 1, 4) AS INTEGER) - 1)
              ELSE printf('%s/%02d', substr(competencia, 1, 4), CAST(substr(competencia, 6, 2) AS INTEGER) - 1)
         END AS prev
  FROM latest GROUP BY 1, 2)
SELECT a.co_unidade, a.competencia, a.leitos, b.leitos AS prev_leitos, a.leitos - b.leitos AS change
FROM monthly a LEFT JOIN monthly b ON a.co_unidade = b.co_unidade AND b.competencia = a.prev
