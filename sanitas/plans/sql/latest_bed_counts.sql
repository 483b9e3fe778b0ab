-- Latest bed line per unit, month and bed code; ties by qt_exist, then qt_sus, NULLs lowest.
SELECT co_unidade, competencia, co_leito, co_tipo_leito, qt_exist, qt_sus, dt_atualizacao
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY co_unidade, competencia, co_leito
    ORDER BY dt_atualizacao DESC, qt_exist DESC NULLS LAST, qt_sus DESC NULLS LAST,
             co_tipo_leito DESC NULLS LAST) AS rn
  FROM rl_estab_complementar
  WHERE regexp_full_match(competencia, '[0-9]{4}/(0[1-9]|1[0-2])')
) WHERE rn = 1
