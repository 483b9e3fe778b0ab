-- Bed lines per month arriving after the month's end plus 30 days (UTC).
WITH rows AS (
  SELECT competencia, dt_atualizacao,
         make_timestamptz(CAST(substr(competencia, 1, 4) AS BIGINT), CAST(substr(competencia, 6, 2) AS BIGINT), 1, 0, 0, 0, 'UTC')
           + INTERVAL 1 MONTH + INTERVAL 30 DAY AS deadline
  FROM rl_estab_complementar
  WHERE regexp_full_match(competencia, '[0-9]{4}/(0[1-9]|1[0-2])'))
SELECT competencia, COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN dt_atualizacao > deadline THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(SUM(CASE WHEN dt_atualizacao > deadline THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS late_share
FROM rows GROUP BY competencia
