-- Per region: total area, total population, unweighted mean income, purchasing power.
SELECT CAST(municipio_cod_correios AS INTEGER) AS municipio_cod_correios, regiao_nome, regiao_descricao,
       CAST(SUM(bairro_area_ha) AS DECIMAL(22,2)) AS area_ha,
       CAST(SUM(bairro_popalacao) AS BIGINT) AS populacao,
       CAST(SUM(bairro_renda_media) AS DOUBLE) / COUNT(bairro_renda_media) AS renda_media,
       CAST(SUM(bairro_popalacao) * SUM(bairro_renda_media) AS DOUBLE) / COUNT(bairro_renda_media) AS poder_aquisitivo
FROM localidades
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
