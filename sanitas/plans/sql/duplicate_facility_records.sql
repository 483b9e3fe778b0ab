-- Unit codes held by several raw registry rows.
SELECT co_unidade, COUNT(*) AS n_rows,
       COUNT(DISTINCT to_json(struct_pack(co_cnes, no_razao_social, no_fantasia, no_logradouro, nu_endereco,
             no_complemento, co_cep, nu_latitude, nu_longitude, no_bairro, tipo_estabelecimento, tipo_prestador,
             atende_sus, dt_atualizacao))) AS n_distinct,
       COUNT(DISTINCT dt_atualizacao) AS n_times
FROM estabelecimentos WHERE co_unidade IS NOT NULL
GROUP BY co_unidade HAVING COUNT(*) > 1
