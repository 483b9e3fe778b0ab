"""Names proposed for misspelt neighbourhoods."""

from sanitas.plans.spelling_model import neighbourhood_match_model
from sanitas.sources.raw import LOCALITIES, RULES, read_raw

UNMATCHED = "municipio_cod_correios int, no_bairro string, n_rows long, n_units long"


def test_held_out_rules_are_found_again(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rules, localities = read_raw(spark, "regras_bairro", folder), read_raw(spark, "localidades", folder)
    known = localities.first()
    mun, name = int(known.municipio_cod_correios), known.bairro_nome
    asked = [(mun, name.upper() + " X", 1, 1), (mun, "0000 1111 2222", 1, 1), (mun, None, 1, 1), (mun, "  ", 1, 1)]
    found = neighbourhood_match_model(rules, localities, spark.createDataFrame(asked, UNMATCHED)).collect()
    proposed = {r.from_value: r.to_value for r in found if not r.held_out}
    assert proposed == {name.upper() + " X": name, "0000 1111 2222": None}
    meant = {}
    for r in rules.where("acao = 'update' AND qualifier IS NULL").collect():
        meant.setdefault((r.municipio_cod_correios, r.from_value), set()).add(r.to_value)
    held = [r for r in found if r.held_out]
    right = [r for r in held if r.to_value in meant[r.municipio_cod_correios, r.from_value]]
    assert len(held) > 500 and len(right) >= 0.95 * len(held)
    assert all(0 <= r.confianca <= 1 for r in found if r.to_value) and all(r.confianca is None for r in found if not r.to_value)
    wrong = [r.confianca for r in held if r not in right and r.to_value]
    assert not wrong or sum(wrong) / len(wrong) < sum(r.confianca for r in right) / len(right)


def test_without_examples_nothing_is_proposed(spark):
    asked = spark.createDataFrame([(1, "ALFA", 1, 1)], UNMATCHED)
    (row,) = neighbourhood_match_model(spark.createDataFrame([], RULES), spark.createDataFrame([], LOCALITIES), asked).collect()
    assert tuple(row) == (1, "ALFA", False, None, None)
