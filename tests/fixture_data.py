"""A hand-worked registry: eight facilities, three localities, five rules.

All names, codes and counts are made up for the tests.  Prefix 999001 is the
only municipality; f8 lies in another one.
"""

from datetime import datetime
from decimal import Decimal

from sanitas.sources.raw import ACCREDITATIONS, BEDS, FACILITIES, LOCALITIES, RULES, SERVICES, RawInputs

MUN = 999001
T0 = datetime(2024, 1, 5, 12, 0, 0)


def unit(n: int, prefix: str = "999001") -> str:
    return f"{prefix}{n:07d}"


def facility(n, bairro, number, ftype, provider, flag, prefix="999001"):
    return (unit(n, prefix), f"{n:07d}", f"RAZAO {n}", f"FANTASIA {n}", "RUA A", number, None, "90000000",
            Decimal("-30.000000000000"), Decimal("-51.000000000000"), bairro, ftype, provider, flag, T0)


FACILITY_ROWS = [
    facility(1, "ALFA", "1", "Hospital", "Public", "Sim"),
    facility(2, "BETA", "2", "HOSPITAL", "Public", "Não"),
    facility(3, "CITY", "10", "Clinic", "Public", None),
    facility(4, "CITY", "11", "Clinic", "Private", "Sim"),
    facility(5, "GAMMA", "5", "Clinic", "Private", "Sim"),
    facility(6, "OUTSIDE", "6", "Clinic", "Private", "Sim"),
    facility(7, None, "7", "", "Public", "Sim"),
    facility(8, "ALFA", "8", "Lab", "Charity", "Sim", prefix="888001"),
]

LOCALITY_ROWS = [
    (1, MUN, "Cidade", "North", "Norte", "Alfa", Decimal("10.00"), 100, Decimal("2.00")),
    (2, MUN, "Cidade", "North", "Norte", "Béta", Decimal("30.00"), 300, Decimal("4.00")),
    (3, MUN, "Cidade", "South", "Sul", "Gama", Decimal("5.00"), 50, Decimal("1.50")),
]

RULE_ROWS = [
    (1, MUN, "ALFA", None, "Alfa", "update"),
    (2, MUN, "BETA", None, "Bta", "update"),
    (3, MUN, "CITY", "10", "Alfa", "update"),
    (4, MUN, "GAMMA", None, "Gma", "update"),
    (5, MUN, "Bta", None, "Béta", "update"),
    (6, MUN, "OUTSIDE", None, None, "delete"),
]


def bed(n, period, total, public):
    return (unit(n), period, "01", "1", total, public, T0)


BED_ROWS = [
    bed(1, "2024/03", 10, 6), bed(1, "2024/03", 5, 0), bed(3, "2024/03", 4, None),
    bed(1, "2024/02", 99, 99), bed(2, "2024/02", 7, 7),
]

SERVICE_ROWS = [
    (unit(1), "S1", "Imaging", "Sim", "Sim", "Não", None),
    (unit(1), "S1", "Imaging", "Sim", "Sim", "Não", None),
    (unit(2), "S2", "Dialysis", "Não", "Sim", "Sim", "Sim"),
    (unit(8, "888001"), "S2", "Renal care", "Sim", None, None, None),
]

ACCREDITATION_ROWS = [
    (unit(1), "H1", "CARDIO"),
    (unit(1), "H2", "ONCO"),
    (unit(3), "H3", "NÃO ACHOU"),
]


def raw_inputs(spark) -> RawInputs:
    return RawInputs(
        facilities=spark.createDataFrame(FACILITY_ROWS, FACILITIES),
        beds=spark.createDataFrame(BED_ROWS, BEDS),
        services=spark.createDataFrame(SERVICE_ROWS, SERVICES),
        accreditations=spark.createDataFrame(ACCREDITATION_ROWS, ACCREDITATIONS),
        localities=spark.createDataFrame(LOCALITY_ROWS, LOCALITIES),
        rules=spark.createDataFrame(RULE_ROWS, RULES),
    )
