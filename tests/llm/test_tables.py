import os

import pytest

from sanitas.llm.tables import SHUFFLE_CLEANUP, passing_tables, stored


def test_passing_tables_go_and_stored_results_stay(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    with passing_tables(spark) as store:
        step = store(spark.range(100).repartition(3), "step")
        (folder,) = {os.path.dirname(file.removeprefix("file://")) for file in step.inputFiles()}
        result = stored(step.where("id < 10"), "result")
    assert not os.path.exists(folder)
    assert sorted(row.id for row in result.collect()) == list(range(10))
    assert spark.conf.get(SHUFFLE_CLEANUP) == before


def test_passing_tables_go_when_a_step_fails(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    with pytest.raises(ValueError), passing_tables(spark) as store:
        step = store(spark.range(3), "step")
        (folder,) = {os.path.dirname(file.removeprefix("file://")) for file in step.inputFiles()}
        raise ValueError
    assert not os.path.exists(folder)
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
