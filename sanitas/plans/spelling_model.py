"""Which neighbourhood does a misspelt name mean?

The hand-written correction rules show how names get misspelt.  A logistic
regression learns from them which likenesses between a spelling and a name
matter, and then rates every name of the municipality for each new spelling.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import folded
from sanitas.operators.rules import update_rules
from sanitas.sources.store import shared_scratch

SPELLING = ["municipio_cod_correios", "from_value"]


def _pairs_of_letters(text: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda k: F.substring(F.concat(F.lit("^"), text, F.lit("$")), k, F.lit(2))))


def likenesses(spelt: Column, name: Column) -> dict[str, Column]:
    """Figures from 0 to 1 that compare a folded spelling with a folded name."""
    longest = F.greatest(F.length(spelt), F.length(name), F.lit(1))
    tight_spelt, tight_name = F.replace(spelt, F.lit(" ")), F.replace(name, F.lit(" "))
    shared = F.size(F.array_intersect(_pairs_of_letters(spelt), _pairs_of_letters(name)))
    either = F.size(F.array_union(_pairs_of_letters(spelt), _pairs_of_letters(name)))
    last = F.element_at(F.split(spelt, " "), -1), F.element_at(F.split(name, " "), -1)
    return {
        "edits": F.levenshtein(spelt, name) / longest,
        "tight_edits": F.levenshtein(tight_spelt, tight_name) / longest,
        "few_edits": (F.levenshtein(tight_spelt, tight_name) <= 2).cast("double"),
        "letter_pairs": shared / either,
        "same_letters": (F.array_sort(F.split(tight_spelt, "")) == F.array_sort(F.split(tight_name, ""))).cast("double"),
        "cut_start": (name.endswith(spelt) & (F.length(spelt) > 1)).cast("double"),
        "cut_end": (name.startswith(spelt) & (F.length(spelt) > 1)).cast("double"),
        "last_word": F.levenshtein(last[0], last[1]) / F.greatest(F.length(last[0]), F.length(last[1]), F.lit(1)),
    }


def _candidates(spellings: DataFrame, localities: DataFrame) -> DataFrame:
    """Each spelling with every name of its municipality and their ``features``."""
    names = localities.select(F.col("municipio_cod_correios").cast("int").alias("municipio_cod_correios"), F.col("bairro_nome").alias("name"))
    names = names.distinct().withColumn("_name", folded(F.col("name")))
    pairs = spellings.withColumn("_spelt", folded(F.col("from_value"))).join(names, "municipio_cod_correios")
    figures = likenesses(F.col("_spelt"), F.col("_name"))
    return VectorAssembler(inputCols=list(figures), outputCol="features").transform(pairs.withColumns(figures)).drop(*figures, "_spelt", "_name")


def neighbourhood_match_model(rules: DataFrame, localities: DataFrame, unmatched: DataFrame, held_out_every: int = 5) -> DataFrame:
    """The likeliest name for each spelling in ``unmatched`` and for the held-out examples.

    Examples are unqualified update rules that write a name of their municipality.
    Spellings with an example whose ``seq`` is divisible by ``held_out_every`` are held out:
    no rule about them is learned from, so they show how far to trust the others.
    ``confianca`` weighs the best name against all others and against none of them;
    a name that loses to "none" is not proposed."""
    mun = F.col("municipio_cod_correios").cast("int").alias("municipio_cod_correios")
    known = localities.select(mun, F.col("bairro_nome").alias("to_value")).distinct()
    examples = update_rules(rules).where("qualifier IS NULL").select(mun, "from_value", "to_value", "seq").join(known, [SPELLING[0], "to_value"])
    marked = examples.groupBy(*SPELLING).agg(
        F.bool_or(F.col("seq") % held_out_every == 0).alias("held_out"), F.collect_set("to_value").alias("meant"))
    learned = _candidates(marked.where("NOT held_out"), localities).select("features", F.array_contains("meant", F.col("name")).cast("double").alias("label"))
    asked = marked.where("held_out").select(*SPELLING, "held_out").union(
        unmatched.where("trim(no_bairro) <> ''").select(mun, F.col("no_bairro").alias("from_value"), F.lit(False)))
    if learned.agg(F.count_distinct("label")).first()[0] < 2:
        return asked.select(*SPELLING, "held_out", F.lit(None).cast("string").alias("to_value"), F.lit(None).cast("double").alias("confianca"))
    path = shared_scratch(rules.sparkSession, "spelling-examples")
    learned.write.parquet(path)
    model = LogisticRegression(maxIter=60, regParam=1e-5).fit(rules.sparkSession.read.parquet(path))
    share = vector_to_array("probability")[1]
    rated = model.transform(_candidates(asked, localities)).withColumn("odds", share / (1 - share + 1e-12))
    best = rated.groupBy(*SPELLING, "held_out").agg(
        F.max(F.struct("odds", "name")).alias("best"), F.sum("odds").alias("all"))
    sure = F.col("best.odds") / (1 + F.col("all"))
    likely = F.col("best.odds") >= 0.05
    return asked.join(best, [*SPELLING, "held_out"], "left").select(
        *SPELLING, "held_out", F.when(likely, F.col("best.name")).alias("to_value"), F.when(likely, sure).alias("confianca"))
