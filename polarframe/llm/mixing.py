"""Sampling documents so that sources, languages and topics reach target shares.

Documents fall into cells (source, language, topic). Iterative proportional
fitting scales the cells until every marginal meets its target share of the
words; the scale of a cell is the probability with which each of its documents
is drawn. A cell too rare for its share is taken whole and the others fill the
sample, so rare categories do not shrink it: it holds a stated part of all
words, or more if nearly all cells have enough.

Nulls in a category are a category of their own. Texts without words carry no
weight and are drawn like their cell. Whether a document is drawn depends on
its id alone, so repeated rows go together. An empty table gives an empty
result.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarframe.llm.quality import text_words
from polarframe.session import materialize, read_table, run_dir

LOG = logging.getLogger(__name__)

TOPICS = 8
MARGINALS = ("source", "lang", "topic")
# Part of the words that may lie in cells taken whole before the sample stops growing.
WHOLE = 0.01
# How far the factor of a category may leave 1.
BOUND = 4.0


def vocabulary_parts(words: Column) -> Column:
    """For each long word the part of a hashed vocabulary that it belongs to, 0 to TOPICS - 1."""
    return F.transform(F.filter(words, lambda w: F.length(w) >= 8), lambda w: F.pmod(F.xxhash64(F.lower(w)), F.lit(TOPICS)))


def vocabulary_topic(parts: Column) -> Column:
    """The part that occurs most often; the first of equals."""

    def size_of(part: int) -> Column:
        return F.struct(F.size(F.filter(parts, lambda p: p == part)).alias("n"), F.lit(-part).alias("k"))

    return -F.array_max(F.array(*[size_of(k) for k in range(TOPICS)]))["k"]


def attainable_targets(cells: DataFrame, power: float, least: float) -> DataFrame:
    """Adds ``rate``, the first guess of each cell's probability, and ``<marginal>_target``.

    ``words`` become shares of all words. A target is the share that the
    sample takes of a category: in proportion to its words raised to
    ``power``, but never more than there are.
    """
    everything = Window.partitionBy(F.lit(0))
    cells = cells.withColumn("words", F.col("words") / F.sum("words").over(everything)).withColumn("rate", F.lit(1.0))
    for name in MARGINALS:
        cells = cells.withColumn(f"_{name}", F.sum("words").over(Window.partitionBy(name)))
        cells = cells.withColumn("rate", F.col("rate") * F.pow(f"_{name}", F.lit(power - 1)))
    cells = cells.withColumn("rate", F.col("rate") / F.sum(F.col("rate") * F.col("words")).over(everything))
    # The sample grows until the cells that it exhausts hold the part WHOLE of the words.
    above = F.sum("words").over(everything.orderBy(F.desc("rate")))
    cells = cells.withColumn("_above", above)
    fitting = 1 / F.max(F.when(F.col("_above") > WHOLE, F.col("rate"))).over(everything)
    cells = cells.withColumn("_size", F.least(F.lit(1.0), F.greatest(F.lit(float(least)), fitting)))
    cells = cells.withColumn("rate", F.col("rate") * F.col("_size"))
    for name in MARGINALS:
        # Each category counts once, whatever its number of cells.
        first = F.row_number().over(Window.partitionBy(name).orderBy(*MARGINALS)) == 1
        cells = cells.withColumn("_flat", F.pow(f"_{name}", F.lit(power))).withColumn("_first", first.cast("int"))
        up_to = everything.orderBy(f"_{name}", name)
        smaller = F.sum(F.col("_first") * F.col(f"_{name}")).over(up_to) - F.col(f"_{name}")
        larger = F.sum(F.col("_first") * F.col("_flat")).over(everything) - F.sum(F.col("_first") * F.col("_flat")).over(up_to)
        # With all smaller categories taken whole, the others share what is left; the highest such level is the right one.
        cells = cells.withColumn("_level", (F.col("_size") - smaller) / (larger + F.col("_flat")))
        level = F.max("_level").over(everything)
        cells = cells.withColumn(f"{name}_target", F.least(f"_{name}", level * F.col("_flat")))
    return cells.drop("_above", "_size", "_flat", "_first", "_level", *[f"_{name}" for name in MARGINALS])


def rake(cells: DataFrame, sweeps: int = 8, tolerance: float = 1e-4, most: int = 10) -> DataFrame:
    """Adds ``probability``: the rate of each cell, scaled until the marginals meet their targets, and at most 1.

    ``cells`` has one row per cell with words, and ``<marginal>_target``. The
    factor of a category stays between 1 / BOUND and BOUND, so that no cell
    vanishes to make room for others where the targets contradict each other;
    a warning then names the categories that miss theirs. The table of cells
    is as small as the categories are few and sits in one partition, so no
    sweep needs a shuffle.
    """
    folder = run_dir(cells.sparkSession, "raking")
    factors = [f"{name}_factor" for name in MARGINALS]
    wanted = reduce(Column.__mul__, map(F.col, factors), F.col("rate"))
    cells = cells.select("*", *[F.lit(1.0).alias(f) for f in factors])
    columns = cells.columns
    for turn in range(most):
        for sweep in range(sweeps):
            if sweep == sweeps - 1:
                cells = cells.select(*columns, *[F.col(f).alias(f"_{f}") for f in factors])
            kept = cells.columns
            for name, factor in zip(MARGINALS, factors, strict=True):
                own, each = Window.partitionBy(name), F.col("words") * F.col("_wanted")
                cells = cells.select(*kept, wanted.alias("_wanted"))
                whole = F.sum(F.when(F.col("_wanted") >= 1, F.col("words")).otherwise(0.0)).over(own)
                part = F.sum(F.when(F.col("_wanted") < 1, each).otherwise(0.0)).over(own)
                cells = cells.select(*kept, whole.alias("_whole"), part.alias("_part"))
                # Cells taken whole stay so, and the others share what is left of the target.
                left, target = F.col(f"{name}_target") - F.col("_whole"), F.col(f"{name}_target")
                change = F.when((left > 0) & (F.col("_part") > 0), left / F.col("_part")).otherwise(target / (F.col("_whole") + F.col("_part")))
                bounded = F.least(F.lit(BOUND), F.greatest(F.lit(1 / BOUND), F.col(factor) * change))
                cells = cells.select(*[bounded.alias(c) if c == factor else c for c in kept])
        moved = F.greatest(*[F.abs(F.col(f) / F.col(f"_{f}") - 1) for f in factors])
        stored = materialize(cells.select(*columns, moved.alias("_moved")).coalesce(1), f"{folder}/{turn}").coalesce(1)
        worst, cells = stored.agg(F.max("_moved")).first()[0], stored.select(*columns)
        if worst is None or worst < tolerance:
            break
    cells = cells.withColumn("probability", F.least(F.lit(1.0), wanted)).drop(*factors)
    for name in MARGINALS:
        met = F.sum(F.col("words") * F.col("probability")) / F.first(f"{name}_target")
        missed = cells.groupBy(name).agg(met.alias("met")).filter(F.abs(F.col("met") - 1) > 0.01)
        for row in missed.orderBy(F.desc(F.abs(F.ln("met")))).limit(20).collect():
            LOG.warning("%s %r gets %.0f%% of its target share", name, row[name], 100 * row["met"])
    return cells


def drawn(id_column: Column, probability: Column, seed: int = 17) -> Column:
    """True for a share ``probability`` of the ids, always the same ones."""
    return F.pmod(F.xxhash64(id_column, F.lit(seed)), F.lit(1 << 32)) < probability * (1 << 32)


def with_probability(docs: DataFrame, power: float = 0.7, least: float = 0.5) -> DataFrame:
    """Adds ``probability`` to rows with ``n_words`` and the three marginals."""
    cells = docs.groupBy(*MARGINALS).agg(F.sum("n_words").alias("words")).filter("words > 0")
    cells = materialize(cells.coalesce(1), run_dir(docs.sparkSession, "cells")).coalesce(1)
    targets = materialize(attainable_targets(cells, power, least).coalesce(1), run_dir(docs.sparkSession, "targets")).coalesce(1)
    rates = rake(targets).select(*[F.col(m).alias(f"_{m}") for m in MARGINALS], "probability")
    same = [docs[m].eqNullSafe(rates[f"_{m}"]) for m in MARGINALS]
    joined = docs.join(rates, same, "left").drop(*[f"_{m}" for m in MARGINALS])
    return joined.withColumn("probability", F.coalesce("probability", F.lit(1.0)))


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", power: float = 0.7, least: float = 0.5
) -> DataFrame:
    """The drawn documents: ``id_col``, the marginals, ``n_words`` and ``probability``.

    ``power`` flattens the present shares: 1 keeps them, 0 makes all equal.
    ``least`` is the share of all words that the sample holds at least.
    """
    words = docs.select(
        F.col(f"`{id_col}`").alias(id_col), "source", "lang", text_words(F.col(f"`{text_col}`")).alias("_words")
    )
    # A column of their own, so that the words are hashed once and not for every topic.
    parts = words.select(id_col, "source", "lang", F.size("_words").cast("long").alias("n_words"), vocabulary_parts(F.col("_words")).alias("_parts"))
    counted = parts.select(id_col, "source", "lang", vocabulary_topic(F.col("_parts")).alias("topic"), "n_words")
    stored = materialize(counted, run_dir(docs.sparkSession, "mixing"))
    chosen = with_probability(stored, power, least)
    return chosen.filter(drawn(F.col(id_col), F.col("probability"))).select(id_col, *MARGINALS, "n_words", "probability")


def keep_mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that the sample holds, columns unchanged."""
    chosen = mix_documents(docs, id_col, text_col).select(id_col).distinct()
    return docs.join(chosen, id_col, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn to flatten the shares of sources, languages and topics."""
    return mix_documents(read_table(spark, data_dir, "documents"))
