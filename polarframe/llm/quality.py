"""Quality rules combined by weak supervision.

Cheap text rules vote good (+1), bad (-1) or abstain (0) on every document.
No rule is trusted by itself: expectation-maximisation estimates how often each
rule is right from the way the votes agree, and a document is kept when the
resulting probability of being good reaches one half. Everything runs as
DataFrame expressions; the driver only holds one weight per rule.

Null and empty texts count as no words and fail the base check. Repeated rows
are scored one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import materialize, read_table, run_dir

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20


def text_words(text: Column) -> Column:
    """Words between ASCII blanks; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t\n\x0B\f\r]+")
    )


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_stats(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts the rules need, one output row per input row, with the ``keep`` columns.

    ``n_repeat_words`` counts words inside five-word windows whose words occur
    at least twice in the text, the first occurrence included.
    """
    kept = [F.col(f"`{c}`") for c in keep]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    words = docs.select(*kept, text.alias("_text"), text_words(text).alias("_words"))
    # A window is known by the hash of its five words.
    windows = F.when(
        F.size("_words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = words.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", BLANKS, "")).cast("long").alias("word_chars"),
        _count_of(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        _count_of(F.col("_text"), "!").cast("long").alias("_shouts"),
        _count_of(F.col("_text"), CAPITALS).cast("long").alias("_capitals"),
        F.size(F.filter("_words", lambda w, i: w == F.get("_words", i - 1))).alias("_stutters"),
        F.filter(F.split("_text", "\n"), lambda x: F.translate(x, BLANKS, "") != "").alias("_lines"),
        windows.alias("_windows"),
    )
    # Only texts that repeat a window pay for sorting their windows.
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.select(
        *kept, "n_words", "word_chars", "n_symbols", "_shouts", "_capitals", "_stutters",
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            repeated,
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("_pairs"),
    )
    starts = F.sort_array(
        F.transform(
            F.filter(
                "_pairs",
                lambda p, j: F.coalesce(p["h"] == F.get("_pairs", j - 1)["h"], F.lit(False))
                | F.coalesce(p["h"] == F.get("_pairs", j + 1)["h"], F.lit(False)),
            ),
            lambda p: p["i"],
        )
    )
    placed = ordered.withColumn("_starts", starts).drop("_pairs")
    # Windows overlap: each adds the words up to the next repeated window, five at most.
    covered = F.aggregate(
        F.transform(
            "_starts",
            lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - s, F.lit(WINDOW))),
        ),
        F.lit(0),
        lambda total, x: total + x,
    )
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def base_failed() -> Column:
    """Documents no vote can save: too short, or made of repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def rule_votes() -> dict[str, Column]:
    """One vote per rule. Bad rules speak only when triggered; ``prose`` votes good when nothing stands out."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    mean_chars = F.col("word_chars") / n
    triggered = {
        "symbols": F.col("n_symbols") > 0.1 * n,
        "shouts": F.col("_shouts") > 0.3 * n,
        "capitals": F.col("_capitals") > 0.4 * F.col("word_chars"),
        "repeats": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n,
        "stutter": F.col("_stutters") > 0.1 * n,
        "lines": F.col("n_dup_lines") > 0.3 * F.col("_n_lines"),
        "word_length": ~mean_chars.between(2, 15),
    }
    plain = (
        (F.col("n_symbols") <= 0.05 * n)
        & (F.col("_shouts") <= 0.15 * n)
        & (F.col("_capitals") <= 0.3 * F.col("word_chars"))
        & (100 * F.col("n_repeat_words") <= 10 * n)
        & (F.col("_stutters") <= 0.05 * n)
    )
    votes = {name: F.when(condition, -1).otherwise(0) for name, condition in triggered.items()}
    return votes | {"prose": F.when(plain, 1).otherwise(0)}


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and how often each rule votes on good and on bad ones."""

    good_share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def accuracy(self, rule: str) -> float:
        """Probability that a vote of this rule is right."""
        good, bad = self.good_share * self.on_good[rule], (1 - self.good_share) * self.on_bad[rule]
        return (good if rule == "prose" else bad) / (good + bad)

    def probability(self, votes: dict[str, Column]) -> Column:
        """Probability of a good document given its votes and abstentions."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, vote in votes.items():
            good, bad = self.on_good[rule], self.on_bad[rule]
            odds = odds + F.when(vote == 0, math.log((1 - good) / (1 - bad))).otherwise(math.log(good / bad))
        return 1 / (1 + F.exp(-odds))


def _bounded(rate: float) -> float:
    """No rule counts as surer than nineteen times in twenty."""
    return min(0.95, max(0.05, rate))


def fit_rules(stats: DataFrame, rounds: int = 12, tolerance: float = 0.005) -> RuleModel:
    """Estimate the rules' accuracies by expectation-maximisation.

    Votes are first counted by pattern, at most 2 ** rules rows whatever the
    corpus size; every round is one aggregate over that small table.
    """
    votes = rule_votes()
    patterns = materialize(
        stats.select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).agg(F.count("*").alias("n")).coalesce(1),
        run_dir(stats.sparkSession, "rule-votes"),
    )
    model = RuleModel(0.8, {k: 0.9 if k == "prose" else 0.05 for k in votes}, {k: 0.1 if k == "prose" else 0.3 for k in votes})
    for _ in range(rounds):
        weighed = patterns.withColumn("good", model.probability({k: F.col(k) for k in votes}) * F.col("n"))
        row = weighed.agg(
            F.sum("n").alias("n"),
            F.sum("good").alias("good"),
            *[F.sum(F.abs(k) * F.col("good")).alias(f"{k}_good") for k in votes],
            *[F.sum(F.abs(k) * F.col("n")).alias(f"{k}_cast") for k in votes],
        ).first()
        if not row["n"]:
            break
        good, bad = max(row["good"], 1e-9), max(row["n"] - row["good"], 1e-9)
        fitted = RuleModel(
            _bounded(good / row["n"]),
            {k: _bounded(row[f"{k}_good"] / good) for k in votes},
            {k: _bounded((row[f"{k}_cast"] - row[f"{k}_good"]) / bad) for k in votes},
        )
        moved = max(
            abs(new - old)
            for side in ("on_good", "on_bad")
            for new, old in zip(getattr(fitted, side).values(), getattr(model, side).values(), strict=True)
        )
        model = fitted
        if moved < tolerance:
            break
    return model


def kept_verdict(model: RuleModel) -> Column:
    return ~base_failed() & (model.probability(rule_votes()) >= 0.5)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the text counts, ``base_failed``, ``p_good`` and ``kept``."""
    stats = materialize(text_stats(docs, text_col, (id_col,)), run_dir(docs.sparkSession, "text-stats"))
    model = fit_rules(stats)
    return stats.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        kept_verdict(model).alias("kept"),
        model.probability(rule_votes()).alias("p_good"),
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that the rules keep, all columns unchanged.

    The texts are counted once and stored beside their counts: weighing the
    rules then reads only the counts, and nothing is shuffled.
    """
    names = docs.columns
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col(f"`{text_col}`").alias("_body"))
    counted = materialize(text_stats(packed, "_body", ("_row",)), run_dir(docs.sparkSession, "counted-texts"))
    return counted.filter(kept_verdict(fit_rules(counted))).select(*[F.col("_row").getField(c).alias(c) for c in names])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_quality(read_table(spark, data_dir, "documents"))
