"""Comparisons of experiments that judged different tickets, or the same ticket at different times."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger import config
from runledger.functions import names
from runledger.functions.times import epoch_micros
from runledger.sources.sinks import materialize

#: Adjusted scores are at most this far from the exact solution.
TOLERANCE = 1e-6
MOST_ROUNDS = 500


def scored_evaluations(evaluations: DataFrame) -> DataFrame:
    """Evaluations with a ticket, a score and a named experiment."""
    return evaluations.where(
        F.col("ticket_id").isNotNull() & F.col("score").isNotNull() & names.is_named(F.col("experiment_name"))
    )


def experiment_adjusted_scores(evaluations: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Mean score of each experiment, adjusted for how hard its tickets are.

    Each score is taken as the overall mean m plus an effect a of its experiment and an effect b of its
    ticket. The effects minimise the squared errors plus the sum of all squared effects, which draws
    experiments with few rows to the mean. ``adjusted_score`` is m + a.

    Given the experiments' effects, those of the tickets follow from one aggregation. That leaves a
    linear system over experiments, solved by conjugate gradients. Each round joins the distinct pairs of
    experiment and ticket with one number per experiment, then per ticket; only sums reach this
    process. No eigenvalue of the system is below 1, so the length of what remains unexplained bounds the
    error of every effect.
    """
    rows = scored_evaluations(evaluations)
    pairs = materialize(
        rows.groupBy("experiment_name", "ticket_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    )
    sums = pairs.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).first()
    mean = sums["total"] / sums["n"] if sums["n"] else 0.0
    tickets = pairs.groupBy("ticket_id").agg(
        (1 / (F.sum("n") + 1)).alias("weight"), (F.sum("total") - F.sum("n") * mean).alias("excess")
    )
    pairs = materialize(pairs.join(tickets, "ticket_id").withColumn("share", F.col("n") * F.col("weight")))
    # One row per experiment: solution a, unexplained rest r, direction d; scale is the system's diagonal.
    state = pairs.groupBy("experiment_name").agg(
        F.sum("n").alias("eval_count"),
        F.count(F.lit(1)).alias("ticket_count"),
        (F.sum("total") / F.sum("n")).alias("avg_score"),
        F.lit(0.0).alias("a"),
        (F.sum("total") - F.sum("n") * mean - F.sum(F.col("share") * F.col("excess"))).alias("r"),
        (F.sum("n") + 1 - F.sum(F.col("n") * F.col("share"))).alias("scale"),
    )
    state = materialize(state.withColumn("d", F.col("r") / F.col("scale")))
    rest = F.sum(F.col("r") * F.col("r"))
    scaled_rest = F.sum(F.col("r") * F.col("r") / F.col("scale"))
    now = state.agg(rest.alias("rest"), scaled_rest.alias("scaled")).first()
    for _ in range(MOST_ROUNDS):
        if not now["rest"] or math.sqrt(now["rest"]) <= tolerance:
            break
        by_ticket = (
            pairs.join(state.select("experiment_name", "d"), "experiment_name")
            .groupBy("ticket_id")
            .agg(F.sum(F.col("n") * F.col("d")).alias("moved"))
        )
        by_experiment = (
            pairs.join(by_ticket, "ticket_id")
            .groupBy("experiment_name")
            .agg(F.sum(F.col("share") * F.col("moved")).alias("explained"))
        )
        change = (F.col("eval_count") + 1) * F.col("d") - F.col("explained")
        moved = materialize(state.join(by_experiment, "experiment_name").withColumn("change", change).drop("explained"))
        step = now["scaled"] / moved.agg(F.sum(F.col("d") * F.col("change"))).first()[0]
        moved = moved.withColumns({"a": F.col("a") + step * F.col("d"), "r": F.col("r") - step * F.col("change")})
        before, now = now, moved.agg(rest.alias("rest"), scaled_rest.alias("scaled")).first()
        turn = now["scaled"] / before["scaled"]
        state = moved.withColumn("d", F.col("r") / F.col("scale") + turn * F.col("d")).drop("change")
    else:
        raise ArithmeticError(f"adjusted scores did not settle within {MOST_ROUNDS} rounds")
    return state.select("experiment_name", "eval_count", "ticket_count", "avg_score", (mean + F.col("a")).alias("adjusted_score"))


#: Of the differences called significant, so many are expected to be chance.
FALSE_DISCOVERIES = 0.05


def sign_test(better: F.Column, worse: F.Column) -> F.Column:
    """How likely fair coin tosses split at least as unevenly, to either side: the two-sided exact sign test."""
    n, k = better + worse, F.least(better, worse)
    # For i heads: the logarithm of their chance, and the chance of i or fewer heads as a multiple of it.
    start = F.struct((-n * math.log(2)).alias("log"), F.lit(1.0).alias("times"))
    add = lambda at, i: F.struct(
        (at["log"] + F.log((n - i + 1) / i)).alias("log"), (1 + at["times"] * i / (n - i + 1)).alias("times")
    )
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda at: F.least(F.lit(1.0), 2 * at["times"] * F.exp(at["log"])))


def compare_with_baseline(evaluations: DataFrame, baseline: str, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Each experiment against a baseline, on the tickets that both scored.

    An experiment's score on a ticket is its latest (ties to the lowest run id, then the highest score).
    ``significant`` follows the Benjamini-Hochberg procedure over the sign tests of all experiments.
    """
    newest_first = F.struct((-epoch_micros(F.col("start_time"))).alias("age"), "run_id", (-F.col("score")).alias("less"))
    scores = (
        scored_evaluations(evaluations)
        .groupBy("experiment_name", "ticket_id")
        .agg((-F.min(newest_first)["less"]).alias("score"))
    )
    is_base = F.col("experiment_name") == baseline
    base = scores.where(is_base).select("ticket_id", F.col("score").alias("base"))
    compared = (
        scores.where(~is_base)
        .join(base, "ticket_id")
        .groupBy("experiment_name")
        .agg(
            F.count(F.lit(1)).alias("shared_tickets"),
            F.count_if(F.col("score") > F.col("base")).alias("better"),
            F.count_if(F.col("score") < F.col("base")).alias("worse"),
            F.avg("score").alias("avg_score"),
            F.avg("base").alias("baseline_score"),
        )
        .withColumn("p_value", sign_test(F.col("better"), F.col("worse")))
    )
    # These windows span one row per experiment.
    everything = Window.partitionBy(F.lit(0))
    allowed = false_discoveries * F.row_number().over(everything.orderBy("p_value")) / F.count(F.lit(1)).over(everything)
    ranked = compared.withColumn("_passed", F.when(F.col("p_value") <= allowed, F.col("p_value")))
    limit = F.max("_passed").over(everything)
    return ranked.withColumn("significant", F.coalesce(F.col("p_value") <= limit, F.lit(False))).drop("_passed")


#: What a failure segment can fix.
ATTRIBUTES = ("ticket_type", "channel", "family", "weekday")


def failure_segments(evaluations: DataFrame) -> DataFrame:
    """Evaluations and bad ones for every value of ticket type, channel, family and weekday and all their combinations.

    ``evaluations`` carry the ``channel`` of their inputs. ``attributes`` names what a segment fixes, so a
    fixed null differs from an attribute that isn't fixed. ``expected_bad`` is what the overall share
    of bad answers would give.
    """
    bad = F.count_if(F.col("quality").isin(*config.BAD_LABELS))
    family = names.experiment_family(F.col("experiment_name"))
    cells = materialize(
        evaluations.select(
            "ticket_type", "channel", family.alias("family"), (F.weekday("date") + 1).alias("weekday"), "quality"
        )
        .groupBy(*ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("eval_count"), bad.alias("bad_count"))
    )
    totals = cells.agg(F.sum("bad_count").alias("bad"), F.sum("eval_count").alias("n")).first()
    share = totals["bad"] / totals["n"] if totals["n"] else 0.0
    fixed = F.concat_ws(",", *[F.when(F.grouping(a) == 0, F.lit(a)) for a in ATTRIBUTES])
    segments = cells.cube(*ATTRIBUTES).agg(
        fixed.alias("attributes"), F.sum("eval_count").alias("eval_count"), F.sum("bad_count").alias("bad_count")
    )
    return segments.where(F.col("attributes") != "").select(
        "attributes", *ATTRIBUTES, "eval_count", "bad_count", (F.col("eval_count") * share).alias("expected_bad")
    )


def ticket_regressions(evaluations: DataFrame) -> DataFrame:
    """Tickets that the newest experiment of a family judges bad although the one before judged them good.

    An experiment's verdict on a ticket is its latest (ties to the lowest run id, then the smallest
    quality and comment), so copies of a run change nothing. Experiments are ordered by the time of
    their verdict on the ticket, ties by name.
    """
    judged = evaluations.withColumn("family", names.experiment_family(F.col("experiment_name"))).where(
        F.col("ticket_id").isNotNull() & F.col("quality").isNotNull() & F.col("family").isNotNull()
    )
    newest_first = F.struct(
        (-epoch_micros(F.col("start_time"))).alias("age"), "run_id", "quality", "comment", "start_time"
    )
    verdicts = judged.groupBy("ticket_id", "family", "experiment_name").agg(F.min(newest_first).alias("v"))
    newest = Window.partitionBy("ticket_id", "family").orderBy(F.col("v.age"), F.desc("experiment_name"))
    compared = verdicts.select(
        "ticket_id",
        "family",
        "experiment_name",
        "v",
        F.row_number().over(newest).alias("place"),
        F.lead(F.struct("experiment_name", "v.quality")).over(newest).alias("previous"),
    )
    return compared.where(
        (F.col("place") == 1)
        & F.col("v.quality").isin(*config.BAD_LABELS)
        & F.col("previous.quality").isin(*config.GOOD_LABELS)
    ).select(
        "ticket_id",
        "family",
        "experiment_name",
        F.col("v.start_time").alias("start_time"),
        F.col("v.comment").alias("comment"),
        F.col("previous.experiment_name").alias("previous_experiment"),
    )


#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def comment_terms(evaluations: DataFrame) -> DataFrame:
    """How much more often each word stands in comments on bad answers than in those on good ones.

    ``good_count`` and ``bad_count`` are comments that hold the word, in any letter case.
    ``odds_ratio`` compares the odds of a bad and of a good comment to hold it, half a comment being added
    to each count; above 1 the word leans to bad.
    """
    good, bad = F.col("quality").isin(*config.GOOD_LABELS), F.col("quality").isin(*config.BAD_LABELS)
    comments = evaluations.where((good | bad) & F.col("comment").isNotNull()).select("comment", bad.alias("bad"))
    counts = [F.count_if(~F.col("bad")).alias("good_count"), F.count_if("bad").alias("bad_count")]
    totals = comments.agg(*counts)
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(WORD), F.lit(0)), F.lower))
    counted = comments.select(F.explode(words).alias("word"), "bad").groupBy("word").agg(*counts)

    def odds(count: str) -> F.Column:
        return (F.col(count) + 0.5) / (totals.select(count).scalar() - F.col(count) + 0.5)

    return counted.select("word", "good_count", "bad_count", (odds("bad_count") / odds("good_count")).alias("odds_ratio"))
