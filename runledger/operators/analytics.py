"""Analyses over extracted evaluations and raw runs beyond the reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger import config
from runledger.functions import names, payload
from runledger.functions.numbers import safe_ratio
from runledger.functions.times import epoch_micros, hour_of
from runledger.operators.sequences import consecutive_pairs


def _latest_key(*tail: str):
    """Sort key whose minimum is the newest row; ties go to the smallest ``tail`` values."""
    return F.struct((-epoch_micros(F.col("start_time"))).alias("_t"), *[F.col(c) for c in tail])


def experiment_lifespan(evaluations: DataFrame) -> DataFrame:
    """Per named experiment: first and last date, active days, runs and tickets covered."""
    return (
        evaluations.where(names.is_named(F.col("experiment_name")))
        .groupBy("experiment_name")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("active_days"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct("ticket_id").alias("ticket_count"),
        )
    )


def experiment_quality_breakdown(evaluations: DataFrame) -> DataFrame:
    """Daily good, bad and ugly counts per experiment (a null name is its own group)."""
    return evaluations.groupBy("date", "experiment_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("quality").isin(*config.GOOD_LABELS)).alias("good"),
        F.count_if(F.col("quality").isin(*config.BAD_LABELS)).alias("bad"),
        F.count_if(F.col("quality").isin(*config.UGLY_LABELS)).alias("ugly"),
        F.avg("score").alias("avg_score"),
    )


def experiment_verdicts(evaluations: DataFrame) -> DataFrame:
    """Each experiment's verdict per ticket: the quality of its latest row (ties: lowest run)."""
    rows = evaluations.where(
        F.col("ticket_id").isNotNull()
        & F.col("quality").isNotNull()
        & names.is_named(F.col("experiment_name"))
    )
    return rows.groupBy("experiment_name", "ticket_id").agg(
        F.min(_latest_key("run_id", "quality"))["quality"].alias("verdict")
    )


def experiment_agreement(evaluations: DataFrame, block: int = 256) -> DataFrame:
    """Per pair of experiments judging common tickets: shared tickets and equal verdicts.

    Verdicts are first reduced to one per experiment and ticket (a hash aggregate), so the self
    join on ticket pairs experiments, not rows. A ticket's experiments are dealt into blocks of
    about ``block``, and each block meets each other one in its own join group, so the pairs of a
    ticket that very many experiments judged spread over many tasks.
    """
    v = experiment_verdicts(evaluations)
    judged = F.count(F.lit(1)).over(Window.partitionBy("ticket_id"))
    v = v.withColumn("_blocks", F.ceil(judged / block).cast("int"))
    own = F.pmod(F.xxhash64("experiment_name"), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = v.select(
        "ticket_id", own.alias("_x"), every.alias("_y"),
        F.col("experiment_name").alias("experiment_a"), F.col("verdict").alias("va"),
    )
    b = v.select(
        "ticket_id", every.alias("_x"), own.alias("_y"),
        F.col("experiment_name").alias("experiment_b"), F.col("verdict").alias("vb"),
    )
    pairs = a.join(b, ["ticket_id", "_x", "_y"]).where(F.col("experiment_a") < F.col("experiment_b"))
    agg = pairs.groupBy("experiment_a", "experiment_b").agg(
        F.count(F.lit(1)).alias("shared_tickets"),
        F.count_if(F.col("va") == F.col("vb")).alias("agreeing_tickets"),
    )
    return agg.withColumn(
        "agreement_rate", safe_ratio(F.col("agreeing_tickets"), F.col("shared_tickets"))
    )


def verdict_transitions(evaluations: DataFrame) -> DataFrame:
    """How a ticket's verdict changes from one evaluation to the next, over all tickets."""
    rows = evaluations.where(F.col("ticket_id").isNotNull() & F.col("quality").isNotNull())
    pairs = consecutive_pairs(
        rows, "ticket_id", ["start_time", "run_id"], "quality", hour_of(F.col("start_time"))
    )
    return pairs.groupBy(
        F.col("prev_value").alias("from_quality"), F.col("value").alias("to_quality")
    ).agg(F.count(F.lit(1)).alias("pair_count"))


def ticket_verdict_history(evaluations: DataFrame) -> DataFrame:
    """Per ticket: evaluations, experiments, first and last date, latest verdict, disagreement."""
    named = F.when(names.is_named(F.col("experiment_name")), F.col("experiment_name"))
    return (
        evaluations.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.count(F.lit(1)).alias("eval_count"),
            F.count_distinct(named).alias("experiment_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min(_latest_key("run_id", "quality"))["quality"].alias("latest_quality"),
            (F.count_distinct("quality") >= 2).alias("changed"),
        )
    )


def hourly_run_volume(runs: DataFrame) -> DataFrame:
    """Runs per hour, project and evaluator name, and how many produced outputs."""
    return (
        runs.where(F.col("start_time").isNotNull())
        .groupBy(hour_of(F.col("start_time")).alias("hour"), "project", "name")
        .agg(
            F.count(F.lit(1)).alias("run_count"),
            F.count_if(payload.has_outputs("outputs")).alias("with_outputs"),
        )
    )


def distinct_tickets_approx(evaluations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: an estimate of distinct tickets (HyperLogLog++) and the exact row count."""
    return (
        evaluations.where(F.col("ticket_id").isNotNull())
        .groupBy("date")
        .agg(
            F.approx_count_distinct("ticket_id", rsd).alias("tickets_estimate"),
            F.count(F.lit(1)).alias("eval_count"),
        )
    )


def heavy_experiments_approx(
    experiment_runs: DataFrame,
    min_share: float = 0.0095,
    tracked: int = 10000,
) -> DataFrame:
    """Experiments holding at least ``min_share`` of the rows, from one pass of a frequent-items
    sketch (mergeable, so a hot name is combined map-side like any aggregate).

    With ``tracked`` items the sketch's count error is at most about 3.5 / tracked of all rows.
    """
    k = int(2 / min_share) + 1
    top = experiment_runs.agg(
        F.expr(f"approx_top_k(experiment_name, {k}, {tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = top.select(F.explode("_top").alias("_i"), "_n")
    share = F.col("_i.count") / F.col("_n")
    return items.select(
        F.col("_i.item").alias("experiment_name"), share.alias("share_estimate")
    ).where(F.col("share_estimate") >= min_share)


def payload_shape_profile(runs: DataFrame) -> DataFrame:
    """Rows per payload column and shape (null, invalid, array, scalar, or sorted object keys)."""
    cols = ("inputs", "outputs", "metadata")
    shapes = runs.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), payload.shape(c).alias("shape"))
                    for c in cols
                ]
            )
        ).alias("_s")
    )
    return shapes.groupBy("_s.column_name", "_s.shape").agg(F.count(F.lit(1)).alias("row_count"))


def channel_quality_breakdown(runs: DataFrame) -> DataFrame:
    """Daily good, bad and ugly counts per conversation channel (``inputs.channel``).

    Runs without a channel form their own (null) group; copies count as rows.
    """
    rows = ingest_evaluations_with_channel(runs)
    return rows.groupBy("date", "channel").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("quality").isin(*config.GOOD_LABELS)).alias("good"),
        F.count_if(F.col("quality").isin(*config.BAD_LABELS)).alias("bad"),
        F.count_if(F.col("quality").isin(*config.UGLY_LABELS)).alias("ugly"),
        F.avg("score").alias("avg_score"),
    )


def ingest_evaluations_with_channel(runs: DataFrame) -> DataFrame:
    from runledger.operators.ingest import extract_evaluations

    return extract_evaluations(runs, input_fields=("channel",))


def near_miss_labels(runs: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Raw labels that collapse to one key when case and surrounding blanks are ignored.

    Audits the evaluator name of every run and the ticket type and quality of the extracted
    evaluations. One row per column and raw value whose folded key has two or more raw values:
    ``column_name, folded, raw_value, row_count``.
    """
    def labels(rows: DataFrame, *columns: str) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
        return rows.select(F.inline(F.array(*pairs)))

    values = labels(runs, "name").unionByName(labels(evaluations, "ticket_type", "quality"))
    counts = (
        values.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("folded", F.lower(F.trim(F.col("raw_value"))))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "folded"))
    return (
        counts.withColumn("_variants", variants)
        .where(F.col("_variants") >= 2)
        .select("column_name", "folded", "raw_value", "row_count")
    )


def experiment_score_trend(evaluations: DataFrame) -> DataFrame:
    """Per family and date: the winning experiment's mean score against the previous day's.

    The winner is the latest experiment of the family that day (as tracked for the listings);
    its mean score is over that day's evaluations of the same experiment. The comparison is with
    the family's previous date that has a winner.

    One scan: grouping sets give both the per-(date, family) winner and the per-(date, name) mean
    score; a window over (date, name) attaches the score to the winner, and a window over the
    family (one row per date) gives the previous day.
    """
    fam = evaluations.withColumn(
        "family", names.experiment_family(F.col("experiment_name"))
    ).where(F.col("family").isNotNull())
    newest_first = F.struct(
        (-epoch_micros(F.col("start_time"))).alias("_t"), F.col("run_id"), F.col("experiment_name")
    )
    both = fam.groupingSets(
        [["date", "family"], ["date", "experiment_name"]], "date", "family", "experiment_name"
    ).agg(
        F.min(newest_first).alias("_best"),
        F.avg("score").alias("_avg"),
        F.grouping_id().alias("_set"),
    )
    # _set 1: grouped by date and family; _set 2: grouped by date and experiment_name.
    name = F.when(F.col("_set") == 2, F.col("experiment_name")).otherwise(
        F.col("_best.experiment_name")
    )
    scored = (
        both.withColumn("_name", name)
        .withColumn(
            "_score",
            F.max(F.when(F.col("_set") == 2, F.col("_avg"))).over(
                Window.partitionBy("date", "_name")
            ),
        )
        .where(F.col("_set") == 1)
    )
    w = Window.partitionBy("family").orderBy("date")
    return scored.select(
        "family",
        "date",
        F.col("_name").alias("experiment_name"),
        F.col("_score").alias("avg_score"),
        F.lag("_name").over(w).alias("prev_experiment_name"),
        F.lag("_score").over(w).alias("prev_avg_score"),
    ).withColumn("score_change", F.col("avg_score") - F.col("prev_avg_score"))
