"""Reports over stored evaluations and latest experiments.

Inputs are the store's rows as they are: stored repeats count each time, as the reporting views
count them. Counts use exact labels (case and blanks count). The summary, the daily breakdown and the
distributions also take ``evaluation_totals``, which are far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger import config
from runledger.functions import names
from runledger.functions.numbers import percentage, round_half_even_2, safe_ratio
from runledger.functions.times import date_lit, minute_text
from runledger.operators.ranking import top_per_group


def _label_counts(quality: Column, n: Column) -> list[Column]:
    kinds = {"good_count": config.GOOD_LABELS, "bad_count": config.BAD_LABELS, "ugly_count": config.UGLY_LABELS}
    return [F.sum(F.when(quality.isin(*labels), n).otherwise(0)).cast("bigint").alias(name) for name, labels in kinds.items()]


def evaluation_totals(evaluations: DataFrame) -> DataFrame:
    """Evaluations summed up per date, ticket type, quality and experiment: their number, and the number and sum of scores."""
    return evaluations.groupBy("date", "ticket_type", "quality", "experiment_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("score").alias("score_count"), F.sum("score").alias("score_sum")
    )


def _size(rows: DataFrame) -> Column:
    """How many evaluations a row stands for."""
    return F.col("row_count") if "row_count" in rows.columns else F.lit(1)


def _mean_score(rows: DataFrame) -> Column:
    if "row_count" in rows.columns:
        return F.try_divide(F.sum("score_sum"), F.sum("score_count").cast("double"))
    return F.avg("score")


def evaluation_summary(evaluations: DataFrame) -> DataFrame:
    """Counts and mean scores per date, ticket type, quality and experiment (null is a group)."""
    return (
        evaluations.where(F.col("ticket_type").isNotNull() & F.col("quality").isNotNull())
        .groupBy("date", "ticket_type", "quality", "experiment_name")
        .agg(F.sum(_size(evaluations)).alias("eval_count"), _mean_score(evaluations).alias("avg_score"))
        .orderBy(F.col("date").desc(), "ticket_type", "quality")
    )


def round_summary_scores(summary: DataFrame) -> DataFrame:
    """Mean scores to two decimals, halves to even."""
    return summary.withColumn("avg_score", round_half_even_2(F.col("avg_score")))


def display_summary(
    evaluations: DataFrame, excluded_prefix: str = config.EXCLUDED_PREFIX
) -> DataFrame:
    """The summary as the views show it: excluded experiments left out, scores to two places."""
    summary = names.exclude_experiments(evaluation_summary(evaluations), "experiment_name", excluded_prefix)
    return round_summary_scores(summary)


def filter_ticket_type(df: DataFrame, ticket_type: str = config.ALL_TICKET_TYPES) -> DataFrame:
    """Rows of exactly one ticket type; ``All`` turns the filter off (null types stay)."""
    if ticket_type == config.ALL_TICKET_TYPES:
        return df
    return df.where(F.col("ticket_type") == ticket_type)


def filter_date_range(df: DataFrame, start_date, end_date) -> DataFrame:
    """Rows dated in [start_date, end_date]; on a date-partitioned table this prunes partitions."""
    return df.where(F.col("date").between(date_lit(start_date), date_lit(end_date)))


def daily_breakdown(
    evaluations: DataFrame,
    start_date,
    end_date,
    ticket_type: str = config.ALL_TICKET_TYPES,
) -> DataFrame:
    """Per date and ticket type in [start_date, end_date]: totals, good, bad, ugly, mean score.

    Other and null qualities count in the total only. ``All`` turns the type filter off; any
    other value keeps exactly that type, so null types drop out.
    """
    rows = filter_ticket_type(filter_date_range(evaluations, start_date, end_date), ticket_type)
    return (
        rows.groupBy("date", "ticket_type")
        .agg(
            F.sum(_size(rows)).alias("total_evaluations"),
            *_label_counts(F.col("quality"), _size(rows)),
            _mean_score(rows).alias("avg_score"),
        )
        .orderBy(F.col("date").desc(), F.col("ticket_type").asc_nulls_first())
    )


def key_metrics(daily: DataFrame) -> DataFrame:
    """Headline numbers of a daily breakdown; the score is a plain mean of the daily means."""
    return daily.agg(
        F.coalesce(F.sum("total_evaluations"), F.lit(0)).cast("bigint").alias("total_evaluations"),
        F.avg("avg_score").alias("avg_score"),
        F.coalesce(F.sum("good_count"), F.lit(0)).cast("bigint").alias("good_count"),
        F.coalesce(F.sum(F.col("bad_count") + F.col("ugly_count")), F.lit(0))
        .cast("bigint")
        .alias("bad_ugly_count"),
    )


def quality_trend(daily: DataFrame) -> DataFrame:
    """Long form of a daily breakdown: three rows (Good, Bad, Ugly) per date and type."""
    long = daily.unpivot(
        ["date", "ticket_type"],
        [("good_count"), ("bad_count"), ("ugly_count")],
        "measure",
        "eval_count",
    )
    label = F.initcap(F.regexp_replace(F.col("measure"), "_count$", ""))
    return long.select("date", "ticket_type", label.alias("quality"), "eval_count")


def _distribution(evaluations: DataFrame, column: str) -> DataFrame:
    counts = (
        evaluations.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum(_size(evaluations)).alias("eval_count"))
    )
    # The window spans the grouped rows only: one row per distinct label.
    total = F.sum("eval_count").over(
        Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.select(
        column, "eval_count", percentage(F.col("eval_count"), total).alias("percentage")
    ).orderBy(F.col("eval_count").desc(), F.col(column).asc())


def quality_distribution(evaluations: DataFrame) -> DataFrame:
    """Share of evaluations per quality label, to two decimals, halves away from zero."""
    return _distribution(evaluations, "quality")


def ticket_type_distribution(evaluations: DataFrame) -> DataFrame:
    """Share of evaluations per ticket type (empty string included)."""
    return _distribution(evaluations, "ticket_type")


def ticket_type_options(evaluations: DataFrame) -> DataFrame:
    """The filter's options: ``All`` first, then each stored type in code-point order."""
    types = evaluations.where(F.col("ticket_type").isNotNull()).select("ticket_type").distinct()
    ranked = types.select(
        (F.row_number().over(Window.orderBy("ticket_type")) + 1).cast("int").alias("position"),
        F.col("ticket_type").alias("option"),
    )
    first = evaluations.sparkSession.createDataFrame(
        [(1, config.ALL_TICKET_TYPES)], "position INT, option STRING"
    )
    return first.unionByName(ranked).orderBy("position")


def latest_date(evaluations: DataFrame) -> DataFrame:
    """The high-water mark: greatest stored date, null when the store is empty."""
    return evaluations.agg(F.max("date").alias("latest_date"))


def recent_dates(evaluations: DataFrame, n: int = config.RECENT_DATES) -> DataFrame:
    """The ``n`` latest distinct dates, ranked from 1 (latest)."""
    top = evaluations.select("date").distinct().orderBy(F.col("date").desc()).limit(n)
    return top.select(
        "date", F.row_number().over(Window.orderBy(F.col("date").desc())).cast("int").alias("rank")
    )


def table_row_counts(evaluations: DataFrame, latest_experiments: DataFrame) -> DataFrame:
    """Row counts of the two stored tables."""
    a = evaluations.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("evaluations").alias("table_name"), "row_count"
    )
    b = latest_experiments.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("latest_experiments").alias("table_name"), "row_count"
    )
    return a.unionByName(b)


def list_experiments(
    latest_experiments: DataFrame,
    excluded_prefix: str = config.EXCLUDED_PREFIX,
    newest_first: bool = True,
) -> DataFrame:
    """Stored latest experiments with a display date taken from the name; repeats stay.

    Ordered by date (newest first unless ``newest_first`` is false), then type, nulls first.
    """
    name = F.col("experiment_name")
    date_order = F.col("date").desc() if newest_first else F.col("date").asc()
    return (
        latest_experiments.where(~names.is_excluded(name, excluded_prefix))
        .select(
            "date",
            names.display_date(name, F.col("date")).alias("display_date"),
            "experiment_type",
            "experiment_name",
            "run_count",
            minute_text(F.col("updated_at")).alias("updated"),
        )
        .orderBy(date_order, F.col("experiment_type").asc_nulls_first())
    )


def experiment_type_distribution(
    latest_experiments: DataFrame, excluded_prefix: str = config.EXCLUDED_PREFIX
) -> DataFrame:
    """Stored latest-experiment rows per type (rows, not runs); null types left out."""
    return (
        latest_experiments.where(
            ~names.is_excluded(F.col("experiment_name"), excluded_prefix)
            & F.col("experiment_type").isNotNull()
        )
        .groupBy("experiment_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("experiment_type").asc())
    )


def naming_pattern_counts(
    latest_experiments: DataFrame, shown: int = config.EXAMPLES_PER_PATTERN
) -> DataFrame:
    """Rows per naming pattern, and how many a listing of ``shown`` names would hide."""
    return (
        latest_experiments.groupBy(names.naming_pattern(F.col("experiment_name")).alias("pattern"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("hidden", F.greatest(F.col("row_count") - shown, F.lit(0)).cast("bigint"))
    )


def naming_pattern_examples(
    latest_experiments: DataFrame, n: int = config.EXAMPLES_PER_PATTERN
) -> DataFrame:
    """The first ``n`` names of each pattern in code-point order, repeated names kept."""
    rows = latest_experiments.select(
        names.naming_pattern(F.col("experiment_name")).alias("pattern"), "experiment_name"
    )
    ranked = top_per_group(rows, ["pattern"], [F.col("experiment_name").asc()], n, "position")
    return ranked.select("pattern", F.col("position").cast("int"), "experiment_name")


def rolling_quality_trend(evaluations: DataFrame, days: int = 7) -> DataFrame:
    """Per ticket type and date with rows: rows and good rows over the last ``days`` calendar days.

    Rows are first reduced to one per type and date, so the window only spans days.
    """
    daily = (
        evaluations.where(F.col("ticket_type").isNotNull())
        .groupBy("ticket_type", "date")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("quality").isin(*config.GOOD_LABELS)).alias("good"),
        )
        .withColumn("_day", F.unix_date("date"))
    )
    w = Window.partitionBy("ticket_type").orderBy("_day").rangeBetween(-(days - 1), 0)
    total = F.sum("total").over(w)
    good = F.sum("good").over(w)
    return daily.select(
        "ticket_type",
        "date",
        total.cast("bigint").alias("total_7d"),
        good.cast("bigint").alias("good_7d"),
        safe_ratio(good, total).alias("good_rate_7d"),
    )


def score_bucket(score: Column) -> Column:
    """Tenths: b when b/10 <= score < (b+1)/10; exactly 1 in 9; -1 below 0, 10 above 1."""
    b = F.floor(score * 10).cast("int")
    b = F.when(score < b / 10.0, b - 1).when(score >= (b + 1) / 10.0, b + 1).otherwise(b)
    return (
        F.when(score < 0, F.lit(-1))
        .when(score > 1, F.lit(10))
        .when(score == 1, F.lit(9))
        .otherwise(b)
        .cast("int")
    )


def score_histogram(evaluations: DataFrame) -> DataFrame:
    """Scores in tenths per ticket type (null a group); out-of-range scores counted apart."""
    return (
        evaluations.where(F.col("score").isNotNull())
        .groupBy("ticket_type", score_bucket(F.col("score")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("eval_count"))
    )


def score_quantiles_approx(evaluations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per ticket type, from mergeable sketches."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        evaluations.where(F.col("score").isNotNull())
        .groupBy("ticket_type")
        .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("_q"))
        .select("ticket_type", "n_scores", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def excluded_experiments_in_store(
    evaluations: DataFrame, excluded_prefix: str = config.EXCLUDED_PREFIX
) -> DataFrame:
    """Stored rows of excluded experiments, which still count in the daily reports."""
    return (
        evaluations.where(F.col("experiment_name").startswith(excluded_prefix))
        .groupBy("date", "experiment_name")
        .agg(F.count(F.lit(1)).alias("eval_count"))
    )


def duplicate_evaluations(evaluations: DataFrame) -> DataFrame:
    """Runs stored more than once in a store, with how many verdicts the copies carry."""
    return (
        evaluations.groupBy("store", "run_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("quality", "score")).alias("distinct_verdicts"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
        .where(F.col("copies") >= 2)
    )


def uncounted_quality_labels(evaluations: DataFrame) -> DataFrame:
    """Qualities that the good, bad and ugly counts ignore (null its own row)."""
    q = F.col("quality")
    return (
        evaluations.where(q.isNull() | ~q.isin(*config.COUNTED_LABELS))
        .groupBy("quality")
        .agg(F.count(F.lit(1)).alias("eval_count"), F.min("date").alias("first_date"))
    )
