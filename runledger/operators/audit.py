"""The gap audit: which dates the stores lack, and why the run log could not fill them.

Dates and stores with no rows give no group in an aggregation, so every per-date and per-store
report here starts from the targets (or the stores) and left-joins what was found. Target lists
hold at most one row per calendar day; they are counted and broadcast only under a size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger import config
from runledger.functions import names, payload
from runledger.functions.times import date_lit, epoch_micros, month_bounds
from runledger.operators.ranking import top_per_group
from runledger.sources.runs import distinct_dates


def _in_month(df: DataFrame, month: str) -> DataFrame:
    first, last = month_bounds(month)
    return df.where(F.col("date").between(date_lit(first), date_lit(last)))


def month_daily_counts(stores: DataFrame, month: str | None = None) -> DataFrame:
    """Rows per store and date within one calendar month (dates without rows give no row)."""
    return (
        _in_month(stores, month)
        .groupBy("store", "date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def flag_target_dates(daily_counts: DataFrame, target_dates: DataFrame) -> DataFrame:
    """Each daily count with ``is_target`` (never null)."""
    targets = distinct_dates(target_dates)
    flagged = targets.withColumn("_t", F.lit(True))
    return daily_counts.join(flagged, "date", "left").select(
        "store", "date", "row_count", F.coalesce(F.col("_t"), F.lit(False)).alias("is_target")
    )


def month_experiment_counts(stores: DataFrame, month: str | None = None) -> DataFrame:
    """Rows per store, date and experiment in one month.

    Legacy ``ticket_evaluations`` rows without a name are dropped; in ``evaluations`` a null
    name is its own group. Empty names are kept.
    """
    rows = _in_month(stores, month).where(
        (F.col("source") != "ticket_evaluations") | F.col("experiment_name").isNotNull()
    )
    return rows.groupBy("store", "date", "experiment_name").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def store_coverage(
    stores: DataFrame, target_dates: DataFrame, month: str | None = None
) -> DataFrame:
    """Per store: dates of the month with data, and targets found and missing (any month)."""
    store_dates = stores.select("store", "date").distinct()
    targets = distinct_dates(target_dates)
    n_targets = targets.count()
    first, last = month_bounds(month)
    in_month = F.col("date").between(date_lit(first), date_lit(last))
    per_store = store_dates.groupBy("store").agg(F.count_if(in_month).alias("dates_with_data"))
    found = (
        store_dates.join(targets, "date", "left_semi")
        .groupBy("store")
        .agg(F.count(F.lit(1)).alias("targets_found"))
    )
    return per_store.join(found, "store", "left").select(
        "store",
        "dates_with_data",
        F.coalesce(F.col("targets_found"), F.lit(0)).cast("bigint").alias("targets_found"),
        (F.lit(n_targets) - F.coalesce(F.col("targets_found"), F.lit(0)))
        .cast("bigint")
        .alias("targets_missing"),
    )


def _stored_dates(evaluations: DataFrame) -> DataFrame:
    return evaluations.select("date").distinct()


def missing_dates(evaluations: DataFrame, target_dates: DataFrame) -> DataFrame:
    """Targets with no stored evaluation; an empty store gives every target."""
    return distinct_dates(target_dates).join(_stored_dates(evaluations), "date", "left_anti")


def found_dates(evaluations: DataFrame, target_dates: DataFrame) -> DataFrame:
    """Targets with at least one stored evaluation."""
    return distinct_dates(target_dates).join(_stored_dates(evaluations), "date", "left_semi")


def run_flags(scoped_runs: DataFrame, evaluator: str = config.EVALUATOR) -> DataFrame:
    """Per run: its date, whether it is the evaluator's, has outputs, and its named experiment."""
    detailed = F.col("name") == evaluator
    exp = payload.experiment_text(payload.top_level("metadata"))
    return scoped_runs.select(
        F.to_date("start_time").alias("date"),
        detailed.alias("detailed"),
        (detailed & payload.has_outputs("outputs")).alias("with_outputs"),
        F.when(detailed & names.is_named(exp), exp).alias("experiment"),
    )


def experiment_names_by_date(scoped_runs: DataFrame, evaluator: str = config.EVALUATOR) -> DataFrame:
    """Per date with evaluator runs: the distinct non-empty experiment names on them, sorted
    by code point and joined with ``", "``, and how many there are."""
    flags = run_flags(scoped_runs, evaluator).where(F.col("detailed"))
    return flags.groupBy("date").agg(
        F.count_distinct("experiment").alias("unique_experiments"),
        F.array_join(F.array_sort(F.collect_set("experiment")), ", ").alias("experiment_names"),
    )


def run_funnel_by_date(scoped_runs: DataFrame, evaluator: str = config.EVALUATOR) -> DataFrame:
    """Per date with runs: total, the evaluator's, those with outputs, and their experiments.

    The experiment set counts every non-empty name on the evaluator's runs, with or without
    outputs and excluded names included.
    """
    flags = run_flags(scoped_runs, evaluator)
    return flags.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if("detailed").alias("detailed_eval_runs"),
        F.count_if("with_outputs").alias("detailed_with_outputs"),
        F.count_distinct("experiment").alias("unique_experiments"),
        F.array_join(F.array_sort(F.collect_set("experiment")), ", ").alias("experiment_names"),
    )


def run_funnel(
    scoped_runs: DataFrame, target_dates: DataFrame, evaluator: str = config.EVALUATOR
) -> DataFrame:
    """The funnel for every distinct target date; dates without runs give zeros and ``''``."""
    per_date = run_funnel_by_date(scoped_runs, evaluator)
    targets = distinct_dates(target_dates)
    zero = F.lit(0).cast("bigint")
    return targets.join(per_date, "date", "left").select(
        "date",
        F.coalesce("total_runs", zero).alias("total_runs"),
        F.coalesce("detailed_eval_runs", zero).alias("detailed_eval_runs"),
        F.coalesce("detailed_with_outputs", zero).alias("detailed_with_outputs"),
        F.coalesce("unique_experiments", zero).alias("unique_experiments"),
        F.coalesce("experiment_names", F.lit("")).alias("experiment_names"),
    )


def status_of():
    """Status class of a funnel row; the first matching condition wins."""
    return (
        F.when(F.col("detailed_eval_runs") == 0, F.lit(config.STATUS_NO_RUNS))
        .when(F.col("detailed_with_outputs") == 0, F.lit(config.STATUS_NO_OUTPUTS))
        .when(F.col("unique_experiments") == 0, F.lit(config.STATUS_NO_EXPERIMENTS))
        .otherwise(F.lit(config.STATUS_PROCESSABLE))
    )


def diagnose_dates(funnel: DataFrame) -> DataFrame:
    """Why each target date could be missing: no runs, no outputs, no experiments, processable."""
    return funnel.select("date", status_of().alias("status"))


def backfill_recommendation(diagnosis: DataFrame) -> DataFrame:
    """One verdict for the audit, with the number of dates in each status."""
    counts = diagnosis.agg(
        *[
            F.count_if(F.col("status") == s).alias(s)
            for s in (
                config.STATUS_PROCESSABLE,
                config.STATUS_NO_OUTPUTS,
                config.STATUS_NO_RUNS,
                config.STATUS_NO_EXPERIMENTS,
            )
        ]
    )
    verdict = None
    for status, advice in config.RECOMMENDATIONS:
        cond = F.col(status) > 0
        verdict = F.when(cond, F.lit(advice)) if verdict is None else verdict.when(cond, F.lit(advice))
    return counts.select(
        verdict.alias("recommendation"),
        config.STATUS_PROCESSABLE,
        config.STATUS_NO_OUTPUTS,
        config.STATUS_NO_RUNS,
        config.STATUS_NO_EXPERIMENTS,
    )


def sample_runs_per_date(
    scoped_runs: DataFrame,
    n: int = config.SAMPLES_PER_DATE,
    evaluator: str = config.EVALUATOR,
) -> DataFrame:
    """Up to ``n`` example evaluator runs per date, newest first, that name an experiment."""
    exp = payload.experiment_text(payload.top_level("metadata"))
    rows = (
        scoped_runs.where(F.col("name") == evaluator)
        .select(
            F.col("id").alias("run_id"),
            "start_time",
            exp.alias("experiment"),
            payload.has_outputs("outputs").alias("has_outputs"),
        )
        .where(names.is_named(F.col("experiment")))
        .distinct()
        .withColumn("date", F.to_date("start_time"))
    )
    ranked = top_per_group(
        rows,
        ["date"],
        [F.col("start_time").desc(), F.col("run_id").asc(), F.col("has_outputs").desc()],
        n,
        "position",
    )
    return ranked.select(
        "date", F.col("position").cast("int"), "run_id", "experiment", "has_outputs"
    )


def experiment_sets(scoped_runs: DataFrame, evaluator: str = config.EVALUATOR) -> DataFrame:
    """Distinct (date, experiment_name) of the funnel's experiment sets."""
    flags = run_flags(scoped_runs, evaluator)
    return (
        flags.where(F.col("experiment").isNotNull())
        .select("date", F.col("experiment").alias("experiment_name"))
        .distinct()
    )


def name_matches_date(scoped_runs: DataFrame, evaluator: str = config.EVALUATOR) -> DataFrame:
    """Does each name of a date's experiment set carry that date (yyyy-MM-dd or yyyyMMdd)?"""
    return experiment_sets(scoped_runs, evaluator).select(
        "date",
        "experiment_name",
        names.name_matches_date(F.col("experiment_name"), F.col("date")).alias("matches"),
    )


def reconcile_store_with_runs(log_evaluations: DataFrame, stored: DataFrame) -> DataFrame:
    """Per date: runs the log says should be stored against runs the store holds.

    Both sides are tagged and unioned, reduced to one row per (date, run) with two flags, and
    counted per date: two aggregations with map-side combining, no join.
    """
    a = log_evaluations.select("date", "run_id", F.lit(True).alias("_a"), F.lit(False).alias("_s"))
    s = stored.select("date", "run_id", F.lit(False).alias("_a"), F.lit(True).alias("_s"))
    pairs = a.unionByName(s).groupBy("date", "run_id").agg(
        F.bool_or("_a").alias("in_a"), F.bool_or("_s").alias("in_s")
    )
    in_a, in_s = F.col("in_a"), F.col("in_s")
    return pairs.groupBy("date").agg(
        F.count_if(in_a).alias("log_runs"),
        F.count_if(in_s).alias("stored_runs"),
        F.count_if(in_a & ~in_s).alias("missing_from_store"),
        F.count_if(in_s & ~in_a).alias("not_in_log"),
    )


def unsynced_runs(log_evaluations: DataFrame, stored: DataFrame) -> DataFrame:
    """Accepted runs dated up to the store's latest date that the store lacks anywhere.

    An incremental load starts after the latest stored date, so it never picks these up. The
    latest date is one value and is read first; an empty store gives no rows.
    """
    latest = stored.agg(F.max("date").alias("d")).first()["d"]
    if latest is None:
        return log_evaluations.sparkSession.createDataFrame([], "date DATE, run_id STRING")
    return (
        log_evaluations.where(F.col("date") <= date_lit(latest))
        .select("date", "run_id")
        .distinct()
        .join(stored.select("run_id"), "run_id", "left_anti")
        .select("date", "run_id")
    )


def stale_verdicts(stored: DataFrame, log_evaluations: DataFrame) -> DataFrame:
    """Stored rows whose verdict differs from what the log now shows for the same run."""
    # Each side is reduced to distinct verdicts per run first, so the join pairs verdicts, not copies.
    s = stored.select(
        "run_id", F.col("quality").alias("stored_quality"), F.col("score").alias("stored_score")
    ).distinct()
    c = log_evaluations.select(
        "run_id", F.col("quality").alias("current_quality"), F.col("score").alias("current_score")
    ).distinct()
    same = F.col("stored_quality").eqNullSafe(F.col("current_quality")) & F.col(
        "stored_score"
    ).eqNullSafe(F.col("current_score"))
    return (
        s.join(c, "run_id", "inner")
        .where(~same)
        .select("run_id", "stored_quality", "stored_score", "current_quality", "current_score")
        .distinct()
    )


def evaluator_outages(
    runs: DataFrame, hours: int = config.OUTAGE_HOURS, project: str = config.PROJECT, evaluator: str = config.EVALUATOR
) -> DataFrame:
    """Times of ``hours`` or more between two finished runs of the evaluator, and what else ran meanwhile.

    Such a gap lies between the last finished run of one clock hour and the first of a later one. So only
    one row per clock hour is ordered, and other runs meet an outage through the hours that it covers.
    """
    per_hour = 3_600_000_000
    hour = lambda micros: F.floor(micros / per_hour)
    own = F.col("name") == evaluator
    dated = runs.where((F.col("project") == project) & F.col("start_time").isNotNull()).select(
        "start_time", epoch_micros(F.col("start_time")).alias("at"), own.alias("own"), (own & payload.has_outputs("outputs")).alias("finished")
    )
    busy = dated.where("finished").groupBy(hour(F.col("at")).alias("hour")).agg(
        F.min(F.struct("at", "start_time")).alias("first"), F.max(F.struct("at", "start_time")).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy(F.lit(0)).orderBy("hour"))
    gaps = busy.select(F.col("last").alias("start"), following.alias("end")).where(
        F.col("end.at") - F.col("start.at") >= hours * per_hour
    )
    covered = gaps.select("start", "end", F.explode(F.sequence(hour(F.col("start.at")), hour(F.col("end.at")))).alias("hour"))
    meanwhile = (
        dated.where(~F.col("finished"))
        .withColumn("hour", hour(F.col("at")))
        .join(covered, "hour")
        .where((F.col("at") > F.col("start.at")) & (F.col("at") < F.col("end.at")))
        .groupBy(F.col("start.start_time").alias("outage_start"))
        .agg(F.count_if("own").alias("unfinished_runs"), F.count_if(~F.col("own")).alias("other_runs"))
    )
    outages = gaps.select(
        F.col("start.start_time").alias("outage_start"),
        F.col("end.start_time").alias("outage_end"),
        ((F.col("end.at") - F.col("start.at")) / per_hour).alias("hours"),
    )
    none = F.lit(0).cast("bigint")
    return outages.join(meanwhile, "outage_start", "left").select(
        "outage_start", "outage_end", "hours",
        F.coalesce("unfinished_runs", none).alias("unfinished_runs"), F.coalesce("other_runs", none).alias("other_runs"),
    )
