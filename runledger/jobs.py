"""Ready-to-run read-only jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds ``runs.parquet``,
``evaluations.parquet``, ``latest_experiments.parquet``, ``ticket_evaluations.parquet`` and
``target_dates.parquet``, reads the tables it needs and applies the default parameters of
``runledger.config``. Keyword arguments override them. A date range ends today and starts 30 days
before its end, and a month is the current one, unless given. Jobs return lazy DataFrames.

"The store" is the rows of the primary store in ``evaluations``; "the log" is ``runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger import config
from runledger.functions.times import date_range
from runledger.operators import analytics, audit, comparison, ingest, reports
from runledger.sources import runs as run_scans
from runledger.sources.stores import scan_stores as _scan_stores
from runledger.sources.tables import TableSet


def _t(spark: SparkSession, data_dir: str) -> TableSet:
    return TableSet(spark, data_dir)


def _log_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.extract_evaluations(_t(spark, data_dir).runs())


def _experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.extract_experiment_runs(_log_evaluations(spark, data_dir))


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return _scan_stores(t.evaluations(), t.ticket_evaluations())


def _target_runs(spark: SparkSession, data_dir: str, project: str = config.PROJECT) -> DataFrame:
    t = _t(spark, data_dir)
    return run_scans.scan_runs_for_dates(t.runs(), t.target_dates(), project)


def _daily(spark, data_dir, start_date, end_date, ticket_type) -> DataFrame:
    start, end = date_range(start_date, end_date, config.REPORT_DAYS)
    return reports.daily_breakdown(_t(spark, data_dir).primary_evaluations(), start, end, ticket_type)


# ---- scans and extraction ------------------------------------------------------------------


def scan_runs(spark, data_dir, start_date=None, end_date=None,
              project=config.PROJECT) -> DataFrame:
    """Runs of one project over an inclusive date range, read with the fixed schema."""
    start, end = date_range(start_date, end_date, config.REPORT_DAYS)
    return run_scans.scan_runs(_t(spark, data_dir).runs(), start, end, project)


def scan_runs_for_dates(spark, data_dir, project=config.PROJECT) -> DataFrame:
    """Runs of one project on the target dates."""
    return _target_runs(spark, data_dir, project)


def scan_stores(spark, data_dir) -> DataFrame:
    """Every evaluation store, current and legacy, as one table tagged by store and source."""
    return _stores(spark, data_dir)


def filter_evaluator_runs(spark, data_dir) -> DataFrame:
    """Runs of the evaluator that produced outputs."""
    return ingest.filter_evaluator_runs(_t(spark, data_dir).runs())


def extract_evaluations(spark, data_dir) -> DataFrame:
    """One flat evaluation per accepted evaluator run of the log."""
    return _log_evaluations(spark, data_dir)


def extract_experiment_runs(spark, data_dir) -> DataFrame:
    """Accepted runs that name an experiment, with its type."""
    return _experiment_runs(spark, data_dir)


def cap_runs(spark, data_dir, cap=config.RUNS_PER_DATE_CAP) -> DataFrame:
    """The newest runs of each date, at most ``cap`` per date."""
    return ingest.cap_runs(_t(spark, data_dir).runs(), cap)


def classify_experiment_names(spark, data_dir) -> DataFrame:
    """Type, family and naming pattern of every experiment text in the log."""
    return ingest.classify_experiment_names(_t(spark, data_dir).runs())


def payload_shape_profile(spark, data_dir) -> DataFrame:
    """Shapes of the three JSON payload columns, to catch schema drift."""
    return analytics.payload_shape_profile(_t(spark, data_dir).runs())


def sync_run_counts(spark, data_dir, start_date=None, end_date=None,
                    project=config.PROJECT) -> DataFrame:
    """The funnel of one sync: rows read, dropped at each filter, produced per table."""
    start, end = date_range(start_date, end_date, config.REPORT_DAYS)
    return ingest.ingest_funnel(_t(spark, data_dir).runs(), start, end, project)


# ---- experiments --------------------------------------------------------------------------


def experiment_run_counts(spark, data_dir) -> DataFrame:
    """Distinct runs per experiment over the whole log."""
    return ingest.experiment_run_counts(_experiment_runs(spark, data_dir))


def latest_experiment_per_family(spark, data_dir) -> DataFrame:
    """Per date and family, the experiment of the latest run, with its run count."""
    return ingest.latest_experiment_per_family(_experiment_runs(spark, data_dir))


def list_experiments(spark, data_dir) -> DataFrame:
    """The stored latest experiments as the views list them."""
    return reports.list_experiments(_t(spark, data_dir).latest_experiments())


def experiment_type_distribution(spark, data_dir) -> DataFrame:
    """Stored latest-experiment rows per experiment type."""
    return reports.experiment_type_distribution(_t(spark, data_dir).latest_experiments())


def naming_pattern_counts(spark, data_dir) -> DataFrame:
    """Stored latest-experiment rows per naming pattern."""
    return reports.naming_pattern_counts(_t(spark, data_dir).latest_experiments())


def naming_pattern_examples(spark, data_dir) -> DataFrame:
    """The first five names of each naming pattern."""
    return reports.naming_pattern_examples(_t(spark, data_dir).latest_experiments())


def experiment_lifespan(spark, data_dir) -> DataFrame:
    """When each experiment ran, and how many runs and tickets it covered."""
    return analytics.experiment_lifespan(_log_evaluations(spark, data_dir))


def experiment_quality_breakdown(spark, data_dir) -> DataFrame:
    """Daily quality counts per experiment."""
    return analytics.experiment_quality_breakdown(_log_evaluations(spark, data_dir))


def experiment_agreement(spark, data_dir) -> DataFrame:
    """How often two experiments give the same verdict on the same ticket."""
    return analytics.experiment_agreement(_log_evaluations(spark, data_dir))


def heavy_experiments_approx(spark, data_dir) -> DataFrame:
    """Experiments that dominate the log, from one pass of a frequent-items sketch."""
    return analytics.heavy_experiments_approx(_experiment_runs(spark, data_dir))


# ---- reports over the store ---------------------------------------------------------------


def evaluation_summary(spark, data_dir) -> DataFrame:
    """Counts and mean scores by date, ticket type, quality and experiment."""
    return reports.evaluation_summary(_t(spark, data_dir).primary_evaluations())


def daily_breakdown(spark, data_dir, start_date=None, end_date=None,
                    ticket_type=config.ALL_TICKET_TYPES) -> DataFrame:
    """Daily quality breakdown per ticket type over a date range."""
    return _daily(spark, data_dir, start_date, end_date, ticket_type)


def key_metrics(spark, data_dir, start_date=None, end_date=None,
                ticket_type=config.ALL_TICKET_TYPES) -> DataFrame:
    """The four headline numbers for a date range and ticket type."""
    return reports.key_metrics(_daily(spark, data_dir, start_date, end_date, ticket_type))


def quality_trend(spark, data_dir, start_date=None, end_date=None,
                  ticket_type=config.ALL_TICKET_TYPES) -> DataFrame:
    """Long-form daily good, bad and ugly counts per ticket type."""
    return reports.quality_trend(_daily(spark, data_dir, start_date, end_date, ticket_type))


def quality_distribution(spark, data_dir) -> DataFrame:
    """Share of stored evaluations per quality label."""
    return reports.quality_distribution(_t(spark, data_dir).primary_evaluations())


def ticket_type_distribution(spark, data_dir) -> DataFrame:
    """Share of stored evaluations per ticket type."""
    return reports.ticket_type_distribution(_t(spark, data_dir).primary_evaluations())


def ticket_type_options(spark, data_dir) -> DataFrame:
    """The values of the ticket-type filter."""
    return reports.ticket_type_options(_t(spark, data_dir).primary_evaluations())


def latest_date(spark, data_dir) -> DataFrame:
    """The store's high-water mark."""
    return reports.latest_date(_t(spark, data_dir).primary_evaluations())


def recent_dates(spark, data_dir) -> DataFrame:
    """The ten latest stored dates."""
    return reports.recent_dates(_t(spark, data_dir).primary_evaluations())


def table_row_counts(spark, data_dir) -> DataFrame:
    """Row counts of the two stored tables."""
    t = _t(spark, data_dir)
    return reports.table_row_counts(t.primary_evaluations(), t.latest_experiments())


def rolling_quality_trend(spark, data_dir) -> DataFrame:
    """Seven-day rolling good rate per ticket type."""
    return reports.rolling_quality_trend(_t(spark, data_dir).primary_evaluations())


def score_histogram(spark, data_dir) -> DataFrame:
    """Stored scores in tenths per ticket type."""
    return reports.score_histogram(_t(spark, data_dir).primary_evaluations())


def score_quantiles_approx(spark, data_dir) -> DataFrame:
    """Approximate median and 90th percentile of stored scores per ticket type."""
    return reports.score_quantiles_approx(_t(spark, data_dir).primary_evaluations())


def excluded_experiments_in_store(spark, data_dir) -> DataFrame:
    """Stored rows of excluded experiments."""
    return reports.excluded_experiments_in_store(_t(spark, data_dir).primary_evaluations())


def duplicate_evaluations(spark, data_dir) -> DataFrame:
    """Runs stored more than once in a store."""
    return reports.duplicate_evaluations(_t(spark, data_dir).evaluations())


# ---- analyses of the log ------------------------------------------------------------------


def distinct_tickets_approx(spark, data_dir) -> DataFrame:
    """Approximate distinct tickets evaluated per day."""
    return analytics.distinct_tickets_approx(_log_evaluations(spark, data_dir))


def ticket_verdict_history(spark, data_dir) -> DataFrame:
    """Per ticket: evaluations, experiments, dates, latest verdict and disagreement."""
    return analytics.ticket_verdict_history(_log_evaluations(spark, data_dir))


def verdict_transitions(spark, data_dir) -> DataFrame:
    """Counts of verdict changes between consecutive evaluations of a ticket."""
    return analytics.verdict_transitions(_log_evaluations(spark, data_dir))


def uncounted_quality_labels(spark, data_dir) -> DataFrame:
    """Quality labels the good, bad and ugly counts ignore."""
    return reports.uncounted_quality_labels(_log_evaluations(spark, data_dir))


def hourly_run_volume(spark, data_dir) -> DataFrame:
    """Runs per hour, project and evaluator."""
    return analytics.hourly_run_volume(_t(spark, data_dir).runs())


# ---- store against log --------------------------------------------------------------------


def reconcile_store_with_runs(spark, data_dir) -> DataFrame:
    """Per date: runs the log says should be stored against runs the store holds."""
    t = _t(spark, data_dir)
    return audit.reconcile_store_with_runs(_log_evaluations(spark, data_dir), t.primary_evaluations())


def unsynced_runs(spark, data_dir) -> DataFrame:
    """Accepted runs up to the latest stored date that the store lacks."""
    t = _t(spark, data_dir)
    return audit.unsynced_runs(_log_evaluations(spark, data_dir), t.primary_evaluations())


def stale_verdicts(spark, data_dir) -> DataFrame:
    """Stored verdicts that no longer match the log."""
    t = _t(spark, data_dir)
    return audit.stale_verdicts(t.primary_evaluations(), _log_evaluations(spark, data_dir))


# ---- gap audit ----------------------------------------------------------------------------


def month_daily_counts(spark, data_dir, month=None) -> DataFrame:
    """Rows per store and date within one month."""
    return audit.month_daily_counts(_stores(spark, data_dir), month)


def flag_target_dates(spark, data_dir, month=None) -> DataFrame:
    """Each store's daily counts of the month, flagged when the date is a target."""
    t = _t(spark, data_dir)
    return audit.flag_target_dates(audit.month_daily_counts(_stores(spark, data_dir), month),
                                   t.target_dates())


def month_experiment_counts(spark, data_dir, month=None) -> DataFrame:
    """Rows per store, date and experiment within one month."""
    return audit.month_experiment_counts(_stores(spark, data_dir), month)


def store_coverage(spark, data_dir, month=None) -> DataFrame:
    """Per store: days of the month with data, targets found and missing."""
    return audit.store_coverage(_stores(spark, data_dir), _t(spark, data_dir).target_dates(), month)


def missing_dates(spark, data_dir) -> DataFrame:
    """Target dates the store lacks."""
    t = _t(spark, data_dir)
    return audit.missing_dates(t.primary_evaluations(), t.target_dates())


def found_dates(spark, data_dir) -> DataFrame:
    """Target dates the store holds."""
    t = _t(spark, data_dir)
    return audit.found_dates(t.primary_evaluations(), t.target_dates())


def run_funnel(spark, data_dir) -> DataFrame:
    """Per target date: runs, the evaluator's runs, those with outputs, and their experiments."""
    t = _t(spark, data_dir)
    return audit.run_funnel(_target_runs(spark, data_dir), t.target_dates())


def diagnose_dates(spark, data_dir) -> DataFrame:
    """Why each target date could be missing."""
    return audit.diagnose_dates(run_funnel(spark, data_dir))


def backfill_recommendation(spark, data_dir) -> DataFrame:
    """One verdict for the whole audit."""
    return audit.backfill_recommendation(diagnose_dates(spark, data_dir))


def sample_runs_per_date(spark, data_dir) -> DataFrame:
    """Up to five example evaluator runs per target date."""
    return audit.sample_runs_per_date(_target_runs(spark, data_dir))


def name_matches_date(spark, data_dir) -> DataFrame:
    """Whether each experiment named on a target date carries that date."""
    return audit.name_matches_date(_target_runs(spark, data_dir))




# ---- data-quality checks ------------------------------------------------------------------


def channel_quality_breakdown(spark, data_dir) -> DataFrame:
    """Daily quality counts per conversation channel of the ticket."""
    return analytics.channel_quality_breakdown(_t(spark, data_dir).runs())


def near_miss_labels(spark, data_dir) -> DataFrame:
    """Labels that differ only by case or surrounding blanks."""
    return analytics.near_miss_labels(_t(spark, data_dir).runs(), _log_evaluations(spark, data_dir))


def experiment_score_trend(spark, data_dir) -> DataFrame:
    """Day-over-day mean score of each family's winning experiment."""
    return analytics.experiment_score_trend(_log_evaluations(spark, data_dir))


# ---- comparisons of experiments -------------------------------------------------------------


def experiment_adjusted_scores(spark, data_dir) -> DataFrame:
    """Mean score per experiment of the log, adjusted for how hard its tickets are."""
    return comparison.experiment_adjusted_scores(_log_evaluations(spark, data_dir))


def ticket_regressions(spark, data_dir) -> DataFrame:
    """Tickets that a family's newest experiment judges bad and the one before judged good."""
    return comparison.ticket_regressions(_log_evaluations(spark, data_dir))


def comment_terms(spark, data_dir) -> DataFrame:
    """Words that set comments on bad answers apart from those on good ones."""
    return comparison.comment_terms(_log_evaluations(spark, data_dir))


def compare_with_baseline(spark, data_dir, baseline) -> DataFrame:
    """Experiments that answer better or worse than a baseline experiment on the same tickets."""
    return comparison.compare_with_baseline(_log_evaluations(spark, data_dir), baseline)


def failure_segments(spark, data_dir) -> DataFrame:
    """Bad answers against those expected, per ticket type, channel, family, weekday and combination."""
    evaluations = ingest.extract_evaluations(_t(spark, data_dir).runs(), input_fields=("channel",))
    return comparison.failure_segments(evaluations)


def evaluator_outages(spark, data_dir, hours=config.OUTAGE_HOURS) -> DataFrame:
    """When the evaluator finished nothing for hours, and whether anything else ran."""
    return audit.evaluator_outages(_t(spark, data_dir).runs(), hours)
