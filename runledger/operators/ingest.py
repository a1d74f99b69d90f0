"""From raw runs to evaluations and experiment runs.

The evaluator's runs that produced outputs become one flat evaluation each: ticket, verdict,
experiment and day. Runs that name an experiment also feed the latest-experiment tracking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger import config
from runledger.functions import names, payload
from runledger.operators.ranking import top_per_group


def filter_evaluator_runs(runs: DataFrame, evaluator: str = config.EVALUATOR) -> DataFrame:
    """Runs of the evaluator (exact name) whose outputs are a JSON object with a key."""
    return runs.where((F.col("name") == evaluator) & payload.has_outputs("outputs"))


def extract_evaluations(
    runs: DataFrame,
    project: str | None = config.PROJECT,
    evaluator: str = config.EVALUATOR,
    excluded_prefix: str = config.EXCLUDED_PREFIX,
    carry: tuple[str, ...] = (),
    input_fields: tuple[str, ...] = (),
) -> DataFrame:
    """One evaluation per accepted run.

    Accepted: the project (if given), a start_time, the evaluator's name, outputs with a key, and
    an experiment not starting with the excluded prefix (null names stay). Ticket, verdict and
    experiment come from the payloads; absent keys give nulls and text is kept as it is.
    ``carry`` names extra input columns passed through unchanged; ``input_fields`` adds
    top-level keys of ``inputs`` that hold text, as columns of the same name.
    """
    scoped = runs.where(F.col("start_time").isNotNull() & (F.col("name") == evaluator))
    if project is not None:
        scoped = scoped.where(F.col("project") == project)
    # As elements that explode keeps or drops, payloads are parsed once; Spark would parse them again for a
    # filter, which it moves before the projection.
    verdict = F.struct(
        payload.top_level("outputs").alias("out"),
        payload.experiment_text(payload.top_level("metadata")).alias("experiment"),
    )
    accepted = F.filter(
        F.array(verdict),
        lambda v: payload.is_object_with_keys(v["out"]) & ~names.is_excluded(v["experiment"], excluded_prefix),
    )
    parsed = scoped.select("id", "start_time", "inputs", *carry, F.explode(accepted).alias("_run")).select(
        "id", "start_time", payload.parsed_inputs("inputs", input_fields).alias("_in"), "_run", *carry
    )
    ticket_id, ticket_type = payload.ticket_fields(F.col("_in"))
    quality, comment, score = payload.verdict_fields(F.col("_run.out"))
    return parsed.select(
        F.to_date("start_time").alias("date"),
        ticket_id.alias("ticket_id"),
        ticket_type.alias("ticket_type"),
        quality.alias("quality"),
        comment.alias("comment"),
        score.alias("score"),
        F.col("_run.experiment").alias("experiment_name"),
        F.col("id").alias("run_id"),
        F.col("start_time"),
        F.lit(evaluator).alias("evaluation_key"),
        *carry,
        *[payload.as_text(F.col("_in")[k]).alias(k) for k in input_fields],
    )


def extract_experiment_runs(evaluations: DataFrame) -> DataFrame:
    """Evaluations that name an experiment, with the experiment's type; copies stay."""
    return evaluations.where(names.is_named(F.col("experiment_name"))).select(
        "date",
        names.experiment_type(F.col("experiment_name")).alias("experiment_type"),
        "experiment_name",
        "start_time",
        "run_id",
    )


def experiment_run_counts(experiment_runs: DataFrame) -> DataFrame:
    """Distinct runs per experiment name over the whole input (copies count once)."""
    return experiment_runs.groupBy("experiment_name").agg(
        F.count_distinct("run_id").alias("run_count")
    )


def latest_experiment_per_family(experiment_runs: DataFrame) -> DataFrame:
    """Per date and family, the experiment of the latest run, with its whole-input run count.

    Ties on start_time go to the lowest run_id. Runs whose name has no family are dropped, so
    there are at most three rows per date; date plus type is not a key.

    One scan and one aggregation: grouping sets compute both the distinct runs per name and the
    winner per (date, family) (the minimum of a newest-first sort key, combined map-side).
    A window over the name, spanning one count row and that name's winning days, then gives
    each winner its count without a join. The run count only matters for winners, which always
    have a family, so rows without one are dropped first.
    """
    from runledger.functions.times import epoch_micros

    fam = experiment_runs.withColumn(
        "family", names.experiment_family(F.col("experiment_name"))
    ).where(F.col("family").isNotNull())
    newest_first = F.struct(
        (-epoch_micros(F.col("start_time"))).alias("_t"),
        F.col("run_id"),
        F.col("experiment_name"),
        F.col("start_time"),
    )
    both = fam.groupingSets(
        [["experiment_name"], ["date", "family"]], "experiment_name", "date", "family"
    ).agg(
        F.count_distinct("run_id").alias("run_count"),
        F.min(newest_first).alias("_best"),
        F.grouping_id().alias("_set"),
    )
    # _set 3: grouped by experiment_name only; _set 4: grouped by date and family.
    name = F.when(F.col("_set") == 3, F.col("experiment_name")).otherwise(
        F.col("_best.experiment_name")
    )
    by_name = Window.partitionBy("_name")
    attached = (
        both.withColumn("_name", name)
        .withColumn("_count", F.max(F.when(F.col("_set") == 3, F.col("run_count"))).over(by_name))
        .where(F.col("_set") == 4)
    )
    return attached.select(
        "date",
        "family",
        names.experiment_type(F.col("_name")).alias("experiment_type"),
        F.col("_name").alias("experiment_name"),
        F.col("_best.start_time").alias("start_time"),
        F.col("_count").alias("run_count"),
    )


def classify_experiment_names(runs: DataFrame) -> DataFrame:
    """How the type, family and naming-pattern classifiers read each experiment text."""
    named = runs.select(
        payload.experiment_text(payload.top_level("metadata")).alias("experiment_name")
    ).where(F.col("experiment_name").isNotNull())
    counts = named.groupBy("experiment_name").agg(F.count(F.lit(1)).alias("run_count"))
    name = F.col("experiment_name")
    return counts.select(
        "experiment_name",
        names.experiment_type(name).alias("experiment_type"),
        names.experiment_family(name).alias("family"),
        names.naming_pattern(name).alias("pattern"),
        "run_count",
    )


def newest_runs(runs: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest runs (start_time descending, then id), as a capped listing would give.

    A global top-k: each partition keeps its own top ``n`` before a single merge.
    """
    return runs.where(F.col("start_time").isNotNull()).orderBy(
        F.col("start_time").desc(), F.col("id").asc()
    ).limit(n)


def cap_runs(
    runs: DataFrame, cap: int = config.RUNS_PER_DATE_CAP, project: str = config.PROJECT
) -> DataFrame:
    """The newest ``cap`` distinct (id, start_time) runs of each date, before any other filter."""
    pairs = (
        runs.where((F.col("project") == project) & F.col("start_time").isNotNull())
        .select("id", "start_time")
        .distinct()
        .withColumn("date", F.to_date("start_time"))
    )
    ranked = top_per_group(
        pairs, ["date"], [F.col("start_time").desc(), F.col("id").asc()], cap
    )
    return ranked.select("date", "id", "start_time", F.col("rank").cast("int").alias("rank"))


def ingest_funnel(
    runs: DataFrame,
    start_date,
    end_date,
    project: str = config.PROJECT,
    evaluator: str = config.EVALUATOR,
    excluded_prefix: str = config.EXCLUDED_PREFIX,
) -> DataFrame:
    """Counts of one sync's funnel, in one pass over the project's runs (copies count)."""
    from runledger.functions.times import day_start, next_day_start

    ts = F.col("start_time")
    in_range = (ts >= day_start(start_date)) & (ts < next_day_start(end_date))
    meta = payload.experiment_text(payload.top_level("metadata"))
    accepted = in_range & (F.col("name") == evaluator) & payload.has_outputs("outputs")
    excluded = accepted & names.is_excluded(meta, excluded_prefix)
    kept = accepted & ~names.is_excluded(meta, excluded_prefix)
    return runs.where(F.col("project") == project).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(ts.isNull()).alias("undated"),
        F.count_if(in_range).alias("in_range"),
        F.count_if(accepted).alias("evaluator_with_outputs"),
        F.count_if(excluded).alias("excluded"),
        F.count_if(kept).alias("evaluations"),
        F.count_if(kept & names.is_named(meta)).alias("experiment_runs"),
        F.count_distinct(F.when(kept, F.col("id"))).alias("distinct_runs"),
    )
