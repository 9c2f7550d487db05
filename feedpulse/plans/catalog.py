"""Ready-to-run jobs over a data folder holding the logs and registries as Parquet.

Each function takes ``(spark, data_dir)`` and returns the job's result as a lazy DataFrame.
Parameters default to the standard analysis of the data at hand:

* reports are produced for the day after the latest event day (``as_of``), so ``D`` is
  the latest day with feed rows;
* the daily ETL processes that day ``D``; backfills and all-days views cover every day;
* the A/B analysis is experiment 2, the A/A check experiment 1, the campaign 103 and the
  audience drop 2024-06-22 (the standard cases of the analysis).

Jobs that own a table (ETL, ingestion, reports, verdicts) write it under
``dataset_tables(spark, data_dir)`` with dynamic partition overwrite and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import as_date, day_of
from feedpulse.plans import aa, audience, engagement, experiments, ingest, kpis, monitoring, reports, slices, users
from feedpulse.session import dataset_tables, materialize
from feedpulse.sources import loads
from feedpulse.sources.logs import SCHEMAS, read_campaigns, read_experiments, read_feed, read_messages, read_traffic, table_path
from feedpulse.sources.tables import overwrite_partitions

AB_EXPERIMENT = 2
AA_EXPERIMENT = 1
CAMPAIGN = 103
DROP_DAY = dt.date(2024, 6, 22)
FORECAST_WEEK = dt.date(2024, 6, 24)
AA_SAMPLE = 500
AA_REPLICATES = 10_000
BOOTSTRAP_REPLICATES = 2000
SEED = 20240531


# ---------------------------------------------------------------- parameters


def latest_event_day(feed: DataFrame) -> dt.date:
    """The latest calendar day with a feed row: from the partitions of a log kept by ``event_date``, else from all times."""
    day = F.col("event_date").cast("date") if "event_date" in feed.columns else day_of("time")
    return feed.select(F.max(day).alias("d")).first()["d"]


def default_as_of(spark: SparkSession, data_dir: str) -> dt.date:
    """The day after the latest feed event day. Scheduled runs pass their date and skip this scan."""
    return latest_event_day(read_feed(spark, data_dir)) + dt.timedelta(days=1)


def _as_of(spark: SparkSession, data_dir: str, as_of) -> dt.date:
    """An explicit report date, or the day after the latest event day when none is given."""
    return as_date(as_of) if as_of is not None else default_as_of(spark, data_dir)


def _date_range(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    f = read_feed(spark, data_dir).select(day_of("time").alias("d"))
    m = read_messages(spark, data_dir).select(day_of("time").alias("d"))
    r = f.unionByName(m).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return r["lo"], r["hi"]


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


def _ab_units(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, segments=(),
              shared: bool = False, tests: bool = False) -> DataFrame:
    """The experiment's units; ``shared=True`` checkpoints them for jobs that read them in several
    branches, ``tests=True`` sets them up as control–treatment pairs."""
    exps = experiments.experiments_from_registry(read_experiments(spark, data_dir), [experiment_id])
    units = experiments.experiment_units(read_feed(spark, data_dir), exps, segments)
    units = experiments.paired(units, exps) if tests else units
    return materialize(units) if shared else units


# ---------------------------------------------------------------- KPIs and reports


def feed_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Yesterday's feed snapshot: DAU, likes, views and pooled CTR (2 places); one row even for an empty day."""
    return kpis.feed_kpis(read_feed(spark, data_dir), _as_of(spark, data_dir, as_of))


def feed_kpi_series(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Feed DAU, likes, views and CTR (3 places) for each day of the trailing week that has rows."""
    return kpis.feed_kpi_series(read_feed(spark, data_dir), _as_of(spark, data_dir, as_of))


def feed_kpis_dod(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Yesterday's likes, views and touched posts with percent change from exactly the day before."""
    return kpis.feed_kpis_dod(read_feed(spark, data_dir), _as_of(spark, data_dir, as_of))


def messenger_kpis_dod(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Yesterday's distinct senders (labelled messages_sent) with percent change, plus the row count."""
    return kpis.messenger_kpis_dod(read_messages(spark, data_dir), _as_of(spark, data_dir, as_of))


def cross_service_dau_dod(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Yesterday's feed users who have sent a message at any time, with percent change."""
    return kpis.cross_service_dau_dod(read_feed(spark, data_dir), message_senders(spark, data_dir), _as_of(spark, data_dir, as_of))


def feed_content_series(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily likes, views and touched posts over the trailing week."""
    return kpis.feed_content_series(read_feed(spark, data_dir), _as_of(spark, data_dir, as_of))


def messenger_series(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily distinct senders and message rows over the trailing week."""
    return kpis.messenger_series(read_messages(spark, data_dir), _as_of(spark, data_dir, as_of))


def cross_service_dau_series(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily feed users who have sent a message at any time, over the trailing week."""
    return kpis.cross_service_dau_series(read_feed(spark, data_dir), message_senders(spark, data_dir), _as_of(spark, data_dir, as_of))


def cross_service_dau_no_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cross-service DAU counting only senders whose first message came by that day."""
    return kpis.cross_service_dau_no_lookahead(read_feed(spark, data_dir), message_senders(spark, data_dir))


def kpi_dod_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app KPI for every day with data, with change against exactly the previous calendar day."""
    return kpis.kpi_dod_history(*_logs(spark, data_dir), message_senders(spark, data_dir))


def _publish(spark: SparkSession, df: DataFrame, path: str, key: str, value) -> DataFrame:
    overwrite_partitions(df, path, [key])
    back = spark.read.parquet(path).where(F.col(key) == F.lit(value))
    return back.select(*[F.col(c).cast(t) for c, t in df.dtypes])


def report_series(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Chart data of both daily reports in long format (report, metric, day, value)."""
    feed, msgs = _logs(spark, data_dir)
    as_of = _as_of(spark, data_dir, as_of)
    return reports.report_series(feed, msgs, as_of, daily=reports.trailing_daily(feed, msgs, as_of, known_senders=message_senders(spark, data_dir)))


def feed_report(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Build the feed report row and its chart data, store both per report date, return the row."""
    feed = read_feed(spark, data_dir)
    as_of = _as_of(spark, data_dir, as_of)
    root = dataset_tables(spark, data_dir)
    chart = kpis.feed_kpi_series(feed, as_of).withColumn("report_date", F.lit(as_of))
    overwrite_partitions(chart, f"{root}/feed_report_chart", ["report_date"])
    return _publish(spark, reports.feed_report(feed, as_of), f"{root}/feed_report", "report_date", as_of)


def app_report(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Build the whole-app report row and its chart data, store both per report date, return the row."""
    feed, msgs = _logs(spark, data_dir)
    as_of = _as_of(spark, data_dir, as_of)
    root = dataset_tables(spark, data_dir)
    daily = reports.trailing_daily(feed, msgs, as_of, known_senders=message_senders(spark, data_dir))
    chart = reports.report_series(feed, msgs, as_of, daily=daily).withColumn("report_date", F.lit(as_of))
    overwrite_partitions(chart, f"{root}/report_series", ["report_date"])
    row = reports.app_report(feed, msgs, as_of, daily=daily)
    return _publish(spark, row, f"{root}/app_report", "report_date", as_of)


# ---------------------------------------------------------------- daily ETL and slices


def feed_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: feed likes, views and the user's attribute maxima."""
    return slices.feed_user_day(read_feed(spark, data_dir))


def message_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and day: messenger counters with the sender-based received rule and attributes."""
    return slices.message_user_day(read_messages(spark, data_dir))


def message_user_day_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: messages truly sent and received, with distinct partners on each side."""
    return slices.message_user_day_inbound(read_messages(spark, data_dir))


def user_day_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-safe full outer merge of feed and messenger user-days, counters zero-filled."""
    return slices.user_day_merged(*_logs(spark, data_dir))


def _slices_of(spark: SparkSession, data_dir: str, dim: str) -> DataFrame:
    return slices.dimension_slices(slices.user_day_merged(*_logs(spark, data_dir)), [dim])


def slices_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and os value: sums of the six user-day counters, in the slice table's long format."""
    return _slices_of(spark, data_dir, "os")


def slices_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and gender value: sums of the six user-day counters, in the slice table's long format."""
    return _slices_of(spark, data_dir, "gender")


def slices_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and exact age: sums of the six user-day counters, in the slice table's long format."""
    return _slices_of(spark, data_dir, "age")


def slice_table(spark: SparkSession, data_dir: str, name: str = "slices") -> str:
    return f"{dataset_tables(spark, data_dir)}/{name}"


def _write_slices(spark: SparkSession, df: DataFrame, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Replace every day of the range in a slice table, days without slices too, and return the range."""
    df = materialize(df)  # a few rows a day
    found = {r[0] for r in df.select("event_date").distinct().collect()}
    if found:
        overwrite_partitions(df, path, ["event_date"])
    for day in (start + dt.timedelta(days=i) for i in range((end - start).days + 1)):
        if day not in found:
            df.where(F.col("event_date") == day).drop("event_date").write.mode("overwrite").parquet(f"{path}/event_date={day}")
    back = spark.read.parquet(path).where(F.col("event_date").between(F.lit(start), F.lit(end)))
    return back.select(*[F.col(c).cast(t) for c, t in df.dtypes])


def run_daily_etl(spark: SparkSession, data_dir: str, day: dt.date, path: str | None = None) -> DataFrame:
    """Compute one day's slices from both logs and replace that day in the slice table."""
    feed, msgs = _logs(spark, data_dir)
    path = path or slice_table(spark, data_dir)
    return _write_slices(spark, slices.daily_slices(feed, msgs, day, day), path, day, day)


def daily_slices_etl(spark: SparkSession, data_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """The daily ETL for one day: os, gender and age slices written to the slice table (day replaced)."""
    d = as_date(day) if day is not None else latest_event_day(read_feed(spark, data_dir))
    return run_daily_etl(spark, data_dir, d)


def daily_slices_backfill(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Backfill ``start … end`` (default: every event day) in one plan, each day as the daily ETL computes it."""
    feed, msgs = _logs(spark, data_dir)
    lo, hi = (as_date(start), as_date(end)) if start is not None and end is not None else _date_range(spark, data_dir)
    path = slice_table(spark, data_dir)
    return _write_slices(spark, slices.daily_slices(feed, msgs, lo, hi), path, lo, hi)


def daily_slices_inbound(spark: SparkSession, data_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Slices of one day with true received counts (receivers placed by their own attributes)."""
    feed, msgs = _logs(spark, data_dir)
    d = as_date(day) if day is not None else latest_event_day(feed)
    path = slice_table(spark, data_dir, "slices_inbound")
    return _write_slices(spark, slices.inbound_slices(feed, msgs, d, d), path, d, d)


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and event day: rows that landed after the next-day 07:00 load, which it never saw."""
    return slices.late_arrivals_by_day(*_logs(spark, data_dir))


def default_mark(spark: SparkSession, data_dir: str) -> dt.datetime:
    """High-water mark of the latest scheduled load: the day after the latest event day, 07:00."""
    return dt.datetime.combine(default_as_of(spark, data_dir), dt.time(7))


def slices_late_rerun(spark: SparkSession, data_dir: str, mark: dt.datetime | None = None) -> DataFrame:
    """Recompute and replace only the days that gained rows after ``mark`` (default: the stored one); store the new mark."""
    from feedpulse.plans.rerun import last_mark, rerun_late_days

    feed, msgs = _logs(spark, data_dir)
    marks = f"{dataset_tables(spark, data_dir)}/load_marks"
    mark = mark or last_mark(spark, marks) or default_mark(spark, data_dir)
    return rerun_late_days(spark, feed, msgs, mark, slice_table(spark, data_dir), marks)


def daily_run(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The scheduled daily work for one report date: the ETL of ``D`` and both reports.

    Each part writes its own table; the returned DataFrames are what was written.
    """
    report_date = _as_of(spark, data_dir, as_of)
    d = report_date - dt.timedelta(days=1)
    return {
        "slices": run_daily_etl(spark, data_dir, d),
        "feed_report": feed_report(spark, data_dir, report_date),
        "app_report": app_report(spark, data_dir, report_date),
    }


# ---------------------------------------------------------------- ingestion


def _ingest(spark: SparkSession, data_dir: str, name: str, tag: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Load the log's new files in one pass: valid rows under ``rejected=false``, the others under ``rejected=true``, by event day."""
    table = f"{dataset_tables(spark, data_dir)}/{name}_clean"

    def write(rows: DataFrame, folder: str, before: list[str]) -> list[str]:
        tagged = tag(rows).withColumn("rejected", F.col("reject_reason").isNotNull())
        tagged.hint("rebalance", "rejected", "event_date").write.partitionBy("rejected", "event_date").parquet(folder)
        return [*before, folder]

    loads.load_new_files(spark, table_path(data_dir, name), name, table, write)
    tagged = tag(spark.createDataFrame([], SCHEMAS[name]))
    schema = T.StructType([*tagged.schema, T.StructField("rejected", T.BooleanType())])
    return loads.read_rows(spark, table, schema).select(*tagged.columns)


def feed_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate new feed rows, load valid ones by event day and quarantine the rest with a reason; returns all loaded rows."""
    return _ingest(spark, data_dir, "feed_actions", ingest.tag_feed_rows)


def message_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate new message rows, load valid ones by event day and quarantine rows without a receiver; returns all loaded rows."""
    return _ingest(spark, data_dir, "message_actions", ingest.tag_message_rows)


def feed_actions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed event: repeated deliveries collapsed, first arrival kept, deliveries counted."""
    return ingest.dedup_deliveries(read_feed(spark, data_dir))


def message_actions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message: repeated deliveries collapsed, first arrival kept, deliveries counted."""
    return ingest.dedup_deliveries(read_messages(spark, data_dir))


# ---------------------------------------------------------------- users


def user_activity(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored activity table of a log's users, first brought up to date with the log's new files.

    A load rewrites only the blocks of days that its rows fall into.
    """
    table = f"{dataset_tables(spark, data_dir)}/{name}_users"

    def write(rows: DataFrame, folder: str, before: list[str]) -> list[str]:
        new = materialize(users.activity(rows))
        touched = sorted(f"part={r.block}" for r in new.select("block").distinct().collect())
        stored = [p for p in before if p.rsplit("/", 1)[1] in touched]
        old = loads.read_rows(spark, table, users.ACTIVITY_SCHEMA, stored)
        users.merge(new, old).withColumn("part", F.col("block")).write.partitionBy("part").parquet(folder)
        return [p for p in before if p not in stored] + [f"{folder}/{part}" for part in touched]

    loads.load_new_files(spark, table_path(data_dir, name), name, table, write, merges=True)
    return loads.read_rows(spark, table, users.ACTIVITY_SCHEMA)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last use of each service and current attributes of every user, kept as a table and merged forward."""
    return users.profiles(user_activity(spark, data_dir, "feed_actions"), user_activity(spark, data_dir, "message_actions"))


def message_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who ever sent a message and when first, from the stored table and new message files alone."""
    return users.senders(user_activity(spark, data_dir, "message_actions"))


# ---------------------------------------------------------------- audience


def feed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, views, likes, CTR and touched posts per day, Monday week and month."""
    return audience.feed_overview(read_feed(spark, data_dir))


def feed_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed metrics per 15-minute interval aligned to midnight."""
    return audience.feed_intraday(read_feed(spark, data_dir))


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: users of the feed only, of the messenger only (as senders), of both, and in total."""
    return audience.service_overlap(*_logs(spark, data_dir))


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-day cohort, by its source, active exactly k days later."""
    return audience.retention_by_source(read_feed(spark, data_dir))


def cohort_quality(spark: SparkSession, data_dir: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """Size, day-1 and day-7 retention and first-week CTR of a campaign's cohort against all other users."""
    c = read_campaigns(spark, data_dir).where(F.col("campaign_id") == campaign_id).first()
    if c is None:
        raise KeyError(f"campaign {campaign_id} not in the registry")
    return audience.cohort_quality(read_feed(spark, data_dir), c.source, c.start_date, c.end_date, c.target_country)


def audience_drop(spark: SparkSession, data_dir: str, day: dt.date = DROP_DAY) -> DataFrame:
    """Per audience segment: the day's DAU against its trailing 7-day mean, ranked by loss."""
    return audience.audience_drop(read_feed(spark, data_dir), day)


def weekly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Monday week: new, returning and gone users."""
    return audience.weekly_audience(user_activity(spark, data_dir, "feed_actions"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of app use across feed and messenger, ended by pauses of more than 30 minutes."""
    return engagement.user_sessions(*_logs(spark, data_dir))


def post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: reach, views, likes and CTR, and how much of it came in the first 24 hours."""
    return engagement.post_performance(read_feed(spark, data_dir))


def churn_forecast(spark: SparkSession, data_dir: str, week: dt.date | str = FORECAST_WEEK) -> DataFrame:
    """For each feed user of the week before, the chance of being gone in the week that starts on ``week``."""
    return engagement.churn_forecast(read_feed(spark, data_dir), week)


def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute intervals whose audience, views, likes or messages fall far outside the week before."""
    return monitoring.metric_alerts(*_logs(spark, data_dir))


# ---------------------------------------------------------------- A/B analysis


def experiment_srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's arm sizes against the planned traffic split."""
    return monitoring.experiment_srm_check(read_feed(spark, data_dir), read_experiments(spark, data_dir), read_traffic(spark, data_dir))


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, messaging and return of users in treatment against control, for every experiment."""
    exps = experiments.experiments_from_registry(read_experiments(spark, data_dir))
    return monitoring.experiment_guardrails(*_logs(spark, data_dir), exps)


def experiment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest change in CTR, likes and views per user that a test of one to four weeks can detect."""
    feed = read_feed(spark, data_dir)
    return experiments.experiment_plan(feed, latest_event_day(feed))


def user_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Experiment units: likes, views and CTR per arm and user over the experiment's period."""
    return _ab_units(spark, data_dir, experiment_id).select("exp_group", "user_id", "likes", "views", "ctr")


def user_ctr_segments(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Experiment units split by os, source, gender and country as stored."""
    return _ab_units(spark, data_dir, experiment_id, segments=experiments.SEGMENTS).select(
        "exp_group", "user_id", *experiments.SEGMENTS, "likes", "views", "ctr"
    )


def pooled_ctr_by_arm(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Per arm: pooled CTR (sum of likes over sum of views) against the mean of user CTR."""
    return experiments.pooled_ctr_by_arm(_ab_units(spark, data_dir, experiment_id)).drop("experiment_id")


def arm_summary(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Per arm and metric (likes, views, CTR): count, mean, std, min, quartiles and max."""
    return experiments.arm_summary(_ab_units(spark, data_dir, experiment_id, shared=True)).drop("experiment_id")


def ctr_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Histogram of unit CTR per arm on 50 shared bins."""
    return experiments.ctr_histogram(_ab_units(spark, data_dir, experiment_id, shared=True)).drop("experiment_id")


def ctr_segment_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Histogram of segmented unit CTR per arm and segment value on 50 shared bins."""
    units = _ab_units(spark, data_dir, experiment_id, segments=experiments.SEGMENTS, shared=True)
    return experiments.ctr_segment_histogram(units).drop("experiment_id")


def smoothed_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Per unit, CTR shrunk toward its own arm's pooled CTR (alpha 5)."""
    return experiments.smoothed_ctr(_ab_units(spark, data_dir, experiment_id)).select(
        "exp_group", "user_id", "likes", "views", "ctr", "smoothed_ctr"
    )


def smoothed_ctr_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Per arm, histograms of raw and smoothed CTR on shared bins."""
    return experiments.smoothed_ctr_histogram(_ab_units(spark, data_dir, experiment_id, shared=True)).drop("experiment_id")


def welch_ttest_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Welch t-test of unit CTR, control against treatment."""
    return experiments.welch_by_role(_ab_units(spark, data_dir, experiment_id, tests=True), "ctr").drop("experiment_id")


def welch_ttest_by_segment(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Welch t-test of unit CTR within each os, source, gender and country value."""
    units = _ab_units(spark, data_dir, experiment_id, segments=experiments.SEGMENTS, tests=True)
    return experiments.welch_by_segment(units).drop("experiment_id")


def smoothed_ttest(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Welch t-test of smoothed unit CTR, control against treatment."""
    sm = experiments.smoothed_ctr(_ab_units(spark, data_dir, experiment_id, shared=True, tests=True))
    return experiments.welch_by_role(sm, "smoothed_ctr").drop("experiment_id")


def mann_whitney_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Two-sided Mann–Whitney test of unit CTR, control against treatment."""
    return experiments.mann_whitney_by_role(_ab_units(spark, data_dir, experiment_id, shared=True, tests=True), "ctr").drop("experiment_id")


def ctr_midranks(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Pooled mid-ranks of unit CTR across both arms, ties averaged."""
    return experiments.ctr_midranks(_ab_units(spark, data_dir, experiment_id, shared=True)).select("exp_group", "user_id", "ctr", "mid_rank")


def bucket_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Users hashed into 50 buckets (XXH64, seed 0); pooled CTR per arm and bucket."""
    return experiments.bucket_ctr(_ab_units(spark, data_dir, experiment_id)).select(
        "exp_group", F.col("bucket").cast("int"), "users", "likes", "views", "bucket_ctr"
    )


def bucket_arm_means(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Per arm: unweighted mean of bucket CTR against the pooled CTR."""
    return experiments.bucket_arm_means(experiments.bucket_ctr(_ab_units(spark, data_dir, experiment_id))).drop("experiment_id")


def bucket_ttest(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Welch t-test of bucket CTR, control against treatment."""
    b = experiments.bucket_ctr(_ab_units(spark, data_dir, experiment_id, tests=True))
    return experiments.welch_by_role(b, "bucket_ctr").drop("experiment_id")


def bucket_mann_whitney(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Mann–Whitney test of bucket CTR, control against treatment."""
    b = experiments.bucket_ctr(_ab_units(spark, data_dir, experiment_id, shared=True, tests=True))
    return experiments.mann_whitney_by_role(b, "bucket_ctr").drop("experiment_id")


def _replicates(spark: SparkSession, data_dir: str, experiment_id: int, stored: bool) -> DataFrame:
    """The bootstrap replicates of an experiment, kept as a table by arm and replicate; ``stored`` reads an earlier run's."""
    path = f"{dataset_tables(spark, data_dir)}/bootstrap_replicates/experiment_id={experiment_id}"
    if not stored:
        reps = experiments.bootstrap_replicates(_ab_units(spark, data_dir, experiment_id), BOOTSTRAP_REPLICATES, SEED)
        reps.drop("experiment_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).withColumn("experiment_id", F.lit(experiment_id).cast("long"))


def poisson_bootstrap(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Poisson bootstrap of each arm's pooled CTR: 2,000 replicates per arm, kept as a table."""
    return _replicates(spark, data_dir, experiment_id, False).select("exp_group", "replicate", "ctr")


def _one_pair(spark: SparkSession, data_dir: str, experiment_id: int) -> None:
    """Raise if the experiment has more than one control–treatment pair."""
    e = experiments.experiments_from_registry(read_experiments(spark, data_dir), [experiment_id])[0]
    _ = e.control, e.treatment


def bootstrap_difference(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, stored: bool = False) -> DataFrame:
    """Per bootstrap replicate, treatment minus control CTR, summarised with a 95% interval."""
    _one_pair(spark, data_dir, experiment_id)
    return experiments.bootstrap_summary(_replicates(spark, data_dir, experiment_id, stored)).drop("experiment_id")


def bootstrap_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, stored: bool = False) -> DataFrame:
    """Histograms of the bootstrap replicates per arm and of their differences."""
    _one_pair(spark, data_dir, experiment_id)
    return experiments.bootstrap_histogram(_replicates(spark, data_dir, experiment_id, stored)).drop("experiment_id")


def ab_test_run(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """All six tests on units computed once; the verdicts are stored per experiment."""
    _one_pair(spark, data_dir, experiment_id)
    units = _ab_units(spark, data_dir, experiment_id, tests=True).persist()
    verdicts = experiments.ab_verdicts(units, replicates=BOOTSTRAP_REPLICATES, seed=SEED)
    path = f"{dataset_tables(spark, data_dir)}/ab_verdicts"
    overwrite_partitions(verdicts, path, ["experiment_id"])
    units.unpersist()
    back = spark.read.parquet(path).where(F.col("experiment_id") == experiment_id)
    return back.select(
        "test", *[F.col(c).cast("double") for c in ["statistic", "p_value", "ci_low", "ci_high"]],
        F.col("reject").cast("boolean"),
    )


def experiment_tests_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five deterministic CTR tests for every experiment in the registry, with verdicts."""
    exps = experiments.experiments_from_registry(read_experiments(spark, data_dir))
    units = materialize(experiments.paired(experiments.experiment_units(read_feed(spark, data_dir), exps), exps))
    return experiments.deterministic_tests(units).select(
        "experiment_id", "test", "n_control", "n_treatment", "statistic", "p_value", "reject"
    )


# ---------------------------------------------------------------- A/A check


def _aa(spark: SparkSession, data_dir: str):
    exps = experiments.experiments_from_registry(read_experiments(spark, data_dir), [AA_EXPERIMENT])
    units = experiments.experiment_units(read_feed(spark, data_dir), exps)
    return exps[0], units


def aa_subsamples(spark: SparkSession, data_dir: str, size: int = AA_SAMPLE, replicates: int = AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """A/A resampling: 10,000 independent samples of 500 distinct users per arm."""
    e, units = _aa(spark, data_dir)
    return aa.aa_subsamples(units, size, replicates, seed, [e.control, e.treatment]).select("exp_group", "replicate", "user_id")


def aa_pvalues(spark: SparkSession, data_dir: str, size: int = AA_SAMPLE, replicates: int = AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """One Welch p-value per A/A replicate."""
    e, units = _aa(spark, data_dir)
    return aa.aa_pvalues_from_units(units, e.control, e.treatment, size, replicates, seed)


def false_positive_rate(spark: SparkSession, data_dir: str, size: int = AA_SAMPLE, replicates: int = AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """Share of A/A replicates rejecting at alpha 0.05, to judge the traffic splitter."""
    return aa.false_positive_rate(aa_pvalues(spark, data_dir, size, replicates, seed))


def pvalue_histogram(spark: SparkSession, data_dir: str, size: int = AA_SAMPLE, replicates: int = AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """A/A p-values in 50 equal bins on [0, 1], to check they are close to uniform."""
    return aa.pvalue_histogram(aa_pvalues(spark, data_dir, size, replicates, seed))


def aa_test_run(spark: SparkSession, data_dir: str, size: int = AA_SAMPLE, replicates: int = AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """The A/A check end to end; p-values and their histogram are kept as side tables."""
    e, units = _aa(spark, data_dir)
    root = dataset_tables(spark, data_dir)
    pv_path = f"{root}/aa_pvalues/experiment_id={e.experiment_id}"
    pv = aa.aa_pvalues_from_units(units, e.control, e.treatment, size, replicates, seed)
    pv.write.mode("overwrite").parquet(pv_path)
    stored = spark.read.parquet(pv_path)
    aa.pvalue_histogram(stored).write.mode("overwrite").parquet(f"{root}/aa_pvalue_histogram/experiment_id={e.experiment_id}")
    fpr = aa.false_positive_rate(stored)
    return fpr.select(
        F.lit(int(e.experiment_id)).cast("long").alias("experiment_id"),
        F.lit(size).cast("int").alias("sample_size"),
        F.col("replicates").cast("int").alias("replicates"),
        F.col("valid").alias("valid_pvalues"),
        "rejected", "fpr_percent", "passed",
    )


def aa_power_check(spark: SparkSession, data_dir: str, size: int = AA_SAMPLE, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """Power of the resampled Welch test for planted relative CTR lifts in one A/A arm."""
    e, units = _aa(spark, data_dir)
    return aa.power_check(units, e.control, e.treatment, size=size, replicates=replicates, seed=seed)


# ---------------------------------------------------------------- streaming


def feed_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed KPIs kept current from the feed read as a stream; late rows revise their day."""
    from feedpulse.streaming import jobs

    return jobs.feed_kpis_stream(spark, data_dir)


def feed_intraday_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute feed metrics kept current from the feed read as a stream."""
    from feedpulse.streaming import jobs

    return jobs.feed_intraday_stream(spark, data_dir)


def messenger_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily senders, messages and receivers kept current from the message log read as a stream."""
    from feedpulse.streaming import jobs

    return jobs.messenger_activity_stream(spark, data_dir)


def slices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slice table kept current from both logs read as streams; each touched day is recomputed."""
    from feedpulse.streaming import jobs

    return jobs.slices_stream(spark, data_dir)
