"""Run a demand forecasting job. Omitted options fall back to the job's configuration defaults."""

import logging
import tomllib
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

from demandloom.models.explain import rank_features
from demandloom.models.progress import PROGRESS_DIR_KEY
from demandloom.plans.daily import backtest, classical, lines, months, products
from demandloom.plans.daily.config import DailyConfig
from demandloom.plans.daily.profile import line_profile_report
from demandloom.plans.hourly.config import HourlyConfig, Site
from demandloom.plans.hourly.forecast import hourly_forecast_run
from demandloom.plans.hourly.monitor import monitor_forecasts
from demandloom.plans.hourly.upkeep import maintain_forecasts
from demandloom.plans.ingest.load import ingest_sources
from demandloom.plans.weekly import future, holdout, saved_model, scores
from demandloom.plans.weekly.config import WeeklyConfig
from demandloom.plans.weekly.profile import weekly_profile_report
from demandloom.runtime import materialize
from demandloom.session import build_session
from demandloom.sources import schemas
from demandloom.sources.catalog import Catalog
from demandloom.sources.files import list_names
from demandloom.sources.run_table import RunTable
from demandloom.sources.tables import read_file_stream, read_table, write_tables
from demandloom.streaming import orders
from demandloom.streaming.lines import demand_panel

Config = TypeVar("Config")

BACKTESTS = {
    "base": backtest.daily_backtest_run,
    "tuned": backtest.daily_tuned_run,
    "blend": backtest.daily_blend_run,
}
VIEWS = ("daily-panel", "hourly-totals", "goal-progress", "hourly-baselines")


def _apply_cli_overrides(config: Config, options: Namespace) -> Config:
    """Return a copy of ``config`` with fields overridden by CLI options of the same name."""
    overrides = {
        field.name: getattr(options, field.name)
        for field in fields(config)
        if field.name in options
    }
    if hasattr(config, "search"):
        overrides["search"] = _apply_cli_overrides(config.search, options)
    return replace(config, **overrides)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the four CSV sources into catalog tables and report their monthly control totals."""
    totals_df = ingest_sources(
        spark, options.input, Catalog(spark, options.tables), options.buckets
    )
    write_tables(spark, {"control_totals": totals_df}, options.output)


def _hourly(spark: SparkSession, options: Namespace) -> None:
    """Forecast each hour of the run date and save the run to the forecast table."""
    hourly_forecast_run(
        spark,
        options.input,
        _apply_cli_overrides(HourlyConfig(), options),
        options.output,
    )


def _hourly_monitor(spark: SparkSession, options: Namespace) -> None:
    """Evaluate saved hourly forecast runs against actual orders."""
    table = RunTable(spark, options.forecasts)
    config = _apply_cli_overrides(HourlyConfig(), options)
    scores_df = monitor_forecasts(
        table, options.input, options.first, options.last, config
    )
    write_tables(spark, {"scores": scores_df}, options.output)


def _hourly_upkeep(spark: SparkSession, options: Namespace) -> None:
    """Expire and compact the runs in a forecast table and list its unused folders."""
    table = RunTable(spark, options.input)
    runs_df = maintain_forecasts(table, options.today, options.keep_days)
    unused_folders_df = spark.createDataFrame(
        [(folder,) for folder in table.unused_folders()], "folder string"
    )
    write_tables(
        spark, {"runs": runs_df, "unused_folders": unused_folders_df}, options.output
    )


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Backtest next-day demand per warehouse."""
    BACKTESTS[options.model](
        spark,
        options.input,
        _apply_cli_overrides(DailyConfig(), options),
        options.output,
    )


def _daily_classical(spark: SparkSession, options: Namespace) -> None:
    """Compare ARIMA, Holt-Winters and same-weekday forecasts per warehouse."""
    comparison_df = classical.daily_model_comparison(
        spark, options.input, _apply_cli_overrides(DailyConfig(), options)
    )
    write_tables(spark, {"forecasts": comparison_df}, options.output)


def _daily_lstm(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate an LSTM per warehouse."""
    classical.daily_lstm_run(
        spark,
        options.input,
        _apply_cli_overrides(DailyConfig(), options),
        options.output,
    )


def _monthly(spark: SparkSession, options: Namespace) -> None:
    """Backtest next-month demand per warehouse."""
    months.warehouse_next_month_run(
        spark,
        options.input,
        _apply_cli_overrides(DailyConfig(), options),
        options.output,
    )


def _products(spark: SparkSession, options: Namespace) -> None:
    """Forecast demand per product and warehouse for the cutoff month, at a two-month horizon."""
    forecasts_df = products.product_month_after_next(
        spark, options.input, _apply_cli_overrides(DailyConfig(), options)
    )
    write_tables(spark, {"forecasts": forecasts_df}, options.output)


def _line_profile(spark: SparkSession, options: Namespace) -> None:
    """Profile the order lines and quarantine invalid records."""
    config = _apply_cli_overrides(DailyConfig(), options)
    overview_df = line_profile_report(spark, options.input, config, options.output)
    rejects_df = lines.demand_line_rejects(
        spark, options.input, config, f"{options.output}/quarantine"
    )
    write_tables(
        spark, {"overview": overview_df, "rejects": rejects_df}, options.output
    )


def _weekly(spark: SparkSession, options: Namespace) -> None:
    """Forecast the holdout weeks per store and department, and report forecast accuracy by store."""
    config = _apply_cli_overrides(WeeklyConfig(), options)
    forecasts_df = holdout.weekly_holdout_run(
        spark, options.input, config, options.output, options.model
    )
    analyses = scores.store_ranking, scores.cohort_errors, scores.worst_store_series
    write_tables(
        spark,
        {analysis.__name__: analysis(forecasts_df) for analysis in analyses},
        options.output,
    )


def _weekly_train(spark: SparkSession, options: Namespace) -> None:
    """Fit the weekly preprocessing and model on sales before the cutoff, and save them as a new version."""
    config = _apply_cli_overrides(WeeklyConfig(), options)
    saved_model.train_weekly_model(
        spark, options.input, options.output, config, options.model == "tuned"
    )


def _weekly_score(spark: SparkSession, options: Namespace) -> None:
    """Generate and explain weekly forecasts with a saved model."""
    scored_df = saved_model.score_with_saved_model(
        spark, options.input, options.saved_model, options.first, options.last
    )
    write_tables(spark, {"forecasts": scored_df}, options.output)


def _weekly_plan(spark: SparkSession, options: Namespace) -> None:
    """Forecast the weeks after the latest sales for each store and department."""
    future.weekly_future_forecast_run(
        spark,
        options.input,
        _apply_cli_overrides(WeeklyConfig(), options),
        options.output,
    )


def _weekly_profile(spark: SparkSession, options: Namespace) -> None:
    """Profile the weekly sales."""
    write_tables(
        spark,
        {"overview": weekly_profile_report(spark, options.input, options.output)},
        options.output,
    )


def _explain(spark: SparkSession, options: Namespace) -> None:
    """Compute feature contributions for daily or weekly forecasts from the cutoff onward, and rank the features."""
    if options.job == "daily":
        explained_df = backtest.daily_forecast_contributions(
            spark, options.input, _apply_cli_overrides(DailyConfig(), options)
        )
    else:
        explained_df = holdout.weekly_forecast_contributions(
            spark, options.input, _apply_cli_overrides(WeeklyConfig(), options)
        )
    contributions_df = materialize(explained_df)
    write_tables(
        spark,
        {"contributions": contributions_df, "ranking": rank_features(contributions_df)},
        options.output,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a result table as files arrive in the input folder."""
    table = (
        schemas.DEMAND_LINES if options.view == "daily-panel" else schemas.HOURLY_ORDERS
    )
    stream_df = read_file_stream(spark, options.input, table, options.format)
    if options.view == "daily-panel":
        view = demand_panel(stream_df, _apply_cli_overrides(DailyConfig(), options))
    elif "tables" not in options:
        raise SystemExit(f"the view {options.view} needs --tables")
    else:
        regions_df = read_table(spark, options.tables, schemas.REGION_MAP)
        start = _apply_cli_overrides(HourlyConfig(), options).start
        if options.view == "goal-progress":
            goals_df = read_table(spark, options.tables, schemas.ORDER_GOALS)
            view = orders.build_goal_progress_view(
                stream_df, regions_df, goals_df, start
            )
        elif options.view == "hourly-totals":
            view = orders.build_series_totals_view(stream_df, regions_df, start)
        else:
            view = orders.build_hourly_baselines_view(stream_df, regions_df, start)
    view.start(options.output, options.every).awaitTermination()


def _read_site(path: str) -> Site:
    return Site(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(prog="demandloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *date_options: str,
    ) -> ArgumentParser:
        job = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            argument_default=SUPPRESS,
        )
        job.add_argument(
            "--input", required=True, help="folder of Parquet or CSV input"
        )
        job.add_argument("--output", required=True, help="folder for the results")
        for option in date_options:
            job.add_argument(option, type=date.fromisoformat, metavar="YYYY-MM-DD")
        job.set_defaults(run=handler)
        return job

    def add_date_range(job: ArgumentParser, description: str) -> None:
        for bound in ("first", "last"):
            job.add_argument(
                f"--{bound}",
                required=True,
                type=date.fromisoformat,
                help=f"the {bound} {description}",
            )

    ingest = add_job("ingest", _ingest)
    ingest.add_argument(
        "--tables", required=True, help="folder in which the tables are stored"
    )
    ingest.add_argument(
        "--buckets",
        type=int,
        default=None,
        help="buckets of the weekly tables; else by size",
    )

    hourly = add_job("hourly", _hourly, "--start")
    hourly.add_argument(
        "--run-at", type=datetime.fromisoformat, metavar="YYYY-MM-DDTHH"
    )
    hourly.add_argument(
        "--lookback-days", type=int, help="earlier days to forecast again"
    )
    hourly.add_argument(
        "--repair-disruptions",
        action="store_true",
        help="replace disrupted hours first",
    )
    hourly.add_argument(
        "--repair-quantile", type=float, help="the quantile that a disrupted hour takes"
    )
    hourly.add_argument(
        "--repair-from-past",
        action="store_true",
        help="fit it on days before the forecast days",
    )
    for depth_option in ("--lag-days", "--change-days", "--push-days"):
        hourly.add_argument(
            depth_option, type=int, help="how far back these inputs reach"
        )
    hourly.add_argument(
        "--cumulative-push-lags",
        action="store_true",
        help="add lags of day-to-date pushes",
    )
    monitor = add_job("hourly-monitor", _hourly_monitor, "--start")
    monitor.add_argument("--forecasts", required=True, help="the forecast table")
    add_date_range(monitor, "run date to score")
    for job in (hourly, monitor):
        job.add_argument(
            "--site",
            type=_read_site,
            metavar="FILE",
            help="TOML file with the site's codes and keywords",
        )
    maintenance = add_job("hourly-upkeep", _hourly_upkeep)
    maintenance.add_argument(
        "--today", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    maintenance.add_argument(
        "--keep-days",
        required=True,
        type=int,
        help="how many days of runs stay, today included",
    )

    day_range_options = "--first-day", "--last-day"
    daily = add_job("daily", _daily, *day_range_options, "--cutoff", "--backtest-end")
    add_job(
        "daily-classical",
        _daily_classical,
        *day_range_options,
        "--cutoff",
        "--backtest-end",
    )
    add_job("daily-lstm", _daily_lstm, *day_range_options, "--cutoff")
    add_job("monthly", _monthly, *day_range_options, "--first-month", "--last-month")
    add_job("products", _products, *day_range_options, "--cutoff")
    add_job("line-profile", _line_profile, *day_range_options)

    weekly = add_job("weekly", _weekly, "--cutoff")
    plan = add_job("weekly-plan", _weekly_plan, "--last-week")
    plan.add_argument("--horizon-weeks", type=int, help="how many weeks to plan")
    train = add_job("weekly-train", _weekly_train, "--cutoff")
    score = add_job("weekly-score", _weekly_score)
    score.add_argument(
        "--saved-model", required=True, help="the output folder of weekly-train"
    )
    add_date_range(score, "week to forecast")
    add_job("weekly-profile", _weekly_profile)
    for job in (daily, weekly, plan, train):
        job.add_argument(
            "--lag-weeks", type=int, help="how many weeks of lags the model reads"
        )
    for job, models in (
        (daily, BACKTESTS),
        (weekly, holdout.MODELS),
        (train, ("base", "tuned")),
    ):
        job.add_argument("--model", choices=list(models), default="base")
        job.add_argument(
            "--draws", type=int, help="settings that the tuned model tries"
        )
        job.add_argument(
            "--ledger",
            help="folder of finished fits, from which a stopped search goes on",
        )

    explain = add_job("explain", _explain, *day_range_options, "--cutoff")
    explain.add_argument("job", choices=("daily", "weekly"))
    for job in (daily, weekly, plan, train, explain):
        job.add_argument(
            "--progress",
            help="folder of finished trees, from which a stopped fit on large data goes on",
        )
    for name, job in subparsers.choices.items():
        if not name.startswith(("hourly", "ingest")):
            job.add_argument(
                "--stored",
                action="store_true",
                help="the input is the --tables folder of ingest",
            )

    stream = add_job("stream", _stream, *day_range_options, "--start")
    stream.add_argument("view", choices=VIEWS)
    stream.add_argument(
        "--tables", help="folder with region_map and order_goals, for the hourly views"
    )
    stream.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    stream.add_argument(
        "--every",
        default=None,
        help="keep running at this interval, such as '5 minutes'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("demandloom").setLevel(logging.INFO)
    spark = build_session()
    if options.run not in (_hourly, _stream, _weekly_train) and list_names(
        spark, options.output
    ):
        raise SystemExit(
            f"{options.output} is not empty, and reports are never overwritten"
        )
    if "progress" in options:
        spark.conf.set(PROGRESS_DIR_KEY, options.progress)
    if "stored" in options:
        options.input = Catalog(spark, options.input)
    options.run(spark, options)
