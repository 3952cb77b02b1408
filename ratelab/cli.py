"""Command-line interface: run ``python -m ratelab COMMAND``, or launch with ``spark-submit``.

Each command is a function below. Its positional parameters are the command's paths, its keyword
parameters are options from ``OPTIONS``, and its docstring is its help text.
"""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratelab import defaults, plans, schemas
from ratelab.jobs import cycle, forecast, ingest, maintenance, publish, recover, verify
from ratelab.operators import late_quotes, payloads, polls, reconcile, records
from ratelab.sources import landing, latest, raw_zone
from ratelab.sources.store import count, count_by_day
from ratelab.streaming import live_tables, loops

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def _codes(text: str) -> list[str] | None:
    return None if text == "all" else [code for code in text.split(",") if code]


def _parse_horizon(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("the horizon must be at least 1 day")
    return int(text)


_parse_date = datetime.date.fromisoformat

OPTIONS = {
    "base": {"help": "the store's base currency"},
    "symbols": {
        "type": _codes,
        "help": "codes to store, separated by commas, or 'all'",
    },
    "currencies": {
        "type": _codes,
        "help": "codes to forecast, separated by commas, or 'all'",
    },
    "watchlist": {
        "type": lambda text: text.split(","),
        "help": "codes in report order",
    },
    "zone": {"help": "the time zone whose days the store is filed under"},
    "file_format": {
        "choices": landing.FORMATS,
        "help": "the format of the landed files",
    },
    "horizon": {"type": _parse_horizon, "help": "days to forecast"},
    "run_date": {
        "type": _parse_date,
        "help": "the day to forecast from; today if not given",
    },
    "before": {"type": _parse_date, "help": "leave out this day and all later ones"},
    "since": {"type": _parse_date, "help": "redo only this day and the later ones"},
    "first_day": {
        "type": _parse_date,
        "required": True,
        "help": "the first day to rebuild",
    },
    "last_day": {
        "type": _parse_date,
        "required": True,
        "help": "the last day to rebuild",
    },
    "days": {
        "type": _parse_date,
        "nargs": "+",
        "help": "the days to redo; all if not given",
    },
    "dates": {
        "type": _parse_date,
        "nargs": "+",
        "required": True,
        "help": "the dates to compact",
    },
    "append": {"action": "store_true", "help": "append without merging"},
    "by_day": {"action": "store_true", "help": "count each date on its own"},
    "parts": {
        "type": int,
        "help": "how many parts a new table of latest rates is kept in",
    },
    "every": {"help": "the interval between batches"},
    "drain": {"action": "store_true", "help": "process what has landed, then stop"},
    "output": {"help": "a new folder to save the result in, instead of printing it"},
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(name: str) -> Callable:
    def register(handler: Callable[..., None]) -> Callable[..., None]:
        COMMANDS[name] = handler
        return handler

    return register


@command("ingest")
def run_ingest(
    spark,
    responses,
    store,
    rejects,
    *,
    base=defaults.BASE_CURRENCY,
    symbols=defaults.SYMBOLS,
    zone=defaults.TIME_ZONE,
    file_format="parquet",
):
    """Merge the primary provider's landed responses into the store."""
    responses_df = landing.read_responses(spark, responses, file_format)
    days = ingest.ingest_responses(responses_df, store, rejects, base, symbols, zone)
    print(f"Merged quotes of {len(days)} days into {store}")


@command("ingest-quotes")
def run_ingest_quotes(
    spark,
    quotes,
    store,
    rejects,
    *,
    append=False,
    zone=defaults.TIME_ZONE,
    file_format="parquet",
):
    """Merge or append landed quote records into the store."""
    job = ingest.append_records if append else ingest.ingest_records
    job(
        landing.read(spark, quotes, schemas.QUOTE_RECORD, file_format),
        store,
        rejects,
        zone,
    )


@command("recover")
def run_recover(
    spark,
    rejects,
    store,
    ledger,
    *,
    base=defaults.BASE_CURRENCY,
    symbols=defaults.SYMBOLS,
    zone=defaults.TIME_ZONE,
    since=None,
):
    """Repair quarantined quotes that only have formatting errors, and merge them into the store."""
    counts = recover.recover_quotes(
        spark, rejects, store, ledger, base, symbols, zone, since
    )
    for reason, n in sorted(counts.items()):
        print(f"{reason:20}{n:12,}")


@command("preview")
def run_preview(spark, quotes, *, zone=defaults.TIME_ZONE, file_format="parquet"):
    """Print the first landed quote records as they would be stored."""
    quotes_df = landing.read(spark, quotes, schemas.QUOTE_RECORD, file_format)
    records.preview(records.get_valid_observations(quotes_df, zone)).show(
        truncate=False
    )


@command("preview-responses")
def run_preview_responses(
    spark,
    responses,
    *,
    base=defaults.BASE_CURRENCY,
    symbols=defaults.SYMBOLS,
    zone=defaults.TIME_ZONE,
    file_format="parquet",
):
    """Print the first quotes from landed responses as they would be stored."""
    responses_df = landing.read(spark, responses, file_format=file_format)
    ingest.preview_responses(responses_df, base, symbols, zone).show(truncate=False)


@command("archive")
def run_archive(spark, responses, raw, *, file_format="parquet"):
    """Append landed responses, unparsed, to the raw zone."""
    raw_zone.archive(landing.read(spark, responses, file_format=file_format), raw)


@command("replay")
def run_replay(
    spark,
    raw,
    store,
    *,
    first_day=None,
    last_day=None,
    base=defaults.BASE_CURRENCY,
    symbols=None,
    zone=defaults.TIME_ZONE,
):
    """Rebuild a date range of the store from the raw zone."""
    ingest.replay(spark, raw, store, first_day, last_day, base, symbols, zone)


@command("load-conversions")
def run_load_conversions(
    spark,
    conversions,
    raw,
    processed,
    rejects,
    *,
    base=defaults.BASE_CURRENCY,
    file_format="parquet",
):
    """Archive the secondary provider's responses and append their quotes to a processed zone."""
    conversions_df = landing.read(spark, conversions, file_format=file_format)
    ingest.load_conversions(conversions_df, raw, processed, rejects, base)


@command("forecast-day")
def run_forecast_day(
    spark,
    store,
    runs,
    *,
    run_date=None,
    currencies=None,
    horizon=defaults.HORIZON_DAYS,
    zone=defaults.TIME_ZONE,
):
    """Forecast from one day of the store and save the run under that date."""
    day = run_date or forecast.today(spark, zone)
    saved_dates = forecast.forecast_days(spark, store, runs, [day], horizon, currencies)
    print(
        f"Saved the run of {day}"
        if saved_dates
        else f"No series on {day}; nothing saved"
    )


@command("backfill")
def run_backfill(spark, store, runs, *, before=None, horizon=defaults.HORIZON_DAYS):
    """Backfill the daily forecast for every stored date that has no run."""
    print(f"Saved {len(forecast.backfill(spark, store, runs, horizon, before))} runs")


@command("refresh-runs")
def run_refresh_runs(spark, store, runs, *, days=None, horizon=defaults.HORIZON_DAYS):
    """Recompute stale daily forecast runs, reading only the changed time slices."""
    print(
        f"Saved {len(forecast.refresh_daily_forecasts(spark, store, runs, days, horizon))} runs"
    )


@command("late-quotes")
def run_late_quotes(
    spark, responses, *, base=defaults.BASE_CURRENCY, file_format="parquet", output=None
):
    """List the daily forecasts changed by late-arriving quotes (fetched after their day ended)."""
    responses_df = payloads.filter_by_base(
        landing.read_responses(spark, responses, file_format), base
    )
    impact_df = late_quotes.compute_forecast_impact(
        payloads.quotes(responses_df, payloads.RATES_FEED)
    )
    _show_or_write(impact_df.filter("revision IS DISTINCT FROM 0"), output)


@command("forecast-trend")
def run_forecast_trend(spark, store, target, *, horizon=defaults.HORIZON_DAYS):
    """Forecast each currency's trend from its full history, overwriting the previous forecast."""
    saved = forecast.forecast_history(spark, store, target, horizon)
    print(f"Saved the forecast in {target}" if saved else "No series; nothing saved")


@command("fit-models")
def run_fit_models(spark, store, models):
    """Fit and save one linear trend model per currency."""
    forecast.fit_models(spark, store, models)


@command("update-models")
def run_update_models(
    spark, quotes, models, target, *, zone=defaults.TIME_ZONE, file_format="parquet"
):
    """Update saved models with landed quote records, writing the result to a new directory."""
    quotes_df = landing.read(spark, quotes, schemas.QUOTE_RECORD, file_format)
    forecast.update_models(
        records.get_valid_observations(quotes_df, zone), models, target
    )


@command("verify")
def run_verify(
    spark,
    store,
    conversions,
    *,
    watchlist=defaults.WATCHLIST,
    base=defaults.BASE_CURRENCY,
    file_format="parquet",
    output=None,
):
    """Profile the store and compare it with the secondary provider's latest quotes."""
    conversions_df = landing.read(spark, conversions, file_format=file_format)
    report = verify.verify(conversions_df, store, watchlist, base)
    if output is not None:
        report.save(output)
        return
    for section in ("provider", "profile", "newest", "coverage"):
        print(section.capitalize())
        getattr(report, section).show(truncate=False)
    print("Currency |   Quoted |    Stored | Difference")
    for row in (
        reconcile.format_report_lines(report.comparison).orderBy("position").collect()
    ):
        print(row.line)


@command("count")
def run_count(spark, store, *, by_day=False, output=None):
    """Count the store's rows using file footer metadata."""
    _show_or_write(
        count_by_day(spark, store).orderBy("date") if by_day else count(spark, store),
        output,
    )


@command("poll-status")
def run_poll_status(
    spark, conversions, *, base=defaults.BASE_CURRENCY, file_format="parquet"
):
    """Print the secondary provider's latest poll and its latest valid response."""
    conversions_df = payloads.filter_by_base(
        landing.read(spark, conversions, file_format=file_format), base
    )
    polls.get_latest_status(conversions_df, payloads.CONVERSIONS_FEED).show(
        truncate=False
    )


@command("publish-hourly")
def run_publish_hourly(
    spark,
    store,
    conversions,
    table,
    rejects,
    *,
    base=defaults.BASE_CURRENCY,
    since=None,
    file_format="parquet",
):
    """Publish one rate per currency and hour from the store, falling back to the secondary provider."""
    conversions_df = landing.read_responses(spark, conversions, file_format)
    publish.publish_hourly_rates(conversions_df, store, table, rejects, base, since)


@command("cycle")
def run_cycle(
    spark,
    responses,
    conversions,
    root,
    *,
    base=defaults.BASE_CURRENCY,
    symbols=None,
    zone=defaults.TIME_ZONE,
    horizon=defaults.HORIZON_DAYS,
    watchlist=defaults.WATCHLIST,
    file_format="parquet",
):
    """Run the ingest, forecast and verify jobs, with all tables under one root directory."""
    responses_df = landing.read_responses(spark, responses, file_format)
    conversions_df = landing.read(spark, conversions, file_format=file_format)
    cycle.run(
        responses_df,
        conversions_df,
        cycle.CyclePaths(root),
        base,
        symbols,
        zone,
        horizon,
        watchlist,
    )


@command("compact")
def run_compact(spark, store, target):
    """Compact a store into a new directory, dropping duplicate and superseded rows."""
    maintenance.compact(spark, store, target)


@command("compact-days")
def run_compact_days(spark, store, *, dates=()):
    """Compact the given date partitions in place, dropping duplicate and superseded rows."""
    maintenance.compact_days(spark, store, dates)


@command("refile")
def run_refile(spark, store, target, *, zone=defaults.TIME_ZONE):
    """Rewrite an append-only store to a new directory in a layout that supports merges."""
    maintenance.refile(spark, store, target, zone)


@command("migrate")
def run_migrate(spark, snapshots, target):
    """Migrate a store with one directory per snapshot to a new table partitioned by date."""
    print(f"Migrated {maintenance.migrate(spark, snapshots, target)} rows")


@command("sketch")
def run_sketch(spark, store, sketches, *, days=None, output=None):
    """Refresh the store's daily sketches and combine them into an approximate profile."""
    maintenance.write_daily_sketches(spark, store, sketches, days)
    _show_or_write(
        maintenance.estimate_period_profiles(spark, sketches).orderBy("period"), output
    )


@command("stream-ingest")
def run_stream_ingest(
    spark,
    responses,
    store,
    rejects,
    checkpoint,
    *,
    base=defaults.BASE_CURRENCY,
    symbols=None,
    zone=defaults.TIME_ZONE,
    file_format="parquet",
    every=defaults.INGEST_INTERVAL,
):
    """Continuously merge the primary provider's responses into the store as they land."""
    stream = landing.stream(spark, responses, file_format=file_format)
    query = loops.keep_ingesting(
        stream, store, rejects, checkpoint, base, symbols, zone, every
    )
    query.awaitTermination()


@command("stream-forecast")
def run_stream_forecast(
    spark,
    quotes,
    store,
    rejects,
    runs,
    checkpoint,
    *,
    horizon=defaults.HORIZON_DAYS,
    zone=defaults.TIME_ZONE,
    file_format="parquet",
    every=defaults.FORECAST_INTERVAL,
):
    """Continuously ingest quote records and recompute the affected daily forecast runs."""
    stream = landing.stream(spark, quotes, schemas.QUOTE_RECORD, file_format)
    query = loops.keep_forecasting(
        stream, store, rejects, runs, checkpoint, horizon, zone, every
    )
    query.awaitTermination()


@command("stream-latest")
def run_stream_latest(
    spark,
    quotes,
    table,
    checkpoint,
    *,
    parts=latest.NUM_BUCKETS,
    file_format="parquet",
    every=defaults.INGEST_INTERVAL,
):
    """Maintain a live table of each currency's latest quote."""
    stream = landing.stream(spark, quotes, schemas.QUOTE_RECORD, file_format)
    live_tables.keep_latest_rates(
        stream, table, checkpoint, every, parts
    ).awaitTermination()


@command("stream-bars")
def run_stream_bars(
    spark,
    quotes,
    store,
    rejects,
    table,
    checkpoint,
    *,
    file_format="parquet",
    every=defaults.INGEST_INTERVAL,
):
    """Maintain a live table of hourly bars."""
    stream = landing.stream(spark, quotes, schemas.QUOTE_RECORD, file_format)
    query = live_tables.keep_hourly_bars(
        stream, store, rejects, table, checkpoint, every
    )
    query.awaitTermination()


@command("stream-models")
def run_stream_models(
    spark, observations, table, checkpoint, *, every=defaults.INGEST_INTERVAL
):
    """Continuously update each currency's trend model as observations are appended."""
    stream = landing.stream(spark, observations, schemas.FILED_OBSERVATION)
    live_tables.keep_trend_models(stream, table, checkpoint, every).awaitTermination()


@command("stream-profile")
def run_stream_profile(
    spark, observations, tallies, table, checkpoint, *, every=defaults.INGEST_INTERVAL
):
    """Continuously update the daily profiles as observations are appended."""
    stream = landing.stream(spark, observations, schemas.FILED_OBSERVATION)
    live_tables.keep_day_profiles(
        stream, tallies, table, checkpoint, every
    ).awaitTermination()


@command("stream-reconcile")
def run_stream_reconcile(
    spark,
    responses,
    conversions,
    table,
    checkpoint,
    *,
    watchlist=defaults.WATCHLIST,
    base=defaults.BASE_CURRENCY,
    file_format="parquet",
    every=defaults.INGEST_INTERVAL,
):
    """Maintain a live table of both providers' hourly rates for the watchlist currencies."""
    streams = (
        landing.stream(spark, path, file_format=file_format)
        for path in (responses, conversions)
    )
    query = live_tables.keep_provider_gaps(
        *streams, table, checkpoint, watchlist, base, every
    )
    query.awaitTermination()


@command("query")
def run_query(spark, name, data_dir, *, output=None):
    """Run a named query over a data directory; the 'queries' command lists them."""
    _show_or_write(plans.catalog()[name](spark, data_dir), output)


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratelab",
        description="Currency-rate jobs on Spark. @FILE reads arguments from FILE, one a line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web UI during the run"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name)
                continue
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, **OPTIONS[parameter.name]
            )
            if parameter.name == "every":
                subparser.add_argument("--drain", **OPTIONS["drain"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    name = args.pop("command")
    ui_enabled = args.pop("ui")
    if name == "queries":
        for query_name, query in sorted(plans.catalog().items()):
            print(f"{query_name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    if name == "query" and args["name"] not in plans.catalog():
        parser.error(f"there is no query named {args['name']}")
    if args.pop("drain", False):
        args["every"] = None
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratelab").setLevel(logging.INFO)
    COMMANDS[name](_get_or_create_session(name, ui_enabled), **args)


def _get_or_create_session(name: str, ui_enabled: bool) -> SparkSession:
    """Return the active session or create one; master and resources come from ``spark-submit``."""
    settings = SESSION_SETTINGS | {"spark.ui.enabled": ui_enabled}
    builder = SparkSession.builder.appName(f"ratelab {name}").config(map=settings)
    return SparkSession.getActiveSession() or builder.getOrCreate()
