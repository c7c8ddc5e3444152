"""Anomaly detection for sensor telemetry. Each command is one Spark job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewatch import schema
from gaugewatch.jobs import monitor, publish, score, train, upkeep, workflows
from gaugewatch.jobs.prepare import clean, import_uploads, is_csv, load_readings
from gaugewatch.operators.device_models import score_by_device
from gaugewatch.operators.prepare import rename_device_column, prepare_readings
from gaugewatch.operators.projection import fit_projection, project
from gaugewatch.operators.records import PROCESSING_TIME, parse_timestamp
from gaugewatch.operators.scoring import score_readings
from gaugewatch.operators.training import cluster_centers, describe_fit
from gaugewatch.plans import catalog
from gaugewatch.session import build_session
from gaugewatch.sources.csv_files import read_serving_file, read_uploads, stream_uploads
from gaugewatch.sources.history import read_history
from gaugewatch.sources.ledger import CommitLog
from gaugewatch.sources.models import load_mllib_model, load_model, save_model
from gaugewatch.sources.serving import stream_serving
from gaugewatch.sources.topics import Topic, read_message_stream, read_messages
from gaugewatch.streaming import monitors
from gaugewatch.streaming.alerts import start_alerts
from gaugewatch.streaming.online import OnlineScorer
from gaugewatch.streaming.resends import read_deduplicated_messages, start_resend_log
from gaugewatch.streaming.running import (
    AVAILABLE_NOW,
    start_append_query,
    start_changelog_query,
)
from gaugewatch.streaming.scorer import score_stream_with_cutover

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]

_TIME_COLUMNS = {"processing": PROCESSING_TIME, "broker": score.BROKER_TIME}


def _parse_iso_date(value: str) -> str:
    return date.fromisoformat(value).isoformat()


# Option definitions shared by all commands. Options without a default are required.
_OPTIONS = {
    "readings": {
        "help": "CSV files with headers, a path ending in .parquet, or the output of import or clean"
    },
    "labelled": {"help": "readings with a scenario column, as CSV or .parquet"},
    "uploads": {
        "help": "a folder of CSV files, or a .parquet table of file_name and content"
    },
    "csv": {"help": "a CSV file, or a folder of them that each have their own header"},
    "messages": {"help": "a topic of Parquet files"},
    "topic": {
        "type": Topic.parse,
        "help": "kafka://host:port/topic[?option=value], or a folder of Parquet files",
    },
    "model": {"help": "where the model is stored"},
    "next-model": {"help": "where the model to switch to is stored"},
    "at": {"type": datetime.fromisoformat, "help": "the time of the switch, in UTC"},
    "device-models": {
        "default": None,
        "help": "the output of train-devices, to use for the devices it knows",
    },
    "scaler": {"help": "a saved MLlib StandardScalerModel"},
    "kmeans": {"help": "a saved MLlib KMeansModel"},
    "history": {"help": "the history's folder"},
    "serving": {
        "help": "the serving table's folder; for monitor, repair and records a raw serving file too"
    },
    "checkpoint": {
        "help": "where progress is recorded; use the same folder to continue after a stop"
    },
    "output": {"help": "the folder to write to"},
    "watch": {
        "choices": monitors.MONITORS,
        "help": "which watch command wrote the state",
    },
    "state": {"help": "the output folder of that command"},
    "tables": {"help": "a folder of <table>.parquet files"},
    "name": {
        "choices": sorted(catalog.queries()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "before": {"type": _parse_iso_date, "help": "the first date to leave untouched"},
    "since": {
        "type": _parse_iso_date,
        "default": date.min.isoformat(),
        "help": "the first date of the history to look at",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "the days to compute; by default all",
    },
    "k": {
        "type": int,
        "default": schema.DEFAULT_NUM_CLUSTERS,
        "help": "the number of centres (%(default)s)",
    },
    "seed": {
        "type": int,
        "default": schema.DEFAULT_SEED,
        "help": "the random seed (%(default)s)",
    },
    "rate": {
        "type": float,
        "default": schema.FAULT_RATE,
        "help": "the share of readings given a fault (%(default)s)",
    },
    "rejects": {"default": None, "help": "a folder for the list of rejected files"},
    "files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "the most files in one batch (%(default)s)",
    },
    "threshold": {
        "type": float,
        "default": schema.ANOMALY_THRESHOLD,
        "help": "the distance that is an anomaly (%(default)s)",
    },
    "trigger": {
        "default": schema.TRIGGER_INTERVAL,
        "help": f"an interval (%(default)s), or {AVAILABLE_NOW} to catch up",
    },
    "clock": {
        "choices": _TIME_COLUMNS,
        "default": "processing",
        "help": "the time that dates a verdict (%(default)s)",
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "default": None,
        "help": "the refresh time, in UTC; by default now",
    },
    "multiline": {
        "action": "store_true",
        "default": False,
        "help": "a raw file's quoted fields may hold line breaks",
    },
    "save": {
        "default": None,
        "help": "a new folder for the whole result as Parquet, instead of showing its start",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _load_uploads(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else read_uploads(spark, path)
    )


def _save_or_return(result_df: DataFrame, args: Args) -> DataFrame | None:
    return result_df.write.parquet(args.save) if args.save else result_df


@_register_command("import", "csv", "output")
def _import(spark: SparkSession, args: Args) -> DataFrame:
    """Import CSV files with differing headers into one deduplicated readings table, and list the rejected files."""
    return import_uploads(spark, args.csv, args.output)["rejected"]


@_register_command("clean", "readings", "output")
def _clean(spark: SparkSession, args: Args) -> DataFrame:
    """Quarantine duplicate readings and those without a device or timestamp, and impute missing sensor values."""
    return (
        clean(load_readings(spark, args.readings), args.output)["quarantine"]
        .groupBy("reason")
        .count()
    )


@_register_command("train", "readings", "model", "k", "seed")
def _train(spark: SparkSession, args: Args) -> DataFrame:
    """Train a model of normal behaviour and save it for the scorer."""
    if is_csv(spark, args.readings):
        fit_result = train.train_from_csv(
            spark, args.readings, args.model, args.k, args.seed
        )
    else:
        fit_result = train.train(
            load_readings(spark, args.readings), args.model, args.k, args.seed
        )
    return describe_fit(spark, *fit_result).drop("old_centre", "n_trimmed")


@_register_command("promote", "readings", "labelled", "model", "k", "seed", "threshold")
def _promote(spark: SparkSession, args: Args) -> DataFrame:
    """Retrain, and promote the new model only if it outperforms the saved one on labelled readings."""
    readings_df = load_readings(spark, args.readings)
    labelled_df = load_readings(spark, args.labelled)
    return train.retrain_and_promote(
        readings_df, labelled_df, args.model, args.k, args.seed, args.threshold
    )


@_register_command("train-devices", "readings", "output")
def _train_devices(spark: SparkSession, args: Args) -> None:
    """Train and save a model for each device."""
    train.train_devices(load_readings(spark, args.readings), args.output)


@_register_command("project", "readings", "labelled", "save")
def _project(spark: SparkSession, args: Args) -> DataFrame | None:
    """Project labelled readings onto the first two principal components of the baseline readings."""
    projection = fit_projection(load_readings(spark, args.readings))
    return _save_or_return(
        project(load_readings(spark, args.labelled), projection), args
    )


@_register_command("import-model", "scaler", "kmeans", "model")
def _import_model(spark: SparkSession, args: Args) -> DataFrame:
    """Import a saved MLlib scaler and k-means model as the scoring model."""
    model = load_mllib_model(args.scaler, args.kmeans)
    save_model(spark, model, args.model)
    return cluster_centers(spark, model)


@_register_command("publish", "uploads", "topic", "rate", "seed", "rejects")
def _publish(spark: SparkSession, args: Args) -> None:
    """Publish readings from uploaded CSV files as messages, injecting faults at the given rate."""
    publish.publish(
        _load_uploads(spark, args.uploads),
        args.topic,
        args.rate,
        args.seed,
        args.rejects,
    )


@_register_command("publish-table", "csv", "topic", "rate", "seed")
def _publish_table(spark: SparkSession, args: Args) -> None:
    """Publish one large CSV table as messages, injecting faults at the given rate."""
    publish.publish_table(spark, args.csv, args.topic, args.rate, args.seed)


@_register_command("backfill", "uploads", "topic", "checkpoint", "files-per-batch")
def _backfill(spark: SparkSession, args: Args) -> None:
    """Publish a directory of CSV files unmodified, skipping files published by an earlier run."""
    uploads_df = stream_uploads(spark, args.uploads, args.files_per_batch)
    publish.start_backfill(uploads_df, args.topic, args.checkpoint).awaitTermination()


@_register_command("quarantine", "messages", "output")
def _quarantine(spark: SparkSession, args: Args) -> DataFrame:
    """Validate messages and quarantine the invalid ones."""
    publish.quarantine(read_messages(spark, args.messages), args.output)
    return (
        publish.read_messages_by_outcome(spark, args.output, publish.QUARANTINED)
        .groupBy("reason")
        .count()
    )


@_register_command(
    "score",
    "topic",
    "model",
    "history",
    "serving",
    "checkpoint",
    "threshold",
    "trigger",
    "clock",
)
def _score(spark: SparkSession, args: Args) -> None:
    """Score a topic's messages and write the results to the history and serving tables."""
    model = load_model(spark, args.model)
    paths = score.ScorerPaths(args.checkpoint, args.history, args.serving)
    messages_df = read_message_stream(spark, args.topic)
    score.start_scoring(
        messages_df,
        model,
        paths,
        args.threshold,
        args.trigger,
        _TIME_COLUMNS[args.clock],
    ).awaitTermination()


@_register_command("ledger", "checkpoint", "save")
def _list_batches(spark: SparkSession, args: Args) -> DataFrame | None:
    """List the batches committed by a scoring run, latest first."""
    batches_df = CommitLog(spark, score.ScorerPaths(args.checkpoint).ledger).read()
    return _save_or_return(batches_df.orderBy("batch_id", ascending=False), args)


@_register_command(
    "score-table", "readings", "model", "device-models", "output", "threshold"
)
def _score_table(spark: SparkSession, args: Args) -> None:
    """Batch-score a readings table and write the results to a new Parquet table."""
    readings_df = rename_device_column(load_readings(spark, args.readings))
    model = load_model(spark, args.model)
    if args.device_models:
        scored_df = score_by_device(
            readings_df,
            train.read_device_models(spark, args.device_models),
            model,
            args.threshold,
        )
    else:
        scored_df = score_readings(
            prepare_readings(readings_df, model.features), model, args.threshold
        )
    scored_df.write.parquet(args.output)


@_register_command(
    "score-switching",
    "topic",
    "model",
    "next-model",
    "at",
    "output",
    "threshold",
    "trigger",
)
def _score_switching(spark: SparkSession, args: Args) -> None:
    """Score a topic into a table, switching models at a cutover time and recording which model was used."""
    models = {
        "current": load_model(spark, args.model),
        "next": load_model(spark, args.next_model),
    }
    scored_df = score_stream_with_cutover(
        read_message_stream(spark, args.topic), models, *models, args.at, args.threshold
    )
    start_append_query(scored_df, args.output, args.trigger).awaitTermination()


@_register_command("score-adaptive", "topic", "model", "output", "threshold", "trigger")
def _score_adaptive(spark: SparkSession, args: Args) -> None:
    """Score a topic, updating the centroids online from normal messages to track drift."""
    scorer = OnlineScorer(args.output, load_model(spark, args.model), args.threshold)
    scorer.start(
        read_message_stream(spark, args.topic), args.trigger
    ).awaitTermination()


@_register_command("monitor", "serving", "output", "as-of", "multiline")
def _monitor(spark: SparkSession, args: Args) -> DataFrame:
    """Refresh the indicators, score chart, failing devices and live feed once."""
    return monitor.refresh_from(
        spark, args.serving, args.output, args.as_of, args.multiline
    )["indicators"]


@_register_command("records", "serving", "save")
def _list_records(spark: SparkSession, args: Args) -> DataFrame | None:
    """List the records of a raw serving file with their line numbers. Quoted fields may span multiple lines."""
    return _save_or_return(read_serving_file(spark, args.serving), args)


@_register_command("watch-devices", "serving", "output", "trigger")
def _watch_devices(spark: SparkSession, args: Args) -> None:
    """Continuously update each device's anomaly count and latest state while the scorer runs."""
    devices_df = monitors.stream_monitor(
        parse_timestamp(stream_serving(spark, args.serving)), schema.ARRIVAL_ORDER
    )
    start_changelog_query(
        devices_df, ["device_id"], args.output, args.trigger
    ).awaitTermination()


@_register_command("watch-hours", "serving", "output", "trigger")
def _watch_hours(spark: SparkSession, args: Args) -> None:
    """Continuously count anomalies over a one-hour window sliding every five minutes while the scorer runs."""
    totals_df = monitors.slide_totals(
        parse_timestamp(stream_serving(spark, args.serving))
    )
    start_changelog_query(
        totals_df, ["slide_start"], args.output, args.trigger, few_keys=True
    ).awaitTermination()


@_register_command("watch-silence", "topic", "output", "trigger")
def _watch_silence(spark: SparkSession, args: Args) -> None:
    """Track devices that have stopped reporting."""
    last_seen_df = monitors.last_seen(read_message_stream(spark, args.topic))
    start_changelog_query(
        last_seen_df, ["device_id"], args.output, args.trigger
    ).awaitTermination()


@_register_command("watch-scaler", "topic", "model", "output", "trigger")
def _watch_scaler(spark: SparkSession, args: Args) -> None:
    """Monitor each sensor's running mean and standard deviation for drift from the model's scaler."""
    drift_df = monitors.compute_scaler_drift(
        read_message_stream(spark, args.topic), load_model(spark, args.model).scaler
    )
    start_changelog_query(
        drift_df, ["sensor"], args.output, args.trigger, few_keys=True
    ).awaitTermination()


@_register_command("watched", "watch", "state", "save")
def _report_watch_results(spark: SparkSession, args: Args) -> DataFrame | None:
    """Report the current results of a watch command."""
    report_df = monitors.read_monitor_report(spark, args.state, args.watch)
    return report_df and _save_or_return(report_df, args)


@_register_command("resends", "topic", "output", "save")
def _deduplicate_resends(spark: SparkSession, args: Args) -> DataFrame | None:
    """Log a topic's new messages, then list all logged messages except duplicates from producer retries."""
    start_resend_log(
        read_message_stream(spark, args.topic), args.output, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return _save_or_return(read_deduplicated_messages(spark, args.output), args)


@_register_command("alerts", "serving", "output", "trigger")
def _alerts(spark: SparkSession, args: Args) -> None:
    """Append anomaly alerts, throttled to one per device every ten minutes."""
    serving_df = parse_timestamp(stream_serving(spark, args.serving))
    start_alerts(
        serving_df, args.output, schema.ARRIVAL_ORDER, trigger=args.trigger
    ).awaitTermination()


@_register_command("compact", "history", "before", "since")
def _compact(spark: SparkSession, args: Args) -> None:
    """Compact past date partitions of the history table and drop exact duplicates."""
    upkeep.compact_history(spark, args.history, args.before, args.since)


@_register_command("expire", "history", "before", "since")
def _expire(spark: SparkSession, args: Args) -> None:
    """Delete all rows except anomalies from old date partitions of the history table."""
    upkeep.expire_history(spark, args.history, args.before, args.since)


@_register_command("repair", "history", "serving", "since", "multiline")
def _repair(spark: SparkSession, args: Args) -> None:
    """Backfill missing history rows from the serving data."""
    serving_df, order_by = monitor.load_serving_rows(
        spark, args.serving, args.multiline
    )
    upkeep.repair_history(serving_df, args.history, order_by, args.since)


@_register_command("rescore", "serving", "model", "threshold")
def _rescore(spark: SparkSession, args: Args) -> DataFrame:
    """Rescore the serving table with the saved model, overwriting the existing verdicts."""
    rescored_df = upkeep.rescore_serving(
        spark, args.serving, load_model(spark, args.model), args.threshold
    )
    return rescored_df.groupBy("old_status", "status").count()


@_register_command("summarise", "history", "output", "days")
def _summarise(spark: SparkSession, args: Args) -> None:
    """Update the daily summary of each device."""
    upkeep.update_daily_summary(
        read_history(spark, args.history), args.output, args.days
    )


@_register_command("merge-state", "readings", "output")
def _merge_state(spark: SparkSession, args: Args) -> None:
    """Upsert a batch of readings into the state table, keeping the latest reading per device."""
    upkeep.upsert_device_state(load_readings(spark, args.readings), args.output)


@_register_command(
    "train-score-rank", "readings", "topic", "output", "k", "seed", "threshold"
)
def _train_score_rank(spark: SparkSession, args: Args) -> DataFrame:
    """Train a model, score a topic's available messages, and rank the devices by their anomalies."""
    readings_df = load_readings(spark, args.readings)
    messages_df = read_message_stream(spark, args.topic)
    ranked_df = workflows.train_score_and_rank(
        readings_df, messages_df, args.output, args.k, args.seed, args.threshold
    )
    return ranked_df.orderBy("place")


@_register_command("replay-score-count", "uploads", "model", "output", "threshold")
def _replay_score_count(spark: SparkSession, args: Args) -> DataFrame:
    """Replay uploads unmodified, score them, and count anomalies per device."""
    model = load_model(spark, args.model)
    return workflows.replay_score_and_count(
        _load_uploads(spark, args.uploads), model, args.output, threshold=args.threshold
    )


@_register_command("query", "name", "tables", "save")
def _query(spark: SparkSession, args: Args) -> DataFrame | None:
    """Run a named query over a directory of telemetry tables."""
    return _save_or_return(catalog.queries()[args.name](spark, args.tables), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugewatch").setLevel(logging.INFO)
    result_df = args.run(spark or build_session(), args)
    if result_df is not None:
        result_df.show(50, truncate=False)
