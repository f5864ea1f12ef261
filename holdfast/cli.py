"""The command line: publish, train, score and consume from settings files, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from holdfast.models.promotion import promote_on_gain
from holdfast.models.scoring import ScoringSettings, score_table
from holdfast.models.store import ARCHIVED, PRODUCTION, STAGING, ModelStore
from holdfast.models.training import TrainingSettings, train
from holdfast.operators.feature_tables import FeatureTable
from holdfast.plans import jobs
from holdfast.settings import build_settings, validate_setting_names, read_settings
from holdfast.sources.configured import source_from
from holdfast.sources.feature_store import FeatureStore
from holdfast.sources.files import Folder
from holdfast.sources.formats import check_storage
from holdfast.streaming.broker import KafkaBroker, RecordFiles, Subscription
from holdfast.streaming.job import StreamJob
from holdfast.streaming.payloads import Payload
from holdfast.streaming.records import RawIngestionJob
from holdfast.streaming.scoring import TopicScoringJob


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    arguments.command(SparkSession.builder.appName("holdfast").getOrCreate(), arguments)


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train, evaluate, store and register a model."""
    run = train(spark, TrainingSettings.from_mapping(read_settings(arguments.settings)))
    print(f"run {run.id} is stored in {run.folder.path}")
    run.table("metrics").show(vertical=True)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a source as a feature table, applying its corrections and quarantining rows without a key."""
    settings = read_settings(arguments.settings)
    validate_setting_names(settings, "publish", ["source", "database", "table"])
    feed = build_settings(
        FeatureTable,
        {**settings["table"], "rows": source_from(settings["source"]).read(spark)},
    )
    table = FeatureStore(spark, settings["database"]).publish_feed(feed)
    print(
        f"published {table.rows.count()} rows as {table.name} in {settings['database']}"
    )


def _extend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add to a published feature table the rows of a source that it lacks; takes the settings of publish."""
    settings = read_settings(arguments.settings)
    validate_setting_names(settings, "extend", ["source", "database", "table"])
    rows = source_from(settings["source"]).read(spark)
    table = FeatureStore(spark, settings["database"]).extend(
        settings["table"]["name"], rows
    )
    print(f"{table.name} now has {table.rows.count()} rows")


def _promote(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Move the Staging version to Production if it ranks the source's rows better, beyond noise."""
    settings = read_settings(arguments.settings)
    validate_setting_names(
        settings,
        "promote",
        ["source", "keys", "store", "model_name"],
        optional=["standard_errors"],
    )
    print(promote_on_gain(source_from(settings.pop("source")).read(spark), **settings))


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score a table with a stored model."""
    settings = read_settings(arguments.settings)
    validate_setting_names(settings, "score", ["source", "scoring", "output"])
    requests = source_from(settings["source"]).read(spark)
    predictions = score_table(
        requests,
        build_settings(ScoringSettings, settings["scoring"]),
        settings["output"],
    )
    print(f"wrote {predictions.count()} predictions to {settings['output']}")


def _consume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Land topics in a table or, if the settings name a model, score their requests."""
    settings = read_settings(arguments.settings)
    scoring = (
        ["payload", "scoring"] if "payload" in settings or "scoring" in settings else []
    )
    validate_setting_names(
        settings,
        "consume",
        ["broker", "subscription", "folder", *scoring],
        optional=["every"],
    )
    folder = Folder(spark, settings["folder"])
    broker = build_settings(
        RecordFiles if "path" in settings["broker"] else KafkaBroker, settings["broker"]
    )
    subscription = build_settings(Subscription, settings["subscription"])
    job: StreamJob = RawIngestionJob(folder)
    if scoring:
        payload = build_settings(Payload, settings["payload"])
        if payload.topic not in subscription.topics:
            raise ValueError(
                f"the subscription lacks the payload's topic {payload.topic}"
            )
        job = TopicScoringJob(
            folder, payload, build_settings(ScoringSettings, settings["scoring"])
        )
    job.start(
        broker.subscribe(subscription, folder), settings.get("every")
    ).awaitTermination()
    print(f"caught up; the tables are in {folder.path}")


def _stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Move a model version to a stage, archiving the version that was there."""
    store = ModelStore(spark, arguments.store)
    store.move(arguments.model, arguments.version, arguments.stage)
    for version in store.versions(arguments.model):
        print(version.version, version.stage, version.run_id)


def _check_storage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write, replace and read a range of ids below a folder, to test a cluster's access."""
    print(f"read back {check_storage(spark, arguments.path, arguments.format)} rows")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of the company's tables."""
    job = jobs()[arguments.job]
    options = (
        {"work_dir": arguments.work_dir}
        if "work_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(name: str, command: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    for command in (_publish, _extend, _train, _promote, _score, _consume):
        add(command.__name__.lstrip("_"), command).add_argument(
            "settings", help="a YAML or JSON file"
        )

    stage = add("stage", _stage)
    stage.add_argument("store")
    stage.add_argument("model")
    stage.add_argument("version", type=int)
    stage.add_argument("stage", choices=(STAGING, PRODUCTION, ARCHIVED))

    storage = add("check-storage", _check_storage)
    storage.add_argument("path")
    storage.add_argument("--format", default="parquet")

    run = add("run", _run)
    run.add_argument(
        "job", choices=sorted(jobs()), metavar="job", help="one of: %(choices)s"
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--work-dir", help="where the job keeps its models, tables and checkpoints"
    )
    run.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are printed",
    )
    return parser
