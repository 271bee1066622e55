"""Load files into RAW, STAGING and CURATED tables, and look after those tables."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from siltline.config import ConfigError, Dataset, load_config
from siltline.job_list import discover_jobs
from siltline.plans import upkeep
from siltline.plans.refresh import Layers, refresh
from siltline.plans.status import (
    summarize_bucket_progress,
    failed_files,
    get_load_history,
)
from siltline.sources.bucket import Bucket
from siltline.storage.lake import Lake
from siltline.storage.scratch import scratch_area
from siltline.streaming.files import create_refresh_stream

MAX_DISPLAY_ROWS = 50

# One refresh generates more classes than Spark keeps by default, so every batch would compile them anew.
DEFAULT_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def _get_session() -> SparkSession:
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=DEFAULT_SESSION_CONFIG).getOrCreate()
    )


def _load_datasets(options: argparse.Namespace) -> list[Dataset]:
    datasets = [
        item
        for item in load_config(*options.config)
        if options.dataset in (None, item.name)
    ]
    if not datasets:
        raise ConfigError(f"no dataset is called {options.dataset}")
    return datasets


def _build_layers(options: argparse.Namespace) -> list[Layers]:
    return [
        Layers(Lake(_get_session(), options.lake), dataset)
        for dataset in _load_datasets(options)
    ]


def _build_bucket(options: argparse.Namespace) -> Bucket:
    inventory = (
        _get_session().read.parquet(options.inventory) if options.inventory else None
    )
    return Bucket(_get_session(), options.bucket, inventory=inventory)


def _deliver(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=80)


def _refresh(options: argparse.Namespace) -> None:
    """Load new files, merge and publish. The first run creates the tables."""
    datasets = _load_datasets(options)
    spark = _get_session()
    for layers in refresh(
        Lake(spark, options.lake), _build_bucket(options), datasets, retry=options.retry
    ):
        _deliver(layers.sizes())
        if not (failures := failed_files(layers.raw)).isEmpty():
            _deliver(failures)


def _watch(options: argparse.Namespace) -> None:
    """Refresh continuously as files arrive."""
    for layers in _build_layers(options):
        create_refresh_stream(layers, Bucket(layers.spark, options.bucket)).start(
            options.every
        )
    _get_session().streams.awaitAnyTermination()


def _status(options: argparse.Namespace) -> None:
    """Show the pending and the failed files, and the latest loads."""
    for layers in _build_layers(options):
        with scratch_area(layers.spark):
            _deliver(summarize_bucket_progress(layers.raw, _build_bucket(options)))
        _deliver(failed_files(layers.raw))
        _deliver(get_load_history(layers.raw).orderBy("load_number", ascending=False))


def _sql(options: argparse.Namespace) -> None:
    """Query the stored tables and views by name."""
    for layers in _build_layers(options):
        layers.register()
    _deliver(_get_session().sql(options.query), options.output)


def _repair(options: argparse.Namespace) -> None:
    """Mend quarantined records and take them through all layers."""
    for layers in _build_layers(options):
        print(f"{layers.raw.repair(dict(options.fix)).count()} records rescued")
        layers.transform()


def _retract(options: argparse.Namespace) -> None:
    """Withdraw faulty loads and repair STAGING."""
    for layers in _build_layers(options):
        upkeep.retract(layers, options.where)
        _deliver(layers.sizes())


def _compact(options: argparse.Namespace) -> None:
    """Rewrite RAW into monthly folders."""
    for layers in _build_layers(options):
        upkeep.compact(layers.raw)
        layers.register()


def _unused(options: argparse.Namespace) -> None:
    """List the folders that no table uses any more."""
    for layers in _build_layers(options):
        for folder in upkeep.find_unreferenced_folders(layers):
            print(folder)


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables."""
    with scratch_area(_get_session()):
        _deliver(
            discover_jobs()[options.name](_get_session(), options.data), options.output
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siltline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    def lake_command(
        run: Callable[[argparse.Namespace], None], one_dataset: bool = False
    ) -> argparse.ArgumentParser:
        added = command(run)
        added.add_argument(
            "--config",
            action="append",
            required=True,
            help="a YAML file or a folder of them",
        )
        added.add_argument("--lake", required=True, help="where the tables are stored")
        added.add_argument(
            "--dataset",
            type=str.lower,
            required=one_dataset,
            help="work on this dataset only",
        )
        return added

    refresh_, watch_, status = map(lake_command, (_refresh, _watch, _status))
    for reads_bucket in (refresh_, watch_, status):
        reads_bucket.add_argument(
            "--bucket", required=True, help="where the files are uploaded"
        )
    for lists_once in (refresh_, status):
        lists_once.add_argument(
            "--inventory",
            help="a Parquet table of the bucket's files, in place of listing it",
        )
    refresh_.add_argument(
        "--retry", action="store_true", help="also try the files that failed before"
    )
    watch_.add_argument(
        "--every", default="1 minute", help="how often to look for files"
    )
    sql = lake_command(_sql)
    sql.add_argument("query")
    repair, retract = (
        lake_command(run, one_dataset=True) for run in (_repair, _retract)
    )
    repair.add_argument(
        "--fix", nargs=2, action="append", required=True, metavar=("COLUMN", "SQL")
    )
    retract.add_argument(
        "--where", required=True, help="a condition on the lineage columns"
    )
    lake_command(_compact)
    lake_command(_unused)
    command(_jobs)
    job = command(_job)
    job.add_argument("name", choices=sorted(discover_jobs()), metavar="NAME")
    job.add_argument("--data", required=True, help="the folder of Parquet tables")
    for returns_rows in (sql, job):
        returns_rows.add_argument(
            "--output",
            help="a new folder for the whole result; otherwise its start is shown",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A faulty configuration ends the program before Spark is started."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.run(options)
    except (ConfigError, FileNotFoundError) as fault:
        parser.error(str(fault))
