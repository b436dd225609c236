"""Load a forum archive, watch it for new files, or run one of the ready-made jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from threadmill import analytics, models, plans, quality, streaming
from threadmill.config import LoadConfig
from threadmill.operators.allow_list import AllowList
from threadmill.plans.large_files import reframe_and_verify
from threadmill.plans.loader import Loader
from threadmill.plans.repairs import replay
from threadmill.session import build_session
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.archive import FRAME_BYTES, Archive
from threadmill.sources.progress_file import read_progress_file
from threadmill.streaming.archive_watch import ArchiveWatch
from threadmill.workspace import temporary_results

log = logging.getLogger(__name__)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function that needs only a session and a folder of tables, by name."""
    jobs = {}
    for package in (plans, quality, analytics, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [each.name for each in parameters if each.default is each.empty] == [
        "spark",
        "data_dir",
    ]


def _load(arguments: argparse.Namespace) -> None:
    """Load what is new in the archive."""
    print(
        json.dumps(
            asdict(
                LoadConfig.read(arguments.config).load(build_session(arguments.master))
            )
        )
    )


def _watch(arguments: argparse.Namespace) -> None:
    """Load files as a stream, in the order in which they arrive."""
    config, warehouse = _load_config_and_warehouse(arguments)
    warehouse.prepare()
    loader = Loader(warehouse, AllowList(config.subreddits), config.options)
    watch = ArchiveWatch(Archive(warehouse.spark, config.archive), loader)
    watch.start(arguments.interval, arguments.files_per_batch).awaitTermination()


def _replay(arguments: argparse.Namespace) -> None:
    """Admit the quarantined lines whose only fault is an unknown field."""
    config, warehouse = _load_config_and_warehouse(arguments)
    outcomes = (
        replay(AllowList(config.subreddits), warehouse, config.options)
        .groupBy("outcome")
        .count()
    )
    print(json.dumps(dict(outcomes.collect())))


def _adopt(arguments: argparse.Namespace) -> None:
    """Start the ledger from another loader's JSON progress file."""
    _, warehouse = _load_config_and_warehouse(arguments)
    if warehouse.ledger.locations():
        raise SystemExit("the warehouse already has a ledger")
    n_files = warehouse.ledger.replace(
        read_progress_file(warehouse.spark, arguments.progress)
    )
    log.info("took over the progress of %d files", n_files)


def _superseded(arguments: argparse.Namespace) -> None:
    """List the warehouse's folders that no table needs any more, for their owner to delete."""
    config, warehouse = _load_config_and_warehouse(arguments)
    for table in warehouse.loaded_tables():
        sys.stdout.writelines(
            f"{uri}\n" for uri in table.superseded(config.keep_versions or 0)
        )


def _reframe(arguments: argparse.Namespace) -> None:
    """Copy an archive into short zstd frames, so that many tasks can share each of its files."""
    spark = build_session(arguments.master)
    archive = Archive(spark, arguments.archive)
    target = Archive(spark, arguments.target)
    with temporary_results():
        copies = reframe_and_verify(archive, target, arguments.frame_bytes)
        for failure in copies.filter("error IS NOT NULL").toLocalIterator():
            log.warning("%s has no sound copy: %s", failure.path, failure.error)
        totals = copies.selectExpr(
            "count_if(error IS NULL) AS copied", "count(error) AS failed"
        ).first()
    print(json.dumps(totals.asDict()))


def _run(arguments: argparse.Namespace) -> None:
    """Run a ready-made job."""
    with temporary_results():
        result = discover_jobs()[arguments.job](
            build_session(arguments.master), arguments.data_dir
        )
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=40)


def _jobs(_arguments: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    purposes = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:29}{purpose}\n" for name, purpose in purposes.items())
    )


def _load_config_and_warehouse(
    arguments: argparse.Namespace,
) -> tuple[LoadConfig, Warehouse]:
    config = LoadConfig.read(arguments.config)
    return config, config.open_warehouse(build_session(arguments.master))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadmill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--log-file", help="write reports here instead of to standard error"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        added.set_defaults(command=command)
        return added

    load, watch, replay_quarantine, adopt, run, _ = map(
        add, (_load, _watch, _replay, _adopt, _run, _jobs)
    )
    for configured in (load, watch, replay_quarantine, adopt, add(_superseded)):
        configured.add_argument("config", help="JSON file that describes the load")
    watch.add_argument(
        "--interval",
        help='keep looking this often, such as "1 minute"; by default stop when idle',
    )
    watch.add_argument("--files-per-batch", type=int)
    adopt.add_argument("progress", help="the progress file")
    reframe = add(_reframe)
    reframe.add_argument("archive")
    reframe.add_argument(
        "target",
        help="the folder for the copies; files that it already has are skipped",
    )
    reframe.add_argument(
        "--frame-bytes",
        type=int,
        default=FRAME_BYTES,
        help="the unpacked bytes in each frame",
    )
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help="a folder of Parquet tables, or a warehouse")
    run.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(
        filename=arguments.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("threadmill").setLevel(logging.INFO)
    arguments.command(arguments)
