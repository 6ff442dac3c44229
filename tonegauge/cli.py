"""Command-line interface. Each job is a subcommand with options generated from its parameters."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonegauge.jobs import labelling, loading, reports, training
from tonegauge.plans.catalog import discover_queries
from tonegauge.session import build_session
from tonegauge.streaming import csv_folder, hashtags, posts, submissions
from tonegauge.streaming.training import stream_training

log = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., Any]] = {
    "train": training.train,
    "update-model": training.update_model,
    "promote-model": training.promote_model,
    "import-model": training.import_model,
    "export-model": training.export_model,
    "hourly-report": reports.hourly_report,
    "profile-json": reports.profile_json,
    "summary-json": reports.summary_json,
    "merge-delivery": reports.merge_delivery,
    "label-files": labelling.label_files,
    "validate": labelling.validate,
    "score-submissions": labelling.score_submissions,
    "rate-with-challenger": labelling.rate_with_challenger,
    "score-table": labelling.score_table,
    "rescore": labelling.rescore,
    "import-posts": loading.import_posts,
    "adopt-posts": loading.adopt_posts,
    "append-posts": loading.append_posts,
    "load-by-header": loading.load_by_header,
    "audit-posts": loading.audit_posts,
    "ingest": submissions.ingest,
    "live-summary": submissions.live_summary,
    "label-ages": submissions.summary_with_label_ages,
    "count-requests": submissions.count_requests,
    "watch-folder": csv_folder.watch_folder,
    "stream-scores": posts.stream_scores,
    "stream-summary": posts.stream_summary,
    "stream-accuracy": posts.stream_accuracy,
    "stream-windows": posts.stream_windows,
    "stream-bursts": hashtags.stream_bursts,
    "stream-training": stream_training,
}

_PREVIEW_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result_path", None)
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(param_type := parameter.annotation):
            options[name] = param_type(
                **{field.name: options.pop(field.name) for field in fields(param_type)}
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tonegauge").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result_path:
        result.write.parquet(result_path)
    elif isinstance(result, DataFrame):
        result.show(_PREVIEW_ROWS, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tonegauge", description="Measure opinion in short posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)

    queries = discover_queries()
    subparser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a folder of tables.",
        epilog="\n".join(
            f"{name}: {_get_docstring_summary(query)}"
            for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    subparser.add_argument("--data", dest="data_dir", required=True, metavar="PATH")
    _add_result_option(subparser)
    subparser.set_defaults(job=_run_query)
    return parser


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return discover_queries()[name](spark, data_dir)


def _get_docstring_summary(func: Callable[..., Any]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    """Add a CLI option for each job parameter, expanding dataclass parameters into one option per field."""
    signature = inspect.signature(target)
    help_by_param = dict(re.findall(r"(?m)^ +(\w+): (.+)$", inspect.getdoc(target)))
    for name, parameter in signature.parameters.items():
        flag = "--" + name.removesuffix("_path").replace("_", "-")
        param_type = parameter.annotation
        default = parameter.default
        help_text = help_by_param.get(name)
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif name.endswith("_path"):
            parser.add_argument(
                flag,
                dest=name,
                metavar="PATH",
                required=param_type is str,
                help=help_text,
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif default is None:
            parser.add_argument(flag, type=get_args(param_type)[0], help=help_text)
        elif param_type is not SparkSession:
            parser.add_argument(
                flag, type=param_type, default=default, help=f"default: {default}"
            )
    if signature.return_annotation is DataFrame:
        _add_result_option(parser)


def _add_result_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--result",
        dest="result_path",
        metavar="PATH",
        help="write the result as Parquet, not a preview",
    )
