"""Command-line interface. Each command prints its result as JSON, or prints a one-line error and exits with 1."""

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from jobloom.errors import InvalidDocument, JobError
from jobloom.plans.job import Job, Template
from jobloom.plans.requests import RunRequest, run_request
from jobloom.plans.runner import JobResult, build_datasets, run_job, running_as
from jobloom.plans.template_store import TemplateStore
from jobloom.session import build_session
from jobloom.sources.conversion import convert_csv_file


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    session = spark or build_session(
        f"jobloom {options.command}", options.master, dict(options.conf)
    )
    try:
        print(
            json.dumps(options.handler(session, options), indent=2, ensure_ascii=False)
        )
        return 0
    except (JobError, OSError) as error:
        print(f"jobloom: {error}", file=sys.stderr)
        return 1
    finally:
        if spark is None:
            session.stop()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run a job document."""
    job = _load_job(options)
    return _summarize_result(
        run_job(
            spark,
            job.with_single_files() if options.single_files else job,
            options.job_id,
        )
    )


def _validate_job(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Check a job document against its sources and show the columns of its sinks, without writing anything."""
    job = _load_job(options)
    with running_as(spark, "check"):
        datasets = build_datasets(spark, job)
    return {
        sink.input: [" ".join(column) for column in datasets[sink.input].dtypes]
        for sink in job.sinks
    }


def _add_template(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Store a template and show its id."""
    template = Template.from_json(_text(options.template))
    return {
        "id": TemplateStore(spark, options.store).add(template),
        "name": template.name,
    }


def _show_template(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Show a stored template."""
    return {
        "id": options.id,
        **TemplateStore(spark, options.store).get(options.id).to_dict(),
    }


def _run_request(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run a stored template on the files that a request names."""
    request = RunRequest.from_json(_text(options.request))
    if request.template_id is None:
        raise InvalidDocument("the request has no template_id")
    template = TemplateStore(spark, options.store).get(request.template_id)
    return _summarize_result(
        run_request(
            spark,
            template,
            request,
            options.root,
            single_files=not options.folders,
            job_id=options.job_id,
        )
    )


def _convert_csv_to_json(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Convert a CSV file to JSON Lines whose values are all text."""
    with running_as(spark, "to-json"):
        output = convert_csv_file(
            spark, options.csv, options.json, encoding=options.encoding
        )
    return {"path": output.sink.path, "n_rows": output.n_rows}


def _load_job(options: argparse.Namespace) -> Job:
    job = Job.from_json(_text(options.job))
    return job.with_paths(**dict(options.set)) if options.set else job


def _text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8-sig")


def _summarize_result(result: JobResult) -> dict:
    outputs = [
        {"dataset": out.sink.input, "path": out.sink.path, "n_rows": out.n_rows}
        for out in result.outputs
    ]
    prior_versions = [
        out.earlier_version for out in result.outputs if out.earlier_version
    ]
    return {"job_id": result.job_id, "outputs": outputs} | (
        {"earlier_versions": prior_versions} if prior_versions else {}
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(
        prog="jobloom", description="Run declared data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="where Spark runs, if not started by spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _run_job)
    check_parser = add_command("check", _validate_job)
    for job_parser in (run_parser, check_parser):
        job_parser.add_argument("job", help="a JSON job document")
        job_parser.add_argument(
            "--set", help="fill in ${NAME} in the document's paths", **key_value_kwargs
        )
    run_parser.add_argument(
        "--single-files", action="store_true", help="write every sink as one file"
    )

    add_parser = add_command("add-template", _add_template)
    show_parser = add_command("show-template", _show_template)
    add_parser.add_argument("template", help="a JSON template")
    show_parser.add_argument("id", type=int)

    request_parser = add_command("request", _run_request)
    request_parser.add_argument("request", help="a JSON request")
    request_parser.add_argument(
        "--root", required=True, help="the folder under which the request's paths lie"
    )
    request_parser.add_argument(
        "--folders",
        action="store_true",
        help="write folders of parts instead of single files",
    )
    for store_parser in (add_parser, show_parser, request_parser):
        store_parser.add_argument(
            "--store", required=True, help="the folder of stored templates"
        )
    for job_id_parser in (run_parser, request_parser):
        job_id_parser.add_argument(
            "--job-id",
            help="names the run; give the same id to restart one that was stopped",
        )

    to_json_parser = add_command("to-json", _convert_csv_to_json)
    to_json_parser.add_argument("csv")
    to_json_parser.add_argument("json")
    to_json_parser.add_argument(
        "--encoding", default="UTF-8", choices=("UTF-8", "ISO-8859-1", "US-ASCII")
    )
    return parser
