"""Run templates from requests that bind file paths to template datasets."""

import itertools
import json
import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from jobloom.documents import Document
from jobloom.errors import (
    InvalidDocument,
    InvalidPath,
    JobError,
    JobFailed,
    MissingSink,
    MissingSource,
    TemplateNotFound,
)
from jobloom.plans.job import Job, Template
from jobloom.plans.runner import JobResult, run_job
from jobloom.plans.steps import EXTENDED_FIELDS
from jobloom.session import run_concurrently
from jobloom.sources.endpoints import Sink, Source
from jobloom.sources.formats import get_extension, infer_format, resolve_under_root
from jobloom.storage import escape_wildcards
from jobloom.workspace import unique_folder_path

_log = logging.getLogger(__name__)

# Output file extensions allowed for queued requests.
RESULT_EXTENSIONS = ("csv", "json", "parquet", "orc")

REQUESTS_PER_PAGE = 1000

_STATUS_OF_ERROR = {
    TemplateNotFound: "not_found",
    MissingSource: "missing_source",
    MissingSink: "missing_sink",
}

_REPORT_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "status": pa.string(),
        "dataset": pa.string(),
        "path": pa.string(),
        "column_names": pa.string(),
        "n_rows": pa.int64(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class FileBinding(Document):
    """Binds a template dataset to a path relative to a storage root. The path is literal, not a glob pattern."""

    path: str
    dataset: str

    def as_source(self, root: str) -> Source:
        file_format = infer_format(self.path)
        path = escape_wildcards(resolve_under_root(root, self.path))
        return Source(self.dataset, file_format.name, path, file_format.options)

    def as_sink(self, root: str, single_file: bool) -> Sink:
        file_format = infer_format(self.path)
        return Sink(
            self.dataset,
            file_format.name,
            resolve_under_root(root, self.path),
            file_format.options,
            single_file,
        )


@dataclass(frozen=True)
class RunRequest(Document):
    source_files: tuple[FileBinding, ...]
    sink_files: tuple[FileBinding, ...]
    template_id: int | None = None

    def bindings_for(
        self, template: Template
    ) -> tuple[tuple[FileBinding, ...], tuple[FileBinding, ...]]:
        """Return the source and sink bindings the template uses. Unused ones are dropped before path validation."""
        return template.choose(
            {file.dataset: file for file in self.source_files},
            {file.dataset: file for file in self.sink_files},
        )


def run_request(
    spark: SparkSession,
    template: Template | str,
    request: RunRequest | str,
    root: str,
    *,
    output_root: str | None = None,
    single_files: bool = True,
    job_id: str | None = None,
) -> JobResult:
    """Run a template on the files listed in a request. Both may be passed as JSON strings.

    Paths are resolved under ``root``; sinks use ``output_root`` instead if it is set. Formats are inferred from
    file extensions. CSV is read with a header and schema inference. By default each output is a single file that
    is easy to share; for large outputs, disable ``single_files`` to write directories of part files.
    """
    template = Template.from_json(template) if isinstance(template, str) else template
    request = RunRequest.from_json(request) if isinstance(request, str) else request
    source_files, sink_files = request.bindings_for(template)
    sources = tuple(file.as_source(root) for file in source_files)
    sinks = tuple(
        file.as_sink(output_root or root, single_files) for file in sink_files
    )
    return run_job(spark, Job(sources, template.transformations, sinks), job_id)


def run_queued_requests(
    requests_df: DataFrame,
    templates_df: DataFrame,
    root: str,
    output_root: str,
    *,
    single_files: bool = True,
    extended_steps: bool = False,
) -> DataFrame:
    """Run queued requests concurrently against stored templates and return a status report.

    ``requests_df`` has ``request_id``, ``template_id``, ``source_files`` and ``sink_files``; ``templates_df`` has
    ``id`` and ``json_definition``. Requests are fetched, and the report is written, one page at a time. Each request
    runs as a separate Spark job that writes to ``output_root/<request_id>``, and failures are isolated per request.
    Stored steps may use ``EXTENDED_FIELDS`` only if ``extended_steps`` is enabled.

    A successful request produces one report row per sink, with ``status`` set to ``ok``. Any other request produces
    one row with the ``error`` and a status of ``not_found``, ``missing_source``, ``missing_sink`` or ``failed``.
    """
    spark = requests_df.sparkSession
    n_pages = math.ceil(requests_df.count() / REQUESTS_PER_PAGE)
    if not n_pages:
        return spark.createDataFrame(_REPORT_SCHEMA.empty_table())
    definitions_df = templates_df.selectExpr("id AS template_id", "json_definition")
    request_rows = (
        requests_df.join(definitions_df, "template_id", "left")
        .repartition(n_pages)
        .toLocalIterator()
    )

    def process_request(row: Row) -> list[dict]:
        try:
            template = _load_template(row, extended_steps)
            outcomes = _run_queued_request(
                spark,
                template,
                row,
                root,
                f"{output_root}/{row.request_id}",
                single_files,
            )
        except Exception as error:
            level = logging.INFO if _is_client_error(error) else logging.ERROR
            _log.log(level, "request %s did not run", row.request_id, exc_info=True)
            outcomes = [
                {
                    "status": _STATUS_OF_ERROR.get(type(error), "failed"),
                    "error": str(error),
                }
            ]
        return [{"request_id": row.request_id, **outcome} for outcome in outcomes]

    report_path = unique_folder_path(spark, "report")
    for page in itertools.batched(
        run_concurrently(spark, process_request, request_rows), REQUESTS_PER_PAGE
    ):
        page_table = pa.Table.from_pylist(
            list(itertools.chain.from_iterable(page)), _REPORT_SCHEMA
        )
        spark.createDataFrame(page_table).coalesce(1).write.mode("append").parquet(
            report_path
        )
    return spark.read.schema(from_arrow_schema(_REPORT_SCHEMA)).parquet(
        escape_wildcards(report_path)
    )


def _is_client_error(error: Exception) -> bool:
    """Return whether the request is at fault. Failures after analysis are excluded, as the cluster may cause them."""
    return isinstance(
        error.__cause__ if isinstance(error, JobFailed) else error,
        AnalysisException | JobError,
    )


def _load_template(row: Row, extended_steps: bool) -> Template:
    if row.json_definition is None:
        raise TemplateNotFound(f"there is no template {row.template_id}")
    template = Template.from_json(row.json_definition)
    fields = {
        name
        for step in json.loads(row.json_definition)["transformations"]
        for name in step
    }
    if not extended_steps and (disallowed_fields := sorted(fields & EXTENDED_FIELDS)):
        raise InvalidDocument(
            f"template {row.template_id}: unknown fields {disallowed_fields}"
        )
    return template


def _run_queued_request(
    spark: SparkSession,
    template: Template,
    row: Row,
    root: str,
    output_root: str,
    single_files: bool,
) -> list[dict]:
    request = RunRequest(
        _complete_bindings(row.source_files), _complete_bindings(row.sink_files)
    )
    _, sink_files = request.bindings_for(template)
    if invalid_paths := [
        file.path
        for file in sink_files
        if get_extension(file.path) not in RESULT_EXTENSIONS
    ]:
        raise InvalidPath(
            f"the extensions of {invalid_paths} are none of {', '.join(RESULT_EXTENSIONS)}"
        )
    options = {
        "output_root": output_root,
        "single_files": single_files,
        "job_id": f"request-{row.request_id}",
    }
    result = run_request(spark, template, request, root, **options)
    return [
        {
            "status": "ok",
            **file.to_dict(),
            "column_names": ",".join(output.columns),
            "n_rows": output.n_rows,
        }
        for file, output in zip(sink_files, result.outputs, strict=True)
    ]


def _complete_bindings(files: Iterable[Row | None] | None) -> tuple[FileBinding, ...]:
    pairs = ((file.path, file.dataset) for file in files or () if file)
    return tuple(FileBinding(*pair) for pair in pairs if None not in pair)
