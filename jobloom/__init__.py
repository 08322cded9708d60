"""Declarative data jobs on Apache Spark: named sources, six step types, and safely published sinks."""

from jobloom.operators.window_functions import WindowFunction
from jobloom.plans.clauses import Latest, Lists, Percentiles, Sessions, Within
from jobloom.plans.flow import Flow, template_of
from jobloom.plans.job import Job, Template
from jobloom.plans.requests import (
    FileBinding,
    RunRequest,
    run_queued_requests,
    run_request,
)
from jobloom.plans.runner import JobResult, build_datasets, cancel_job, run_job
from jobloom.plans.steps import (
    Filter,
    Join,
    Map,
    Merge,
    Reduce,
    Select,
    Step,
    apply_steps,
)
from jobloom.plans.template_store import TemplateStore
from jobloom.session import build_session
from jobloom.sources.endpoints import Sink, Source

__all__ = [
    "FileBinding",
    "Filter",
    "Flow",
    "Job",
    "JobResult",
    "Join",
    "Latest",
    "Lists",
    "Map",
    "Merge",
    "Percentiles",
    "Reduce",
    "RunRequest",
    "Select",
    "Sessions",
    "Sink",
    "Source",
    "Step",
    "Template",
    "TemplateStore",
    "WindowFunction",
    "Within",
    "apply_steps",
    "build_datasets",
    "build_session",
    "cancel_job",
    "run_job",
    "run_queued_requests",
    "run_request",
    "template_of",
]
