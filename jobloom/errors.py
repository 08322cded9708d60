"""Exceptions raised by jobloom. Expression and data errors are raised by Spark."""


class JobError(Exception):
    """Base class for all jobloom errors."""


class InvalidDocument(JobError, ValueError):
    """A job, template, request or step does not match the expected schema."""


class UnknownDataset(JobError, LookupError):
    """A step or sink references a dataset that is not defined upstream."""


class MissingSource(JobError, ValueError):
    """A source declared by a template was not bound."""


class MissingSink(JobError, ValueError):
    """A sink declared by a template was not bound."""


class TemplateNotFound(JobError, LookupError):
    """No stored template has the requested id."""


class InvalidPath(JobError, ValueError):
    """A path escapes its storage root, has an unrecognized format or cannot store the requested output."""


class JobFailed(JobError):
    """Spark could not read, compute or write a job's data. The Spark error is the ``__cause__``."""

    def __init__(self, job_id: str, reason: str):
        super().__init__(f"job {job_id} failed: {reason}")
        self.job_id = job_id


class PublishFailed(JobError):
    """Completed output could not be published to its target path. The message gives the path where it is retained."""
