"""Store templates as JSON files in a directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from jobloom.errors import InvalidDocument, TemplateNotFound
from jobloom.functions.sql_text import literal
from jobloom.plans.job import Template
from jobloom.storage import StoragePath

_FILE_NAME_PATTERN = r"^([0-9]+)\.json$"


class TemplateStore:
    """A directory with one ``<id>.json`` file per template. Stored templates are immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = StoragePath(spark, folder)

    def ids(self) -> list[int]:
        names = self._folder.sizes() if self._folder.exists() else ()
        return sorted(
            int(match[1])
            for name in names
            if (match := re.match(_FILE_NAME_PATTERN, name))
        )

    def get(self, template_id: int) -> Template:
        file = self._folder / f"{template_id}.json"
        if not file.exists():
            raise TemplateNotFound(f"there is no template {template_id}")
        return Template.from_json(file.read_text())

    def add(self, template: Template) -> int:
        """Store a template and return its new id. It must have a unique name; only its structure is validated."""
        ids = self.ids()
        if not template.name or any(
            self.get(existing_id).name == template.name for existing_id in ids
        ):
            raise InvalidDocument(
                f"a stored template needs a name of its own, not {template.name!r}"
            )
        template_id = max(ids, default=0) + 1
        (self._folder / f"{template_id}.json").write_text(template.to_json(indent=2))
        return template_id

    def table(self) -> DataFrame:
        """Return the ``id`` and ``json_definition`` of every template, as expected by ``run_queued_requests``."""
        files_df = self._spark.read.text(self._folder.as_pattern(), wholetext=True)
        return files_df.filter(
            f"_metadata.file_name RLIKE {literal(_FILE_NAME_PATTERN)}"
        ).selectExpr(
            f"CAST(regexp_extract(_metadata.file_name, {literal(_FILE_NAME_PATTERN)}) AS BIGINT) AS id",
            "value AS json_definition",
        )
