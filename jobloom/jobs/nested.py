"""Jobs that extract values from arrays, key-value strings, JSON, URLs and raw text records, preserving row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.functions import csv_text, json_text, urls, xml_text
from jobloom.functions.text import parse_key_value_map, trim_to_null
from jobloom.jobs.tables import ACTIVITY, PROFILES, run_flow
from jobloom.plans.flow import Flow

_ATTRIBUTES_SCHEMA = (
    "device struct<os: string, version: int>, labels array<string>, retries int"
)


def tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length, ends, beginning and sorted distinct values of each profile's tags."""
    tag_summary = PROFILES.map(known="array_compact(tags)").derive(
        "person_id",
        n_tags="array_size(tags)",
        first_tag="try_element_at(tags, 1)",
        last_tag="try_element_at(tags, -1)",
        leading_tags="slice(tags, 1, 3)",
        sorted_tags="sort_array(array_distinct(known))",
        has_empty_tag="array_contains(known, '')",
    )
    return run_flow(spark, data_dir, tag_summary)


TAG_LISTS_SQL = """
SELECT person_id, len(tags)::INT AS n_tags, tags[1] AS first_tag, tags[-1] AS last_tag, tags[:3] AS leading_tags,
       list_sort(list_distinct(tags)) AS sorted_tags, list_contains(list_distinct(tags), '') AS has_empty_tag
FROM profiles
"""


def score_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's scores centred on 50, passing scores, total and deltas between consecutive scores."""
    score_summary = PROFILES.derive(
        "person_id",
        centred="transform(scores, score -> bigint(score) - 50)",
        passing="filter(scores, score -> score >= 50)",
        total="aggregate(scores, 0L, (so_far, score) -> so_far + nvl(score, 0))",
        has_perfect="exists(scores, score -> score <=> 100)",
        changes="transform(slice(scores, 2, array_size(scores)), (score, place) -> bigint(score) - scores[place])",
    )
    return run_flow(spark, data_dir, score_summary)


SCORE_LISTS_SQL = """
SELECT person_id, [score::BIGINT - 50 FOR score IN scores] AS centred,
       list_filter(scores, lambda score: score >= 50) AS passing,
       CASE WHEN scores IS NOT NULL THEN coalesce(list_sum(scores), 0)::BIGINT END AS total,
       list_contains(list_distinct(scores), 100) AS has_perfect,
       [scores[place + 1]::BIGINT - scores[place] FOR place IN range(1, len(scores))] AS changes
FROM profiles
"""


def preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each profile's ``key=value`` settings into sorted keys, their values and a struct of display settings."""
    settings = PROFILES.map(settings=parse_key_value_map("prefs")).derive(
        "person_id",
        pref_keys="map_keys(settings)",
        pref_values="map_values(settings)",
        has_beta="map_contains_key(settings, 'beta')",
        display="if(settings IS NULL, NULL, named_struct('lang', settings['lang'], 'theme', settings['theme']))",
    )
    return run_flow(spark, data_dir, settings)


PREFERENCES_SQL = """
WITH split AS (SELECT *, list_reverse([piece FOR piece IN string_split(prefs, ';') IF piece <> '']) AS pieces
               FROM profiles),
     given AS (SELECT *, [split_part(piece, '=', 1) FOR piece IN pieces] AS names,
                      [if(contains(piece, '='), piece[strpos(piece, '=') + 1:], NULL) FOR piece IN pieces] AS settings
               FROM split)
SELECT person_id, list_sort(list_distinct(names)) AS pref_keys,
       [settings[list_position(names, name)] FOR name IN pref_keys] AS pref_values,
       list_contains(names, 'beta') AS has_beta,
       CASE WHEN prefs IS NOT NULL THEN {'lang': settings[list_position(names, 'lang')],
                                         'theme': settings[list_position(names, 'theme')]} END AS display
FROM given
"""


def device_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each activity's JSON attributes into typed columns, and serialize two of them back to JSON.

    Input that is not a single complete JSON object yields nulls, even if it can be partially parsed.
    """
    schema = StructType.fromDDL(_ATTRIBUTES_SCHEMA)
    parsed = ACTIVITY.map(
        members=json_text.members("attrs", schema),
        found=json_text.cast_json_value("members", schema),
    )
    attributes = parsed.derive(
        "activity_id",
        is_object="members IS NOT NULL",
        os="found.device.os",
        os_version="found.device.version",
        retries="found.retries",
        n_labels="array_size(found.labels)",
        first_label="get(found.labels, 0)",
        summary="CASE WHEN is_object THEN to_json(struct(os_version, retries)) END",
    )
    return run_flow(spark, data_dir, attributes)


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path, campaign parameter and fragment of each logged URL. Malformed URLs yield nulls."""
    components = ACTIVITY.map(address=urls.validate_http_url("url")).derive(
        "activity_id",
        host=urls.extract_host("address"),
        path=urls.path("address"),
        ref=urls.extract_query_parameter("address", "ref"),
        fragment=urls.extract_fragment("address"),
    )
    return run_flow(spark, data_dir, components)


_HOST_LABEL_PATTERN = "[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?"
_URL_COMPONENT_PATTERN = "([A-Za-z0-9._~/=&+:-]|%[0-9A-Fa-f]{2})*"

URL_PARTS_SQL = rf"""
SELECT activity_id, lower(regexp_extract(rest, '^[^:/?#]*')) AS host,
       regexp_extract(string_split(string_split(rest, '#')[1], '?')[1], '/.*') AS path,
       list_filter(string_split(string_split(string_split(rest, '#')[1], '?')[2], '&'),
                   lambda piece: starts_with(piece, 'ref='))[1][5:] AS ref,
       string_split(rest, '#')[2] AS fragment
FROM (SELECT activity_id,
             CASE WHEN regexp_full_match(url, '[hH][tT][tT][pP][sS]?://{_HOST_LABEL_PATTERN}(\.{_HOST_LABEL_PATTERN})*(:[0-9]+)?'
                                              || '(/{_URL_COMPONENT_PATTERN})?(\?{_URL_COMPONENT_PATTERN})?(#{_URL_COMPONENT_PATTERN})?')
                  THEN url[strpos(url, '://') + 3:] END AS rest
      FROM activity)
"""


def feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last name and age as strings from each raw CSV or XML line, along with the line ID."""
    person_expr = xml_text.parse_element(
        "line", "person", StructType.fromDDL("last_name string, age string")
    )
    lines = Flow("feed_lines").filter(
        "endswith(path, '.csv') OR endswith(path, '.xml')"
    )
    parsed = lines.map(
        cells=f"CASE WHEN endswith(path, '.csv') THEN {csv_text.cells('line')} END",
        person=f"CASE WHEN endswith(path, '.xml') THEN {person_expr} END",
    )
    fields = parsed.derive(
        "line_id",
        last_name=trim_to_null(
            f"coalesce(get(cells, 2), {xml_text.extract_field_text('person', 'last_name')})"
        ),
        age_text=trim_to_null(
            f"coalesce(get(cells, 3), {xml_text.extract_field_text('person', 'age')})"
        ),
    )
    return run_flow(spark, data_dir, fields)
