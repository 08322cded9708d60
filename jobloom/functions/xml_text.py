"""SQL expressions for parsing a single XML element from potentially malformed input."""

import re

from pyspark.sql.types import StructType

from jobloom.functions.sql_text import identifier, bind_variable, literal, matches_fully

ATTRIBUTE_PREFIX = "_"

_NEVER_MATCH = "(?!)"
_AFTER_TAG_NAME = r"[\s/>]"
_AFTER_ATTRIBUTE_NAME = r"""\s*=\s*["'][^<]*>"""
# Matches unless the next CDATA delimiter is a closing one.
_OUTSIDE_CDATA = r"(?!(?:(?!<!\[CDATA\[|\]\]>).)*+\]\]>)"

_FROM_XML_OPTIONS = "map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', '__broken', 'valueTag', '__text')"


def parse_element(text: str, tag: str, schema: StructType) -> str:
    """Parse attributes and children into a struct; null unless ``text`` is exactly one well-formed ``tag`` element.

    A prefixed field such as ``_id`` holds the value of the ``id`` attribute. Any other field holds an array with
    the text of each child element of that name. Entities are decoded and names are case-sensitive.
    """
    field_ddls = (
        f"{identifier(name)}: {'string' if _is_attribute(name) else 'array<string>'}"
        for name in schema.names
    )
    ddl = f"{identifier(tag)} array<struct<{', '.join(field_ddls)}>>, __broken string"
    # Wrap the input in a root element so that trailing content is parsed instead of ignored.
    wrapped = (
        f"concat('<__line>', {_mask_case_variants(text, schema.names)}, '</__line>')"
    )
    elements = f"wrapper.{identifier(tag)}"
    single_element = (
        f"if(wrapper.__broken IS NULL AND size({elements}) = 1, {elements}[0], NULL)"
    )
    parsed = bind_variable(
        "wrapper",
        f"from_xml({wrapped}, {literal(ddl)}, {_FROM_XML_OPTIONS})",
        single_element,
    )

    name = re.escape(tag)
    self_closing_pattern = rf"<{name}(?:\s[^<]*)?/>"
    paired_tags_pattern = rf"<{name}[\s>].*</{name}\s*>"
    begins_and_ends_with_tag = matches_fully(
        text, rf"(?s)\s*+(?:{self_closing_pattern}|{paired_tags_pattern})\s*"
    )
    return f"CASE WHEN {begins_and_ends_with_tag} THEN {parsed} END"


def extract_field_text(parsed: str, name: str) -> str:
    """Extract an attribute value or the first matching child's text from the result of :func:`parse_element`."""
    return (
        f"{parsed}.{identifier(name)}"
        if _is_attribute(name)
        else f"get({parsed}.{identifier(name)}, 0)"
    )


def _is_attribute(name: str) -> bool:
    return name.startswith(ATTRIBUTE_PREFIX)


def _mask_case_variants(text: str, names: list[str]) -> str:
    """Prefix names that differ from an expected name only in case, because Spark matches them case-insensitively."""

    def build_case_variant_lookahead(expected_names: list[str], suffix: str) -> str:
        alternation = "|".join(map(re.escape, expected_names)) or _NEVER_MATCH
        return f"(?=(?i:{alternation}){suffix})(?!(?:{alternation}){suffix})"

    children = [name for name in names if not _is_attribute(name)]
    attributes = [
        name.removeprefix(ATTRIBUTE_PREFIX) for name in names if _is_attribute(name)
    ]
    tag_pattern = "</?" + build_case_variant_lookahead(children, _AFTER_TAG_NAME)
    attribute_pattern = r"\s" + build_case_variant_lookahead(
        attributes, _AFTER_ATTRIBUTE_NAME
    )
    pattern = f"(?s)({tag_pattern}|{attribute_pattern}){_OUTSIDE_CDATA}"
    return f"regexp_replace({text}, {literal(pattern)}, '$1other-')"
