"""URL validation and parsing. The extraction functions expect URLs accepted by :func:`validate_http_url`."""

from jobloom.functions.sql_text import literal, matches_fully

# Possessive quantifiers keep matching linear and prevent stack overflows on long URLs.
_HOST_LABEL_PATTERN = "[A-Za-z0-9]++(?:-++[A-Za-z0-9]++)*+"
_URL_COMPONENT_PATTERN = "(?:[A-Za-z0-9._~/=&+:-]++|%[0-9A-Fa-f]{2})*+"
_HTTP_URL_PATTERN = rf"(?i:https?)://{_HOST_LABEL_PATTERN}(?:\.{_HOST_LABEL_PATTERN})*+(?::[0-9]++)?(?:/{_URL_COMPONENT_PATTERN})?(?:\?{_URL_COMPONENT_PATTERN})?(?:#{_URL_COMPONENT_PATTERN})?"


def validate_http_url(text: str) -> str:
    """Return ``text`` if it is a simple, well-formed HTTP or HTTPS URL, otherwise null."""
    return f"CASE WHEN {matches_fully(text, _HTTP_URL_PATTERN)} THEN {text} END"


def extract_host(url: str) -> str:
    """Extract the lowercase host, without the port."""
    return f"lower(substring_index(substring_index({_extract_origin(url)}, '/', -1), ':', 1))"


def path(url: str) -> str:
    """Extract the path, or an empty string if the URL has none."""
    return (
        f"substr({_strip_query_and_fragment(url)}, length({_extract_origin(url)}) + 1)"
    )


def extract_query_parameter(url: str, name: str) -> str:
    """Extract the first value of a query parameter without URL-decoding it; null if the parameter is absent."""
    pattern = rf"\A[^?#]*+\?(?:(?!\Q{name}\E=)[^&#]*+&)*+\Q{name}\E=([^&#]*)"
    value = f"get(regexp_extract_all({url}, {literal(pattern)}), 0)"
    return f"CASE WHEN contains({url}, {literal(name + '=')}) THEN {value} END"


def extract_fragment(url: str) -> str:
    """Extract the fragment, or null if the URL has none."""
    return f"CASE WHEN contains({url}, '#') THEN substring_index({url}, '#', -1) END"


def _strip_query_and_fragment(url: str) -> str:
    return f"substring_index(substring_index({url}, '#', 1), '?', 1)"


def _extract_origin(url: str) -> str:
    """Extract the scheme, host and port."""
    return f"substring_index({_strip_query_and_fragment(url)}, '/', 3)"
