"""SQL expressions for cleaning text and parsing file names and key-value strings."""

from jobloom.functions.sql_text import bind_variable, literal

# Ranges for use inside a regex character class.
CONTROL_CHARACTERS = r"\x00-\x1F"
INVALID_XML_CHARACTERS = CONTROL_CHARACTERS + r"\x{FFFE}\x{FFFF}"


def replace_with_spaces(text: str, characters: str) -> str:
    """Replace each of the given characters with a space."""
    return f"regexp_replace({text}, {literal(f'[{characters}]')}, ' ')"


def trim_to_null(text: str, trim_chars: str = " ") -> str:
    """Trim ``trim_chars`` from both ends, returning null if the result is empty."""
    return f"nullif(btrim({text}, {literal(trim_chars)}), '')"


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def file_extension(name: str) -> str:
    """Extract the text after the last dot of a file name; empty if the name has no dots or only leading dots."""
    return f"if(contains(trim(LEADING '.' FROM {name}), '.'), substring_index({name}, '.', -1), '')"


def file_stem(name: str) -> str:
    """Strip the extension from a file name."""
    pattern = literal(r"(?s)\A(\.*+.+)\.[^.]*\z")
    return f"regexp_replace({name}, {pattern}, '$1')"


def parse_key_value_map(
    text: str, pair_delim: str = ";", key_value_delim: str = "="
) -> str:
    """Parse ``key=value;key=value`` into a map with sorted keys.

    Empty pairs are skipped, and a pair without ``key_value_delim`` gets a null value. Duplicate keys keep the last
    value, whereas ``str_to_map`` would fail.
    """
    pair_pattern = literal(rf"\Q{pair_delim}\E")
    delim = literal(key_value_delim)
    value = f"if(contains(piece, {delim}), substr(piece, instr(piece, {delim}) + {len(key_value_delim)}), NULL)"
    entry = f"named_struct('key', substring_index(piece, {delim}, 1), 'recency', -place, 'value', {value})"
    pairs = f"filter(split({text}, {pair_pattern}), piece -> piece <> '')"
    sorted_entries = f"sort_array(transform({pairs}, (piece, place) -> {entry}))"
    deduplicated = "filter(entries, (entry, place) -> place = 0 OR entry.key <> get(entries, place - 1).key)"
    map_expr = f"map_from_entries(transform({deduplicated}, entry -> struct(entry.key, entry.value)))"
    return bind_variable("entries", sorted_entries, map_expr)
