"""Simple, unoptimized reference implementations of the parsers and graph algorithms, using only the standard library."""

import csv
import io
import json
import re
from collections import defaultdict
from collections.abc import Iterable
from xml.etree import ElementTree

csv.field_size_limit(1 << 30)

_CR_PLACEHOLDER = chr(0xE000)


def decoded(content: bytes) -> str | None:
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return None


def csv_cells(line: str, delimiter: str = ",") -> list[str]:
    return next(csv.reader([line], delimiter=delimiter), [])


def parse_csv_records(text: str) -> list[list[str]]:
    """Parse non-empty records terminated by LF or CRLF. A lone CR is masked because the csv module would reject it."""
    masked_text = re.sub(r"\r(?!\n)", _CR_PLACEHOLDER, text)
    return [
        [cell.replace(_CR_PLACEHOLDER, "\r") for cell in cells]
        for cells in csv.reader(io.StringIO(masked_text))
        if cells
    ]


def cell(cells: list[str], index: int) -> str | None:
    return cells[index] or None if index < len(cells) else None


def json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return value_if_type(
            json.loads(text or "", parse_constant=reject_constant), dict
        )
    except ValueError:
        return None


def value_if_type(value, expected_type: type):
    return value if type(value) is expected_type else None


def int_if_in_range(value, bits: int) -> int | None:
    return (
        value
        if type(value) is int and -(1 << bits - 1) <= value < 1 << bits - 1
        else None
    )


def parse_integer(text: str | None, bits: int) -> int | None:
    return (
        int_if_in_range(int(text), bits)
        if re.fullmatch(r"[+-]?[0-9]+", text or "")
        else None
    )


def parse_xml_element(line: str, tag: str) -> ElementTree.Element | None:
    try:
        element = ElementTree.fromstring(line)
    except ElementTree.ParseError:
        return None
    return element if element.tag == tag else None


def chain_roots(edges: Iterable[tuple[int, int | None]]) -> list[tuple]:
    candidate_parents = defaultdict(list)
    for node, parent in edges:
        candidate_parents[node] += [] if parent is None else [parent]
    parents = {
        node: min(candidates)
        for node, candidates in candidate_parents.items()
        if candidates
    }

    def find_root(node: int) -> tuple:
        visited = set()
        while node in parents and node not in visited:
            visited.add(node)
            node = parents[node]
        return (None, None, True) if node in visited else (node, len(visited), False)

    return [(node, *find_root(node)) for node in candidate_parents]


def connected_components(memberships: Iterable[tuple[int, str | None]]) -> list[tuple]:
    """Return each node with the minimum node ID and size of its connected component."""
    components, first_node_by_value = {}, {}
    for node, value in memberships:
        source = components.setdefault(node, {node})
        target = (
            source
            if value is None
            else components[first_node_by_value.setdefault(value, node)]
        )
        if target is not source:
            target |= source
            components.update(dict.fromkeys(source, target))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]
