"""JSON serialization and deserialization for the frozen dataclasses that define jobs."""

import dataclasses
import json
import types
import typing
from collections.abc import Mapping
from typing import Any, ClassVar, Self

from jobloom.errors import InvalidDocument

# Values accepted for boolean fields in addition to JSON true and false.
_TRUE_VALUES = ("1", "on", "t", "true", "y", "yes")
_FALSE_VALUES = ("0", "off", "f", "false", "n", "no")


class Document:
    """Base class for dataclasses that are validated against their type hints when deserialized from JSON."""

    refuses_unknown_fields: ClassVar[bool] = False

    @classmethod
    def from_json(cls, text: str) -> Self:
        try:
            data = json.loads(text)
        except json.JSONDecodeError as error:
            raise InvalidDocument(
                f"{cls.__name__} is not valid JSON: {error}"
            ) from error
        return cls.from_dict(data)

    @classmethod
    def from_dict(cls, data: Any, path: str | None = None) -> Self:
        """Build an instance from parsed JSON. ``path`` is the field path reported in error messages."""
        path = path or cls.__name__
        _expect(isinstance(data, Mapping), path, "an object")
        if error := cls.field_problem(data):
            raise InvalidDocument(f"{path}: {error}")
        hints = typing.get_type_hints(cls)
        provided_fields = [
            field.name for field in dataclasses.fields(cls) if field.name in data
        ]
        return cls(
            **{
                name: _convert(data[name], hints[name], f"{path}.{name}")
                for name in provided_fields
            }
        )

    @classmethod
    def field_problem(cls, data: Mapping[str, Any]) -> str | None:
        """Return an error message if ``data`` lacks required fields or has disallowed unknown ones, else None."""
        fields = dataclasses.fields(cls)
        if missing := [
            field.name
            for field in fields
            if _is_required(field) and field.name not in data
        ]:
            return f"missing fields {missing}"
        unknown = sorted(set(data) - {field.name for field in fields})
        return (
            f"unknown fields {unknown}"
            if unknown and cls.refuses_unknown_fields
            else None
        )

    def to_dict(self) -> dict[str, Any]:
        """Return a JSON-serializable dict, omitting fields that equal their default."""
        values = (
            (field, getattr(self, field.name)) for field in dataclasses.fields(self)
        )
        return {
            field.name: _to_json_value(value)
            for field, value in values
            if value != field.default
        }

    def to_json(self, indent: int | None = None) -> str:
        return json.dumps(self.to_dict(), indent=indent, ensure_ascii=False)


def _is_required(field: dataclasses.Field) -> bool:
    return (
        field.default is dataclasses.MISSING
        and field.default_factory is dataclasses.MISSING
    )


def _expect(condition: bool, path: str, expected: str) -> None:
    if not condition:
        raise InvalidDocument(f"{path}: expected {expected}")


def _convert(value: Any, hint: Any, path: str) -> Any:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin is types.UnionType:
        return None if value is None else _convert(value, type_args[0], path)
    if origin is tuple:
        _expect(isinstance(value, list | tuple), path, "a list")
        return tuple(
            _convert(item, type_args[0], f"{path}[{index}]")
            for index, item in enumerate(value)
        )
    if origin is dict:
        _expect(isinstance(value, Mapping), path, "an object")
        return {
            name: _convert(item, type_args[1], f"{path}.{name}")
            for name, item in value.items()
        }
    if issubclass(hint, Document):
        return hint.from_dict(value, path)
    if hint is bool:
        normalized = str(value).lower()
        _expect(normalized in _TRUE_VALUES + _FALSE_VALUES, path, "true or false")
        return normalized in _TRUE_VALUES
    if hint is float:
        _expect(type(value) in (int, float), path, "a number")
        return float(value)
    _expect(type(value) is hint, path, "text" if hint is str else "a whole number")
    return value


def _to_json_value(value: Any) -> Any:
    if isinstance(value, Document):
        return value.to_dict()
    if isinstance(value, list | tuple):
        return [_to_json_value(item) for item in value]
    return (
        {name: _to_json_value(item) for name, item in value.items()}
        if isinstance(value, Mapping)
        else value
    )
