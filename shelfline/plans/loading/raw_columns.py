"""Schema evolution for the raw table: map JSON keys to typed columns and widen their types."""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import chain, count
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    from_json,
    map_from_entries,
    to_json,
    transform,
    transform_values,
)
from pyspark.sql.types import ArrayType, MapType, StructField

from shelfline.functions.json_text import json_string, get_object_entries, tagged_text
from shelfline.schemas import BOOLEAN, DOUBLE, LONG, TEXT

# Stored type -> (Spark type, supported JSON types), ordered from narrowest to widest. Objects are
# stored as maps because their keys are not known in advance. String is the fallback type.
_TYPES = {
    "null": (TEXT, set()),
    "long": (LONG, {"integer"}),
    "double": (DOUBLE, {"integer", "number"}),
    "boolean": (BOOLEAN, {"boolean"}),
    "array": (ArrayType(TEXT), {"array"}),
    "struct": (MapType(TEXT, TEXT), {"object"}),
    "string": (TEXT, {"string", "integer", "number", "boolean", "array", "object"}),
}


@dataclass(frozen=True)
class RawColumn:
    """The table column for a JSON ``key``. An all-null column can still widen to any type."""

    key: str
    name: str
    stored_type: str = "null"

    @classmethod
    def of(cls, field: StructField) -> Self:
        """Build a column from a schema field; the inverse of :attr:`field`."""
        return cls(
            field.metadata["json_key"], field.name, field.metadata["stored_type"]
        )

    @property
    def field(self) -> StructField:
        """The Parquet field, with the JSON key and stored type in its metadata."""
        metadata = {"json_key": self.key, "stored_type": self.stored_type}
        return StructField(self.name, _TYPES[self.stored_type][0], metadata=metadata)

    @property
    def is_text(self) -> bool:
        return self.field.dataType == TEXT

    def widened(self, json_types: Iterable[str]) -> Self:
        """Return a copy with the narrowest type that also supports ``json_types``."""
        required = _TYPES[self.stored_type][1].union(json_types) - {"null"}
        narrowest_type = next(
            name for name, (_, supported) in _TYPES.items() if required <= supported
        )
        return replace(self, stored_type=narrowest_type)

    def from_tagged(self, value: Column) -> Column:
        """Convert a tagged JSON value of a supported type to this column."""
        if self.stored_type == "array":
            typed_value = transform(from_json(value, ArrayType(TEXT)), tagged_text)
        elif self.stored_type == "struct":
            tagged_map = map_from_entries(get_object_entries(value))
            typed_value = transform_values(tagged_map, lambda _, v: tagged_text(v))
        else:
            typed_value = tagged_text(value).cast(self.field.dataType)
        return typed_value.alias(self.name, metadata=self.field.metadata)

    def as_json(self) -> Column:
        """Serialize the stored value to JSON using Spark's formatting."""
        value = col(self.name)
        if self.is_text:
            return json_string(value)
        return (
            to_json(value)
            if self.stored_type in ("array", "struct")
            else value.cast(TEXT)
        )


def _make_unique_name(key: str, used_names: Collection[str]) -> str:
    base_name = re.sub(r"\W", "_", key, flags=re.ASCII).lstrip("_") or "field"
    candidates = chain([base_name], (f"{base_name}_{n}" for n in count(2)))
    return next(name for name in candidates if name.lower() not in used_names)


def evolve_schema(
    columns: Iterable[RawColumn], types_by_key: Mapping[str, Iterable[str]]
) -> list[RawColumn]:
    """Widen existing columns and add new ones to support the JSON types in ``types_by_key``.

    Column names are derived from JSON keys. Spark is case-insensitive and reserves some names, so
    names are sanitized to letters, digits and underscores, with a numeric suffix on collision.
    """
    columns_by_key = {column.key: column for column in columns}
    used_names = {"dt", *(column.name.lower() for column in columns_by_key.values())}
    for key in sorted(
        types_by_key, key=lambda key: (not key.isidentifier(), key.swapcase())
    ):
        column = columns_by_key.get(key) or RawColumn(
            key, _make_unique_name(key, used_names)
        )
        columns_by_key[key] = column.widened(types_by_key[key])
        used_names.add(column.name.lower())
    return list(columns_by_key.values())
