"""Column contracts: mappings from source headers to bronze columns, and record validation rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path

import yaml

STRING = "string"
DATETIME = "datetime"
FLOAT = "float"

# The bronze columns extracted from the payload, with their required types.
CANONICAL_TYPES = {
    "feedback_id": STRING,
    "created_at": DATETIME,
    "user_id": STRING,
    "channel": STRING,
    "rating": FLOAT,
    "text": STRING,
}


@dataclass(frozen=True)
class ColumnContract:
    """Header aliases per column in priority order, the required columns, and column types.

    A contract may define columns outside the bronze schema. These are validated like any other, and their
    values remain in the payload.
    """

    aliases: Mapping[str, tuple[str, ...]]
    required: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_columns = sorted({*self.required, *self.types} - set(self.columns))
        if unknown_columns:
            raise ValueError(
                f"the rules name columns that the contract lacks: {unknown_columns}"
            )
        for column, data_type in self.types.items():
            if data_type not in (STRING, DATETIME, FLOAT):
                raise ValueError(f"{column} has the unknown type {data_type!r}")
            if data_type != CANONICAL_TYPES.get(column, data_type):
                raise ValueError(
                    f"bronze stores {column} as {CANONICAL_TYPES[column]}, not as {data_type}"
                )

    @property
    def columns(self) -> list[str]:
        """The contract's columns in order, followed by any bronze columns it omits."""
        return list(dict.fromkeys([*self.aliases, *CANONICAL_TYPES]))

    def type_of(self, column: str) -> str:
        return self.types.get(column) or CANONICAL_TYPES.get(column, STRING)

    @classmethod
    def parse(cls, text: str) -> ColumnContract:
        """Parse YAML with ``columns`` (name to aliases), ``rules.required`` and ``rules.types``."""
        config = yaml.safe_load(text)
        if not isinstance(config, dict) or not isinstance(config.get("columns"), dict):
            raise ValueError("a column contract needs a 'columns' mapping")
        rules = config.get("rules") or {}
        return cls(
            aliases={
                column: _to_name_tuple(aliases)
                for column, aliases in config["columns"].items()
            },
            required=_to_name_tuple(rules.get("required")),
            types=rules.get("types") or {},
        )

    @classmethod
    def from_file(cls, path: str | Path) -> ColumnContract:
        return cls.parse(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def bundled(cls, name: str = "strict") -> ColumnContract:
        """Load a built-in contract: ``strict``, ``lenient`` or ``mixed_layouts``."""
        file = resources.files("plaintlake") / "column_contracts" / f"{name}.yml"
        return cls.parse(file.read_text(encoding="utf-8"))


def _to_name_tuple(value: str | list | None) -> tuple[str, ...]:
    return (
        (value,) if isinstance(value, str) else tuple(str(name) for name in value or ())
    )
