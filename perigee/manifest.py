"""Load the manifest, which defines the columns of each silver and gold table."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

APPROACHES = "close_approach_data"
ASTEROIDS = "asteroid_data"
MART = "near_earth_approaches"


@dataclass(frozen=True)
class ColumnSpec:
    """An input column. It is cast only if `type` is set; if `lenient`, failed casts become null.

    `rename` sets an explicit output name that overrides the shortened one.
    """

    name: str
    type: str | None = None
    lenient: bool = False
    rename: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns, and the regex that matches the part of each name to keep."""

    columns: tuple[ColumnSpec, ...]
    shorten_to: str | None = None

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    def types(self, lenient: bool) -> dict[str, str]:
        """Return the target type by column name, for either the lenient or the strict casts."""
        return {c.name: c.type for c in self.columns if c.type and c.lenient == lenient}


Manifest = Mapping[str, TableSpec]


def load_manifest(path: str | None = None) -> Manifest:
    """Load the default manifest and apply any overrides from the file at `path`.

    For each table it lists, the override file may replace `columns` and `shorten_to`, or append
    columns with `more_columns`.
    """
    default_path = resources.files("perigee") / "manifest.toml"
    defaults = tomllib.loads(default_path.read_text(encoding="utf-8"))
    overrides = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    return {
        name: _build_table_spec(**defaults.get(name, {}) | overrides.get(name, {}))
        for name in defaults | overrides
    }


def _build_table_spec(
    columns: Sequence[dict],
    more_columns: Sequence[dict] = (),
    shorten_to: str | None = None,
) -> TableSpec:
    specs = (ColumnSpec(**column) for column in (*columns, *more_columns))
    return TableSpec(tuple(specs), shorten_to)
