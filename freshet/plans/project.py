"""Load a project from ``tables.toml`` and each model's ``models/NAME.sql`` and ``models/NAME.toml``.

The TOML file specifies the model's ``kind`` and that kind's fields. A SQL model without one is fully recomputed
whenever an input changes. A star join without SQL is built from its dimension declarations.
"""

from __future__ import annotations

import hashlib
import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from freshet.operators.joins import Dimension, Fact
from freshet.plans import models
from freshet.plans.limits import Limits
from freshet.plans.sql import SqlQuery, folded, extract_refs, selected, with_derived
from freshet.sources.snapshots import CompactionPolicy

_SINGLE_SOURCE_KINDS = {
    "row_wise": models.RowWise,
    "latest": models.Latest,
    "top_k": models.TopK,
    "totals": models.Totals,
    "grouped": models.Grouped,
    "summary": models.Summarized,
}


class DeclarationError(ValueError):
    """Raised when a table or model declaration is incomplete or inconsistent."""


@dataclass(frozen=True)
class Table:
    """A source table declaration.

    Attributes:
        format: ``parquet`` for plain files, ``commits`` for a table appended to by one of this library's streams,
            ``catalog`` for a table in the session catalog, or ``iceberg`` for an append-only catalog table
            read through its native snapshots.
        location: a path, absolute or relative to the data directory, or a catalog table name.
        columns: the fixed schema of plain files, as DDL.
        derive: derived columns as SQL expressions, such as a ``snapshot_id`` based on an increasing batch id.
        key: the key for upserts and deletes, if the table is a change log.
        versioned: whether each row has the ``snapshot_id`` that added it. Required for model inputs.
    """

    format: str = "parquet"
    location: str | None = None
    columns: str | None = None
    derive: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()
    versioned: bool = True

    def __post_init__(self) -> None:
        required_fields = {
            "parquet": "columns",
            "commits": "location",
            "catalog": "location",
            "iceberg": "location",
        }
        if self.format not in required_fields:
            raise DeclarationError(f"there is no table format {self.format!r}")
        if not getattr(self, required_fields[self.format]):
            raise DeclarationError(
                f"a table of format {self.format!r} needs {required_fields[self.format]!r}"
            )


@dataclass(frozen=True)
class Project:
    """Declared tables and models, keyed by name."""

    tables: Mapping[str, Table]
    models: Mapping[str, models.Model]

    @classmethod
    def load(cls, project_dir: str | Traversable) -> Project:
        """Load and validate all declarations in ``project_dir``."""
        project_dir = Path(project_dir) if isinstance(project_dir, str) else project_dir
        tables = {
            name: Table(**fields)
            for name, fields in _read_toml(project_dir / "tables.toml").items()
        }
        files = [Path(file.name) for file in (project_dir / "models").iterdir()]
        model_names = sorted(
            {file.stem for file in files if file.suffix in (".sql", ".toml")}
        )
        models_by_name = {}
        for name in model_names:
            sql_path = project_dir / "models" / f"{name}.sql"
            config_path = project_dir / "models" / f"{name}.toml"
            sql_text = (
                sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
            )
            model = declare_model(
                name, sql_text, _read_toml(config_path) if config_path.is_file() else {}
            )
            models_by_name |= {m.name: m for m in (*model.helpers, model)}
        valid_inputs = {
            *models_by_name,
            *[name for name, table in tables.items() if table.versioned],
        }
        for name, model in models_by_name.items():
            if unknown := set(model.inputs) - valid_inputs:
                raise DeclarationError(
                    f"model {name} reads {sorted(unknown)}, which are no versioned tables or models"
                )
        if name_conflicts := set(tables) & set(model_names):
            raise DeclarationError(
                f"{sorted(name_conflicts)} are declared both as table and as model"
            )
        return cls(tables, models_by_name)

    def with_upstream(self, *names: str) -> list[models.Model]:
        """Return the named models and all upstream models they depend on."""
        visited, queue = {}, list(names)
        while queue:
            model = self.models[queue.pop(0)]
            visited[model.name] = model
            queue += [
                name
                for name in model.inputs
                if name in self.models and name not in visited
            ]
        return list(visited.values())


def declare_model(
    name: str, sql: str | None, config: Mapping[str, Any]
) -> models.Model:
    """Build a model from its SQL and TOML config."""
    fields = dict(config)
    try:
        # These settings only tune how a model is refreshed, so changing them does not invalidate its stored result.
        tuning = {
            "limits": Limits(**fields.pop("limits", {})),
            "compaction": CompactionPolicy(**fields.pop("compaction", {})),
        }
        version = hashlib.sha256(
            json.dumps([sql, fields], sort_keys=True).encode()
        ).hexdigest()
        return _build_model(
            fields.pop("kind", "recomputed"),
            sql,
            {**fields, **tuning, "name": name, "version": version},
        )
    except KeyError as error:
        raise DeclarationError(f"model {name} does not declare {error}") from error
    except (TypeError, ValueError) as error:
        raise DeclarationError(f"model {name}: {error}") from error


def _build_model(kind: str, sql: str | None, fields: dict[str, Any]) -> models.Model:
    if kind == "star_join":
        fields["dimensions"] = [
            Dimension(**dimension) for dimension in fields["dimensions"]
        ]
        star_join = models.StarJoin(**fields)
        return (
            star_join
            if sql is None
            else models.StarQuery(query=_bind_query(sql, star_join.inputs), **fields)
        )
    if sql is None or not extract_refs(sql):
        raise ValueError(f"kind {kind!r} needs SQL that reads an input")
    if kind == "star_aggregate":
        members = _pop_star_join(fields)
        return models.StarAggregate(
            members=members, query=_bind_query(sql, members.inputs), **fields
        )
    if kind == "fact_join":
        left = Fact(**fields.pop("left"))
        right = Fact(**fields.pop("right"))
        return models.FactJoin(
            left=left,
            right=right,
            query=_bind_query(sql, [left.table, right.table]),
            **fields,
        )
    query = SqlQuery(sql, extract_refs(sql))
    if kind == "recomputed":
        return models.Recomputed(reads=query.inputs, query=query, **fields)
    if kind not in _SINGLE_SOURCE_KINDS:
        raise ValueError(f"there is no kind {kind!r}")
    if kind == "summary":
        fields["fold"] = partial(folded, key=fields["key"], functions=fields["fold"])
        fields["finish"] = partial(selected, expressions=fields.get("finish", ["*"]))
    if kind == "grouped":
        fields["also_reads"] = query.inputs[1:]
    elif len(query.inputs) > 1:
        raise ValueError(
            f"kind {kind!r} takes one input, but the SQL reads {query.inputs}"
        )
    if derived_cols := fields.pop("derive", None):
        fields["prepare"] = partial(with_derived, expressions=derived_cols)
    return _SINGLE_SOURCE_KINDS[kind](source=query.inputs[0], query=query, **fields)


def _pop_star_join(fields: dict[str, Any]) -> models.StarJoin:
    """Pop the star join settings from an aggregate's ``fields`` and build its ``members`` helper model."""
    star_fields = {
        name: fields.pop(name)
        for name in ("fact", "fact_columns", "tiebreak")
        if name in fields
    }
    return models.StarJoin(
        name=f"{fields['name']}__members",
        key=fields.pop("fact_key"),
        dimensions=[Dimension(**dimension) for dimension in fields.pop("dimensions")],
        query=partial(with_derived, expressions=fields.pop("derive", {})),
        **star_fields,
        **{name: fields[name] for name in ("version", "limits", "compaction")},
    )


def _bind_query(sql: str, inputs: Sequence[str]) -> SqlQuery:
    if sorted(extract_refs(sql)) != sorted(inputs):
        raise ValueError(
            f"the SQL reads {sorted(extract_refs(sql))}, but {sorted(inputs)} are declared"
        )
    return SqlQuery(sql, inputs)


def _read_toml(path: Traversable) -> dict[str, Any]:
    return tomllib.loads(path.read_text(encoding="utf-8"))
