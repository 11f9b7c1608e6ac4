"""Load pipeline configuration from a TOML file. See ``examples/retail.toml`` for the format."""

import tomllib
from collections.abc import Mapping
from pathlib import Path
from pkgutil import resolve_name
from typing import Any

from cupel.errors import PreflightError
from cupel.operators.expectations import Expectation
from cupel.plans.discovery import IngestJob
from cupel.plans.pipeline import Pipeline
from cupel.plans.silver import SilverSettings
from cupel.sources.settings import TableSettings

_SECTIONS = {"schemas", "ingest", "checks", "bronze", "silver"}
_DEFAULT_SCHEMAS = {"bronze": "bronze", "silver": "silver", "gold": "gold"}


def load_pipeline_config(path: str | Path, **ingest_overrides: Any) -> Pipeline:
    """Build a pipeline from a TOML file. ``ingest_overrides`` take precedence over ``[ingest]``."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown := sorted(config.keys() - _SECTIONS):
        raise PreflightError(f"{path}: unknown sections {unknown}")
    schemas = _DEFAULT_SCHEMAS | config.get("schemas", {})
    try:
        table_overrides = {
            name: TableSettings(**section)
            for name, section in config.get("bronze", {}).items()
        }
        silver_settings = {
            name: _parse_silver_settings(section)
            for name, section in config.get("silver", {}).items()
        }
        ingest_params = {"root": "", **config.get("ingest", {}), **ingest_overrides}
        ingest_params["defaults"] = TableSettings(**ingest_params.get("defaults", {}))
        job = IngestJob(
            bronze_schema=schemas["bronze"], overrides=table_overrides, **ingest_params
        )
        checks = config.get("checks", {})
        return Pipeline(
            job, schemas["silver"], schemas["gold"], silver_settings, **checks
        )
    except (TypeError, ValueError) as exc:
        raise PreflightError(f"{path}: {exc}") from exc


def _parse_silver_settings(section: Mapping[str, Any]) -> SilverSettings:
    """Parse a silver table's config section, resolving rules from ``package.module:function``."""
    resolved = {
        "expectations": [
            Expectation(**rule) for rule in section.get("expectations", [])
        ],
        "rules": [resolve_name(name) for name in section.get("rules", [])],
    }
    return SilverSettings(**{**section, **resolved})
