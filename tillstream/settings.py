"""Job settings, loaded from a TOML file in which every section is optional."""

import logging
import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template

from tillstream.operators.validation import DEFAULT_RULES, ValidationRules
from tillstream.sinks.database import Database
from tillstream.sinks.landing import ROWS_PER_FILE
from tillstream.sinks.retry import DEFAULT_RETRY_POLICY, RetryPolicy
from tillstream.sources.landing import WHOLE_FILE_BYTES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingSettings:
    """Settings for the landing directory that producers write to and the ingest job monitors."""

    folder: str = "data/landing"
    rows_per_file: int = ROWS_PER_FILE
    whole_file_bytes: int = WHOLE_FILE_BYTES
    archive_after_days: float = 7


@dataclass(frozen=True)
class BatchSettings:
    """Micro-batch settings. Set ``max_files`` to 0 to process all pending files.

    A live table's ``state_partitions`` is fixed on its first run; 0 uses the session's setting.
    """

    max_files: int = 5
    interval_seconds: float = 10
    state_partitions: int = 0


@dataclass(frozen=True)
class StoreSettings:
    """Settings for the directory holding events, quarantine, audit trail and checkpoints.

    ``keep_log`` also persists each batch's log entries, and ``count_files`` each file's record
    count. With ``real_write_times``, ``ingested_at`` uses the actual write time even if the
    validation rules specify a fixed clock.
    """

    folder: str = "data/store"
    keep_log: bool = False
    count_files: bool = False
    real_write_times: bool = False


@dataclass(frozen=True)
class Settings:
    """All settings, one attribute per TOML section. Events are written to ``database`` if set."""

    landing: LandingSettings = LandingSettings()
    pace: BatchSettings = BatchSettings()
    store: StoreSettings = StoreSettings()
    rules: ValidationRules = DEFAULT_RULES
    retry: RetryPolicy = DEFAULT_RETRY_POLICY
    database: Database | None = None
    spark: Mapping[str, str] = field(default_factory=dict)


_SECTIONS = {
    "landing": LandingSettings,
    "pace": BatchSettings,
    "store": StoreSettings,
    "rules": ValidationRules,
    "retry": RetryPolicy,
    "database": Database,
    "spark": dict,
}


def load_settings(path: str | Path | None) -> Settings:
    """Load a settings file, or use the defaults if there is none. Unknown keys raise an error.

    ``${NAME}`` in a database property is expanded from the environment to keep secrets off disk.
    """
    if path is None:
        return Settings()
    if not Path(path).is_file():
        log.warning("There is no settings file at %s; the defaults apply", path)
        return Settings()
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown_sections := sorted(sections.keys() - _SECTIONS.keys()):
        raise ValueError(f"{path} has unknown sections: {unknown_sections}")
    properties = sections.get("database", {}).get("properties", {})
    for name, value in properties.items():
        properties[name] = Template(str(value)).safe_substitute(os.environ)
    try:
        return Settings(
            **{name: _SECTIONS[name](**values) for name, values in sections.items()}
        )
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error
