"""The TOML settings file. ``examples/settings.toml`` explains every key."""

import os
import re
import tomllib
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardledger.errors import SettingsError
from wardledger.sources.jdbc import Database
from wardledger.sources.stores import DatabaseStore, FolderStore, Store
from wardledger.storage.folders import Folder

REQUIRED = object()
ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


class Settings:
    """Settings accessed by dotted key. Only the keys that a command reads need to be set.

    ``${NAME}`` in a string value expands to that environment variable, which keeps passwords out of the file.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        self.spark = spark
        self.path = Path(path)

    def get(self, key: str, default: Any = REQUIRED) -> Any:
        """Return the value of a dotted key such as ``load.tables``."""
        value = self._values
        for part in key.split("."):
            if part not in value:
                if default is REQUIRED:
                    raise SettingsError(f"{self.path} does not set {key}")
                return default
            value = value[part]
        return _expand_env_vars(value)

    def folder(self, key: str) -> Folder:
        """Return the folder at the path configured under ``key``."""
        return Folder(self.spark, self.get(key))

    def store(self, key: str) -> Store:
        """Build the store from the ``stores`` entry whose name is configured under ``key``."""
        store_key = f"stores.{self.get(key)}"
        if "folder" in self.get(store_key):
            return FolderStore(self.folder(f"{store_key}.folder"))
        options = {
            name: str(value)
            for name, value in self.get(f"{store_key}.options", {}).items()
        }
        return DatabaseStore(
            Database(self.spark, self.get(f"{store_key}.url"), options),
            self.get(f"{store_key}.readers", 1),
        )

    def folder_store(self, key: str) -> FolderStore:
        """Like :meth:`store`, but require a folder store, for commands that don't support databases."""
        store = self.store(key)
        if not isinstance(store, FolderStore):
            raise SettingsError(
                f"for this command, {key} must name a store that has a folder"
            )
        return store

    def site_syncs(self) -> DataFrame:
        """Read the table whose distinct ``id`` values are the sites to report on."""
        return self.store("reporting.source").read(
            self.get("reporting.sites_table", "site_syncs")
        )

    @cached_property
    def _values(self) -> dict[str, Any]:
        try:
            return tomllib.loads(self.path.read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"can't read the settings in {self.path}: {error}"
            ) from None


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    if not isinstance(value, str):
        return value
    if missing_vars := [
        name for name in ENV_VAR_PATTERN.findall(value) if name not in os.environ
    ]:
        raise SettingsError(
            f"the settings need the environment variable {missing_vars[0]}"
        )
    return ENV_VAR_PATTERN.sub(lambda match: os.environ[match[1]], value)
