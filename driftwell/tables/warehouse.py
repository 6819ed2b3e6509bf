"""Warehouse layout: data tables in <root>/<namespace>.db/<table>.tbl, and job audit tables in <root>/audit/<table>.tbl."""

import hashlib
import posixpath
import re
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from driftwell.files import HadoopFileSystem
from driftwell.functions.syntax import literal, quoted
from driftwell.session import create_scratch_dir
from driftwell.tables.table import Table

DEFAULT_NAMESPACE = "raw"
# Upload target names always contain a dot, so they cannot collide with audit tables such as audit:upload_receipts.
AUDIT_PREFIX = "audit:"

_MAX_FOLDER_NAME_LENGTH = 240
_DIGEST_SEPARATOR = "@"


class Warehouse:
    """A root folder of tables, organized into one subfolder per namespace."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to `namespace.table` or `audit:table`. Unqualified names resolve to the default namespace."""
        if "." not in name and name.startswith(AUDIT_PREFIX):
            namespace, short_name, parent = (
                "",
                name.removeprefix(AUDIT_PREFIX),
                f"{self.root}/audit",
            )
        else:
            name = name if "." in name else f"{DEFAULT_NAMESPACE}.{name}"
            namespace, short_name = name.split(".", 1)
            parent = self._namespace_folder(namespace)
        folder = f"{parent}/{_escape_folder_name(short_name)}.tbl"

        def make_folders() -> None:
            self._make_folder(parent, namespace)
            self._make_folder(folder, short_name)

        return Table(self.spark, name, folder, make_folders)

    def create_namespace(self, namespace: str = DEFAULT_NAMESPACE) -> None:
        """Create a namespace if it does not exist. This also happens automatically on a table's first write."""
        self._make_folder(self._namespace_folder(namespace), namespace)

    def namespaces(self) -> list[str]:
        return self._names_in(self.root, ".db")

    def tables(self, namespace: str | None = None) -> list[Table]:
        """List the tables in one namespace or, by default, in all namespaces followed by the audit tables."""
        names = [
            f"{namespace_name}.{name}"
            for namespace_name in (
                self.namespaces() if namespace is None else [namespace]
            )
            for name in self._names_in(self._namespace_folder(namespace_name), ".tbl")
        ]
        if namespace is None:
            names += [
                AUDIT_PREFIX + name
                for name in self._names_in(f"{self.root}/audit", ".tbl")
            ]
        return [table for table in map(self.table, names) if table.exists()]

    def shared_folder(self) -> str:
        """Return a new folder path for a single write that populates multiple tables."""
        return self._files.qualified(f"{self.root}/{Table.new_folder('shared')}")

    def register(self) -> None:
        """Register each table's current version in the Spark catalog so it can be listed and queried with SQL.

        Every table gets a temporary view, e.g. raw_events for raw.events. A table whose name is a valid catalog identifier
        is also registered as an external table, unless its namespace already exists at a different location.
        """
        for table in self.tables():
            table.read().createOrReplaceTempView(
                quoted(re.sub("[.:]", "_", table.name, count=1))
            )
            if re.fullmatch(r"[a-z0-9_]+\.[a-z0-9_]+", table.name):
                self._register_table(table)

    def _register_table(self, table: Table) -> None:
        namespace, short_name = map(quoted, table.name.split("."))
        namespace_location = self._files.qualified(posixpath.dirname(table.folder))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {literal(namespace_location)}"
        )
        if self.spark.catalog.getDatabase(namespace).locationUri != namespace_location:
            return
        version = table.version()
        paths = [
            self._files.qualified(table.path_of(folder))
            for folder in version.data or ["no-rows"]
        ]
        if not version.data:
            self._files.make_folder(paths[0])
        common_parent = posixpath.commonprefix(paths).rpartition("/")[0]
        path_glob = (
            common_parent
            + "/{"
            + ",".join(path[len(common_parent) + 1 :] for path in paths)
            + "}"
        )
        name = f"{namespace}.{short_name}"
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.catalog.getTable(name).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path_glob, "parquet", version.schema)

    def _namespace_folder(self, namespace: str) -> str:
        return f"{self.root}/{_escape_folder_name(namespace)}.db"

    def _make_folder(self, folder: str, name: str) -> None:
        """Create a folder. If its name is a hash, also store the original name in a sidecar file."""
        self._files.make_folder(folder)
        if posixpath.basename(folder).startswith(
            _DIGEST_SEPARATOR
        ) and not self._files.exists(f"{folder}/name"):
            staging_folder = f"{folder}/{Table.new_folder('drafts')}"
            self._files.write_text(f"{staging_folder}/text", name)
            self._files.rename(staging_folder, f"{folder}/name")

    def _names_in(self, folder: str, suffix: str) -> list[str]:
        names = []
        for entry in self._files.names(folder):
            if entry.endswith(suffix) and not entry.startswith(_DIGEST_SEPARATOR):
                names.append(unquote(entry.removesuffix(suffix).replace("+", "%")))
            elif entry.endswith(suffix) and self._files.exists(
                path := f"{folder}/{entry}/name/text"
            ):
                names.append(self._files.read_text(path))
        return names


def _escape_folder_name(name: str) -> str:
    """Encode a name as one path segment. Names come from uploads and must not allow path traversal or fail a batch."""
    escaped = quote(name, safe="").replace("%", "+")
    return (
        escaped
        if len(escaped) <= _MAX_FOLDER_NAME_LENGTH
        else _DIGEST_SEPARATOR + hashlib.sha256(name.encode()).hexdigest()
    )
