"""The warehouse directory that holds all tables of one deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanbook.schemas import LAYOUTS, Layout
from loanbook.storage.files import Location
from loanbook.storage.registry import register_table
from loanbook.storage.runs import RunLog
from loanbook.storage.table import Table, recover_tables


class Warehouse:
    """Production, audit and model tables under one root, with the run logs of the jobs that write them."""

    def __init__(self, root: Location, schema: str | None = None) -> None:
        """If ``schema`` is given, every write also registers or refreshes the table in that catalog schema."""
        self.spark = root.spark
        self.root = root
        self._schema = schema

    def table(self, name: str) -> Table:
        return Table(self.root / name, self._register)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def production(self, layout: Layout) -> Table:
        """Return the layout's table of published rows, creating it if it is missing."""
        return self._ready(layout.production_table, layout)

    def audit(self, layout: Layout) -> Table:
        """Return the layout's table of loaded rows awaiting audit, creating it if it is missing."""
        return self._ready(layout.audit_table, layout)

    def create_tables(self) -> None:
        """Create the two production and two audit tables if they are missing."""
        for layout in LAYOUTS:
            self.production(layout)
            self.audit(layout)

    def runs(self, job_name: str) -> RunLog:
        """Return the run log for the given job."""
        return RunLog(self.root / "_runs" / job_name)

    def recover(self) -> None:
        """Complete all interrupted writes. Must not be called while any job is running."""
        recover_tables(self.root, self._register)

    def register_tables(self) -> None:
        """Create any missing tables and register all stored tables in the catalog schema."""
        self.create_tables()
        for table in self._stored_tables():
            self._register(table)

    def register_views(self) -> list[str]:
        """Register every stored table as a temporary view of the same name, and return the names."""
        tables = self._stored_tables()
        for table in tables:
            table.read().createOrReplaceTempView(table.name)
        return [table.name for table in tables]

    def _stored_tables(self) -> list[Table]:
        return [
            table for table in map(self.table, self.root.entries()) if table.exists()
        ]

    def _register(self, table: Table) -> None:
        if self._schema:
            register_table(table, self._schema)

    def _ready(self, name: str, layout: Layout) -> Table:
        return self.table(name).create(layout.columns, layout.partition_by)
