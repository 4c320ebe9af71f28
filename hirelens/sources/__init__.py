"""Data sources and sinks: Parquet folders, relational databases and scratch storage."""

from hirelens.sources.database import Database, DatabaseTable
from hirelens.sources.folders import FolderTable
from hirelens.sources.locations import (
    Location,
    Table,
    open_mart,
    read_postings,
    read_table,
    read_vacancies,
    save_table,
    working_copy,
)
from hirelens.sources.schemas import SchemaError
from hirelens.sources.scratch import advance, materialize, release, scratch_folder

__all__ = [
    "Database",
    "DatabaseTable",
    "FolderTable",
    "Location",
    "SchemaError",
    "Table",
    "advance",
    "materialize",
    "open_mart",
    "read_postings",
    "read_table",
    "read_vacancies",
    "release",
    "save_table",
    "scratch_folder",
    "working_copy",
]
