"""Load, validate and analyse forum dump archives with Spark."""

from threadmill.operators.allow_list import AllowList
from threadmill.plans.loader import Loader, LoadOptions, LoadReport, RejectedLinesError
from threadmill.session import build_session
from threadmill.sinks.database import Database, DatabaseSettings
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.archive import Archive
from threadmill.streaming.archive_watch import ArchiveWatch

__all__ = [
    "AllowList",
    "Archive",
    "ArchiveWatch",
    "Database",
    "DatabaseSettings",
    "LoadOptions",
    "LoadReport",
    "Loader",
    "RejectedLinesError",
    "Warehouse",
    "build_session",
]
