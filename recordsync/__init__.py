"""Sync business records between Spark and a remote record service, tracking each record's outcome."""

from recordsync.connector import Connector
from recordsync.operators.extract import extract
from recordsync.operators.outcomes import LoadLog
from recordsync.operators.range_planning import plan_compound
from recordsync.operators.report import LoadReport
from recordsync.operators.table_load import TableLoader
from recordsync.plans.ranges import RangePlan, plan_ranges
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.table import Table
from recordsync.streaming.incremental import IncrementalTable

__all__ = [
    "Connector",
    "DataFolder",
    "IncrementalTable",
    "LoadLog",
    "LoadReport",
    "RangePlan",
    "Table",
    "TableLoader",
    "extract",
    "plan_compound",
    "plan_ranges",
]
