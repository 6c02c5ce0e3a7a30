"""Keyloom: batch and streaming jobs over keyed tables and text files, on Spark."""

import sys

from pyspark import cloudpickle

from keyloom.errors import KeyloomError
from keyloom.functions.entries import key_value
from keyloom.operators.splitters import SPLITTERS, Splitter
from keyloom.plans.job import Job
from keyloom.plans.rules import (
    ArrowMapper,
    ColumnMapper,
    ColumnReducer,
    PythonMapper,
    PythonReducer,
    RankedReducer,
)
from keyloom.plugins import CONVERTERS, FILTERS, Converter, EntryFilter, Rule
from keyloom.session import build_session
from keyloom.sources.connector import register_format
from keyloom.sources.endpoints import (
    FrameSource,
    TableSink,
    TableSource,
    TextSink,
    TextSource,
)
from keyloom.sources.table import KeyedTable

__all__ = [
    "CONVERTERS",
    "FILTERS",
    "SPLITTERS",
    "ArrowMapper",
    "ColumnMapper",
    "ColumnReducer",
    "Converter",
    "EntryFilter",
    "FrameSource",
    "Job",
    "KeyedTable",
    "KeyloomError",
    "PythonMapper",
    "PythonReducer",
    "RankedReducer",
    "Rule",
    "Splitter",
    "TableSink",
    "TableSource",
    "TextSink",
    "TextSource",
    "build_session",
    "key_value",
    "register_format",
]

# Pickle by value so Python worker code is serialised with each task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
