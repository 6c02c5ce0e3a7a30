"""Host extraction from page URLs, for Spark columns and Arrow arrays."""

from __future__ import annotations

import operator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the text between the first "://" and the path, query or fragment, excluding user info and port.
HOST_PATTERN = r"://(?:[^/?#]*@)?(?<host>[^/?#]*?)(?::[0-9]+)?(?:[/?#]|\z)"
# Host suffixes that identify a government page. They match with or without a preceding dot.
GOVERNMENT_SUFFIXES = ("gov", "gov.uk")


def extract_host(url: Column) -> Column:
    """Return the host with its case preserved, or null if there is none. Unlike ``parse_url``, accepts malformed URLs."""
    return F.nullif(F.regexp_extract(url, HOST_PATTERN, 1), F.lit(""))


def is_government(url: Column) -> Column:
    # The substring prefilter skips the regex for most URLs and can be pushed down to the Parquet scan.
    contains_suffix = reduce(
        operator.or_, (url.contains(suffix) for suffix in GOVERNMENT_SUFFIXES)
    )
    host = F.regexp_extract(url, HOST_PATTERN, 1)
    return contains_suffix & reduce(
        operator.or_, (host.endswith(suffix) for suffix in GOVERNMENT_SUFFIXES)
    )


def extract_hosts_arrow(urls: pa.Array) -> pa.Array:
    hosts = pc.struct_field(
        pc.extract_regex(urls, HOST_PATTERN.replace("(?<", "(?P<")), "host"
    )
    return pc.if_else(pc.equal(hosts, ""), None, hosts)


def is_government_arrow(urls: pa.Array) -> pa.Array:
    contains_suffix = reduce(
        pc.or_, (pc.match_substring(urls, suffix) for suffix in GOVERNMENT_SUFFIXES)
    )
    hosts = extract_hosts_arrow(pc.if_else(contains_suffix, urls, None))
    return reduce(
        pc.or_, (pc.ends_with(hosts, suffix) for suffix in GOVERNMENT_SUFFIXES)
    )
