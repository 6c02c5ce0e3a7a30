"""Splitters decide which server each segment of a replicated table (a cache) is read from.

Their input is the ownership table ``cache_id, server, segment``, where a null segment marks an idle server. Caches
are planned independently and in parallel. Splitters use only segment metadata and never read cache entries.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from keyloom.errors import KeyloomError
from keyloom.operators.python_rows import map_partition_rows
from keyloom.operators.skew import lookup_join
from keyloom.registry import Registry

DEFAULT_SPLITTER = "take_turns"

Topology = Mapping[str, Sequence[int]]
Split = tuple[str, Sequence[int]]


@dataclass(frozen=True)
class Splitter:
    """A strategy for dividing a cache into splits, each consisting of a server and the segments to read from it.

    ``cut`` receives the topology of one cache (servers in byte order, each with its segments in ascending order) and,
    if ``needs_sizes`` is set, the size of every segment. A splitter whose assignments are independent of each other
    can also provide ``plan``, an equivalent transformation of the ownership table, which Spark jobs use instead.
    """

    cut: Callable[[Topology, Mapping[int, int]], Iterable[Split]]
    needs_sizes: bool = False
    plan: Callable[[DataFrame], DataFrame] | None = None


def take_turns(topology: Topology, sizes: Mapping[int, int]) -> Iterable[Split]:
    """Assign segments round-robin, giving each server its lowest unassigned segment until it has none left."""
    assignments: dict[int, str] = {}
    queue = deque((server, iter(segments)) for server, segments in topology.items())
    while queue:
        server, remaining = queue_entry = queue.popleft()
        segment = next(
            (segment for segment in remaining if segment not in assignments), None
        )
        if segment is not None:
            assignments[segment] = server
            queue.append(queue_entry)
    return _group_segments_by_server(assignments).items()


def balance_sizes(topology: Topology, sizes: Mapping[int, int]) -> Iterable[Split]:
    """Greedily assign each segment, largest first, to its least-loaded owner."""
    owners = _by_segment(topology)
    load: Counter[str] = Counter()
    assignments = {}
    for segment in sorted(owners, key=lambda segment: (-sizes[segment], segment)):
        assignments[segment] = server = min(owners[segment], key=load.__getitem__)
        load[server] += sizes[segment]
    return _group_segments_by_server(assignments).items()


def halves(topology: Topology, sizes: Mapping[int, int]) -> Iterable[Split]:
    """Assign each segment to its first owner, then divide each server's segments into two possibly empty splits."""
    segments_by_server = _group_segments_by_server(
        {segment: owners[0] for segment, owners in _by_segment(topology).items()}
    )
    for server in topology:
        midpoint = len(segments_by_server[server]) // 2
        yield server, segments_by_server[server][:midpoint]
        yield server, segments_by_server[server][midpoint:]


def each_segment(topology: Topology, sizes: Mapping[int, int]) -> Iterable[Split]:
    """Create one split per segment, assigned to the segment's first owner."""
    return [
        (owners[0], [segment])
        for segment, owners in sorted(_by_segment(topology).items())
    ]


def plan_halves(owners: DataFrame) -> DataFrame:
    """Compute :func:`halves` for all caches at once, without shuffling all of a cache's servers to one task."""
    assignments = owners.groupBy("cache_id", "segment").agg(
        F.min("server").alias("server")
    )
    all_servers = owners.select("cache_id", "server")
    per_server = assignments.unionByName(all_servers, allowMissingColumns=True).groupBy(
        "cache_id", "server"
    )
    num_segments = F.size("segments")
    midpoint = F.shiftright(num_segments, 1)
    splits = F.array(
        F.struct(
            F.lit(1).alias("split_no"),
            F.slice("segments", 1, midpoint).alias("segments"),
        ),
        F.struct(
            F.lit(2).alias("split_no"),
            F.slice("segments", midpoint + 1, num_segments).alias("segments"),
        ),
    )
    segments = F.sort_array(F.collect_list("segment")).alias("segments")
    return per_server.agg(segments).select("cache_id", "server", F.inline(splits))


SPLITTERS: Registry[Splitter] = Registry("splitter")
SPLITTERS.register("take_turns", Splitter(take_turns))
SPLITTERS.register("halves", Splitter(halves, plan=plan_halves))
SPLITTERS.register("balance_sizes", Splitter(balance_sizes, needs_sizes=True))
SPLITTERS.register("each_segment", Splitter(each_segment))


def plan_table_splits(
    splitter: Splitter, table_path: str, sizes: Mapping[int, int]
) -> list[list[int]]:
    """Return the non-empty splits of the segments in ``sizes``. A stored table has one replica, so its path is the only server."""
    splits = [
        list(segments)
        for _, segments in splitter.cut({table_path: sorted(sizes)}, sizes)
        if segments
    ]
    if sorted(chain.from_iterable(splits)) != sorted(sizes):
        raise KeyloomError("the splitter did not deal out every segment exactly once")
    return splits


def plan_splits(
    owners: DataFrame,
    splitter_name: str = DEFAULT_SPLITTER,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per split: ``cache_id``, ``server``, ``split_no`` (1-based per server) and sorted ``segments``.

    ``sizes`` (``cache_id, segment, entries``) is read only by splitters that need it. Missing segments have size 0.
    """
    splitter = SPLITTERS.get(splitter_name)
    owners = owners.select("cache_id", "server", "segment")
    if splitter.plan:
        return splitter.plan(owners)

    segment_sizes = F.lit(None).cast("map<int,bigint>")
    if splitter.needs_sizes:
        if sizes is None:
            raise KeyloomError(f"the splitter {splitter_name!r} needs segment sizes")
        owners = lookup_join(owners, sizes, ["cache_id", "segment"], "left")
        size_entry = F.when(
            F.col("segment").isNotNull(), F.struct("segment", F.zeroifnull("entries"))
        )
        segment_sizes = F.map_from_entries(F.collect_set(size_entry))

    # Each assignment depends on all earlier ones, so a cache is planned in a single task. Pre-aggregate to one row per
    # server, so that the task's input is bounded by the cache's configuration and independent of its entry count.
    per_server = owners.groupBy("cache_id", "server").agg(
        F.sort_array(F.collect_set("segment")), segment_sizes
    )
    by_cache = per_server.repartition("cache_id").sortWithinPartitions(
        "cache_id", "server"
    )
    schema = owners.select("cache_id", "server").schema.add("split_no", "integer")
    split_func = splitter.cut
    return map_partition_rows(
        by_cache,
        lambda rows: _generate_cache_splits(rows, split_func),
        schema.add("segments", ArrayType(IntegerType())),
    )


def get_segment_assignments(splits: DataFrame) -> DataFrame:
    """Explode splits into one row per segment: ``cache_id``, ``segment`` and the assigned ``server``."""
    return splits.select("cache_id", F.explode("segments").alias("segment"), "server")


def _generate_cache_splits(
    server_rows: Iterator[tuple], split_func: Callable[..., Iterable[Split]]
) -> Iterator[tuple]:
    for cache_id, rows in groupby(server_rows, itemgetter(0)):
        topology, sizes = {}, {}
        for _, server, segments, segment_sizes in rows:
            topology[server] = segments
            sizes.update(segment_sizes or ())
        split_counts: Counter[str] = Counter()
        for server, segments in split_func(topology, sizes):
            split_counts[server] += 1
            yield cache_id, server, split_counts[server], sorted(segments)


def _by_segment(topology: Topology) -> dict[int, list[str]]:
    owners = defaultdict(list)
    for server, segments in topology.items():
        for segment in segments:
            owners[segment].append(server)
    return owners


def _group_segments_by_server(assignments: Mapping[int, str]) -> dict[str, list[int]]:
    segments_by_server = defaultdict(list)
    for segment, server in sorted(assignments.items()):
        segments_by_server[server].append(segment)
    return segments_by_server
