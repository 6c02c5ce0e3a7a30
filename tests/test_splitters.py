from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom import SPLITTERS, Splitter
from keyloom.errors import BadInput, KeyloomError, UnknownPlugin
from keyloom.jobs import replicas, topology
from keyloom.operators.splitters import balance_sizes, halves, plan_splits, take_turns
from keyloom.queries.dataset import SCHEMAS
from tests.odd_data import make_edge_case_tables
from tests.support import SIX_PAGES, scan_as_dict, make_df


def make_fully_replicated_topology(num_servers, num_segments):
    return {
        f"s{server_index:02d}": list(range(num_segments))
        for server_index in range(num_servers)
    }


def make_two_replica_topology(num_servers, num_segments):
    return {
        f"s{server_index}": [
            segment
            for segment in range(num_segments)
            if (server_index - segment) % num_servers < 2
        ]
        for server_index in range(num_servers)
    }


def make_edge_case_df(spark, table_name):
    return make_df(spark, make_edge_case_tables()[table_name], SCHEMAS[table_name])


def assert_each_owned_segment_is_read_once(segments_by_server, splits):
    assert all(
        set(segments) <= set(segments_by_server[server]) for server, segments in splits
    )
    assert sorted(s for _, segments in splits for s in segments) == sorted(
        set().union(*segments_by_server.values())
    )


@pytest.mark.parametrize(
    ("owned", "split_count"),
    [
        (make_fully_replicated_topology(1, 20), 1),
        (make_fully_replicated_topology(3, 60), 3),
        (make_fully_replicated_topology(60, 59), 59),
        (make_fully_replicated_topology(60, 60), 60),
        (make_two_replica_topology(4, 60), 4),
        (make_two_replica_topology(5, 11), 5),
        (make_two_replica_topology(5, 3), 3),
        ({"s1": [0, 1, 2], "s2": [1], "s3": [2]}, 3),
        ({"s1": [0, 2], "s2": [3]}, 2),
    ],
)
def test_round_robin_distributes_segments_evenly(owned, split_count):
    splits = list(take_turns(owned, {}))
    split_sizes = [len(segments) for _, segments in splits]
    assert len(splits) == split_count and max(split_sizes) - min(split_sizes) <= 1
    assert_each_owned_segment_is_read_once(owned, splits)


@settings(database=None, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12)), max_size=6),
    st.sampled_from([take_turns, halves, balance_sizes]),
)
def test_every_splitter_reads_each_owned_segment_once(segment_sets, split_fn):
    owned = {
        f"s{server_index}": sorted(segments)
        for server_index, segments in enumerate(segment_sets)
    }
    assert_each_owned_segment_is_read_once(
        owned, list(split_fn(owned, {segment: segment % 5 for segment in range(13)}))
    )


def test_balance_sizes_compensates_for_skewed_segment():
    assert dict(
        balance_sizes(make_fully_replicated_topology(2, 4), {0: 1, 1: 9, 2: 1, 3: 1})
    ) == {"s00": [1], "s01": [0, 2, 3]}


def test_registered_splitter_matches_dataframe_implementation(spark):
    SPLITTERS.register("halves_per_cache", Splitter(halves))
    owners_df = make_edge_case_df(spark, "segment_owners")
    assert sorted(plan_splits(owners_df, "halves_per_cache").collect()) == sorted(
        plan_splits(owners_df, "halves").collect()
    )


def test_unknown_or_misconfigured_splitter_fails_fast(spark):
    with pytest.raises(UnknownPlugin, match="take_turns"):
        plan_splits(make_edge_case_df(spark, "segment_owners"), "thirds")
    with pytest.raises(KeyloomError, match="needs segment sizes"):
        plan_splits(make_edge_case_df(spark, "segment_owners"), "balance_sizes")


def test_cache_without_servers_raises(spark, new_table):
    errors = new_table()
    with pytest.raises(BadInput):
        topology.plan_reads(
            make_edge_case_df(spark, "caches"),
            make_edge_case_df(spark, "segment_owners"),
            errors=errors,
            strict=True,
        )
    assert scan_as_dict(errors) == {3: topology.NO_SERVERS_ERROR}


@pytest.mark.parametrize(
    "job",
    [
        lambda replicas_df, caches_df, owners_df: topology.compute_segment_coverage(
            caches_df, owners_df
        ),
        lambda replicas_df, caches_df, owners_df: replicas.audit_replicas(
            replicas_df, owners_df
        ),
        lambda replicas_df, caches_df, owners_df: replicas.build_repair_plan(
            replicas_df, owners_df
        ),
        lambda replicas_df, caches_df, owners_df: replicas.assign_segments(
            replicas_df, owners_df, "balance_sizes"
        ),
        replicas.loss_impact,
    ],
)
def test_duplicate_ownership_rows_are_counted_once(spark, job):
    replicas_df = make_edge_case_df(spark, "replica_entries")
    caches_df = make_edge_case_df(spark, "caches")
    owners_df = make_edge_case_df(spark, "segment_owners")
    expected, actual = (
        job(replicas_df, caches_df, df).collect()
        for df in (owners_df.distinct(), owners_df.union(owners_df))
    )
    assert sorted(expected, key=repr) == sorted(actual, key=repr)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_audit_handles_null_duplicate_and_missing_rows(request, session):
    spark = request.getfixturevalue(session)
    page = SIX_PAGES[1]
    owners = [
        (1, "a", 0),
        (1, "a", 0),
        (1, None, 0),
        (1, None, 0),
        (1, "a", None),
        (1, "a", 1),
        (1, "b", 1),
    ]
    replica_entries = [
        *[(1, "a", 0, 1, 1, page), (1, None, 0, 1, 1, page)],
        (1, "a", None, 2, 1, page),
        *[(1, "a", 1, 3, None, page), (1, "b", 1, 3, 1, page)],
        *[(1, "a", 1, 4, 1, None), (1, "b", 1, 4, 1, page)],
        *[(1, "a", 1, 5, 1, page)] * 2,
        *[(1, "a", 1, None, 1, (None, None, None)), (1, "b", 1, None, 1, page)],
    ]
    replica_entries = make_df(spark, replica_entries, SCHEMAS["replica_entries"])
    owners = make_df(spark, owners, SCHEMAS["segment_owners"])
    assert Counter(
        map(tuple, replicas.audit_replicas(replica_entries, owners).collect())
    ) == {
        (1, 0, 1, 1, 1, 0, 1, False): 1,
        (1, None, 2, None, 0, 0, 1, False): 1,
        (1, 1, 3, 1, 1, 0, 1, False): 1,
        (1, 1, None, 1, 0, 0, 0, True): 1,
    }
    assert replicas.audit_replicas(
        replica_entries.filter("entry_key = 5"), owners.limit(0)
    ).collect() == [(1, 1, 5, None, 0, 0, 2, False)]
    assert replicas.audit_replicas(replica_entries.limit(0), owners).collect() == []


def test_count_fails_over_and_reports_unavailable_segments(spark, new_table):
    categories = ["software", "government", "streaming"]
    pages = [(key, key % 5, categories[key * key % 7 % 3]) for key in range(2000)]
    owners = [(1, server, segment) for server in ("a", "b") for segment in range(4)] + [
        (1, "a", 4)
    ]
    replica_rows = [
        (1, server, segment, key, 1, ("http://a.example", category, 1))
        for key, segment, category in pages
        for server in ("a", "b")
    ]
    counts, errors = new_table(), new_table()
    unavailable_count = replicas.count_with_failover(
        make_df(spark, replica_rows, SCHEMAS["replica_entries"]),
        make_df(spark, [(1, "pages", 5, ["a"])], SCHEMAS["caches"]),
        make_df(spark, owners, SCHEMAS["segment_owners"]),
        counts,
        errors=errors,
    )
    assert scan_as_dict(counts) == Counter(
        (1, category) for _, segment, category in pages if segment < 4
    )
    assert (unavailable_count, scan_as_dict(errors)) == (
        1,
        {(1, 4): replicas.NO_LIVE_OWNER_ERROR},
    )
