import json

import pytest

from keyloom import KeyedTable
from keyloom.cli import main
from tests.support import scan_as_dict, read_part_files, write_files


@pytest.fixture
def keyloom(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, asserts its exit code and returns its stdout lines.

    ``@`` in the command expands to the test's temporary directory.
    """

    def run(command, exits=0):
        capsys.readouterr()
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
            == exits
        )
        return capsys.readouterr().out.splitlines()

    return run


def test_load_word_count_dump_and_histogram(keyloom, tmp_path):
    write_files(tmp_path / "in", {"phrases": "b a\na\nb c\n"})
    keyloom("load @in @lines --num-segments 2")
    keyloom(
        "run word-count --input-table @lines --output-table @counts --num-segments 1"
    )
    keyloom("dump @counts @dump")
    assert sorted("".join(read_part_files(tmp_path / "dump")).splitlines()) == [
        "a\t2",
        "b\t2",
        "c\t1",
    ]
    assert keyloom("histogram @lines") == [
        "TOTAL PHRASES ANALYZED: 3. HISTOGRAM:",
        "1   word phrases:(1)",
        "2   word phrases:*(2)",
    ]


def test_table_maintenance(keyloom, tmp_path):
    write_files(tmp_path / "in", {"counts": "a\t1\na\t5\nbad\n"})
    keyloom("import-counts @in @table --quarantine @bad --num-segments 1")
    keyloom('put @table "b" 7')
    keyloom("backup @table @backup --sorted")
    keyloom("clear @table")
    assert json.loads(keyloom("size @table")[0])["is_empty"]
    keyloom("restore @backup @table")
    assert len(keyloom("compact @table --segments 3")) == 3
    assert keyloom('get @table "a"') + keyloom('get @table "b"') + keyloom(
        'get @table "c"'
    ) == ["5", "7", "null"]
    assert len(keyloom("size @table --per-segment")) == 3
    assert (
        keyloom("purge @table") == [""]
        and len(list((tmp_path / "table" / "data").iterdir())) == 1
    )
    keyloom("sql FROM`counts`SELECT* @copy --input counts @table")
    assert keyloom('get @copy "b"') == ['{"value": 7}']


def test_streaming_and_batch_word_counts_match(spark, keyloom, tmp_path):
    write_files(tmp_path, {"words": "x\ny\n"})
    keyloom("generate @words @in 20 --seed 3")
    keyloom("stream-words @in @streamed @checkpoint --num-segments 1")
    assert keyloom("add-counts @in @added") + keyloom("add-counts @in @added") == [
        "added",
        "already added",
    ]
    streaming_counts, batch_counts = (
        scan_as_dict(KeyedTable(spark, f"{tmp_path}/{name}"))
        for name in ("streamed", "added")
    )
    assert streaming_counts == batch_counts and sorted(batch_counts) == ["x", "y"]


def test_jobs_run_on_attached_pages_table(spark, keyloom, sample_folder, tmp_path):
    keyloom(
        f"attach {sample_folder}/web_pages.parquet @pages --key entry_key --value page --num-segments 1"
    )
    keyloom(
        "run keyloom.jobs.traffic:HOST_TRAFFIC --input-table @pages --output-text @hosts --files 1"
    )
    keyloom(f"query user_job_host_traffic {sample_folder} --output @expected")
    actual = dict(
        line.split("\t") for line in read_part_files(tmp_path / "hosts")[0].splitlines()
    )
    expected = spark.read.parquet(f"{tmp_path}/expected").collect()
    assert {
        host: json.loads(value)["page_count"] for host, value in actual.items()
    } == dict(r[:2] for r in expected)

    keyloom(f"apply-puts {sample_folder}/page_puts.parquet @pages")
    keyloom("export-pages @pages @lines")
    assert json.loads(keyloom("validate @lines")[0])["is_bad"] is False


def test_lookups_and_read_plans_are_written_as_parquet(
    spark, keyloom, sample_folder, tmp_path
):
    pages_path, gets_path, puts_path, caches_path, owners_path, replicas_path = (
        f"{sample_folder}/{name}.parquet"
        for name in (
            "web_pages",
            "page_gets",
            "page_puts",
            "caches",
            "segment_owners",
            "replica_entries",
        )
    )
    keyloom(f"attach {pages_path} @pages --key entry_key --value page")
    keyloom(f"look-up {gets_path} @pages @now")
    keyloom(f"look-up {gets_path} @pages @then --as-of {puts_path}")
    num_lookups = spark.read.parquet(gets_path).distinct().count()
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("now", "then")
    ] == [num_lookups, num_lookups]

    keyloom(
        f"plan-reads {caches_path} {owners_path} @splits --splitter balance_sizes --copies {replicas_path}"
    )
    num_owned_segments = (
        spark.read.parquet(owners_path)
        .dropna()
        .select("cache_id", "segment")
        .distinct()
        .count()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/splits")
        .selectExpr("sum(size(segments))")
        .first()[0]
        == num_owned_segments
    )


@pytest.mark.parametrize(
    "line",
    [
        "dump @absent @out",
        "clear @absent",
        "load @absent @table",
        "run word-count --input-text @in --output-text @in",
        "run line-category-count --input-text @in --output-text @out --strict",
        "run unheard-of --input-text @in --output-text @out",
        "validate @in --strict",
    ],
)
def test_failures_exit_with_code_1(keyloom, tmp_path, line):
    write_files(tmp_path / "in", {"file": "no delimiter"})
    keyloom(line, exits=1)


@pytest.mark.parametrize(
    "line",
    [
        "",
        "histogram",
        "run word-count --input-text a",
        "run word-count --input-text a --output-text b --filter f",
    ],
)
def test_usage_errors_exit_with_code_2(keyloom, line):
    with pytest.raises(SystemExit, match="2"):
        keyloom(line)
