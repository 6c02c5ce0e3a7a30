from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyloom import TextSink
from keyloom.errors import KeyloomError, OutputExists
from keyloom.jobs import transfer
from keyloom.sources import text
from tests.odd_data import BOM, PAGES, PHRASES
from tests.support import (
    COUNT_TYPES,
    PAGE_TYPES,
    scan_as_dict,
    make_df,
    make_entries_df,
    read_part_files,
    write_files,
)


def test_lines_are_numbered_across_files_and_line_endings(new_table, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"b.txt": "four\r\n\r\nsix", "a.txt": "one\rtwo\n three \n", "c.txt": ""},
    )
    table = new_table()
    for _ in range(2):
        transfer.load_lines(folder, table)
        assert scan_as_dict(table) == {
            1: "one",
            2: "two",
            3: " three ",
            4: "four",
            5: "",
            6: "six",
        }


@pytest.mark.parametrize("per_file", [False, True])
def test_line_numbers_are_correct_across_input_splits(spark, tmp_path, per_file):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    second_file_numbers = range(1, 31) if per_file else range(1001, 1031)
    files = {
        "a": "".join(f"{n}\n" for n in range(1, 1001)),
        "b": "".join(f"{n}\r\n" for n in second_file_numbers),
    }
    numbered_rows = text.read_numbered_lines(
        session, write_files(tmp_path / "in", files), per_file
    ).collect()
    assert len(numbered_rows) == 1030 and all(
        row.line_no == int(row.line) for row in numbered_rows
    )


def test_missing_input_fails_before_table_is_created(new_table, tmp_path):
    table = new_table()
    with pytest.raises(AnalysisException):
        transfer.load_lines(str(tmp_path / "nowhere"), table)
    assert not table.exists()


def test_first_line_preserves_byte_order_mark(spark, tmp_path):
    lines = [(f"{BOM}a",), (f"{BOM}b",)]
    text.write_lines(
        make_df(spark, lines, "line string").coalesce(1),
        F.col("line"),
        str(tmp_path / "out"),
    )
    assert (
        sorted(text.read_lines(spark, str(tmp_path / "out")).select("line").collect())
        == lines
    )


def test_text_sink_writes_requested_number_of_sorted_files(spark, tmp_path):
    counts = {f"w{n}": n for n in range(40)}
    for name, entries in {"all": counts, "one": {"w7": 7}}.items():
        TextSink(spark, str(tmp_path / name), files=4).write(
            make_entries_df(spark, entries, COUNT_TYPES)
        )

    files = [part.splitlines() for part in read_part_files(tmp_path / "all")]
    assert len(files) == 4 and all(lines == sorted(lines) for lines in files)
    assert sorted(sum(files, [])) == sorted(
        f"{word}\t{count}" for word, count in counts.items()
    )
    assert read_part_files(tmp_path / "one") == [
        "w7\t7\n" if "w7\t7" in lines else "" for lines in files
    ]


def test_dump_does_not_escape_values_or_overwrite_output(new_table, tmp_path):
    table = new_table({0: "", 1: 'two\nlines\t"quoted"'})
    transfer.dump(table, str(tmp_path / "dump"))
    with pytest.raises(OutputExists):
        transfer.dump(table, str(tmp_path / "dump"))
    assert (
        "".join(sorted(read_part_files(tmp_path / "dump")))
        == '0\t\n1\ttwo\nlines\t"quoted"\n'
    )


@pytest.mark.parametrize(
    ("types", "entries"),
    [
        (PAGE_TYPES, dict(enumerate(PAGES, -5))),
        (("string", "string"), {phrase: phrase for phrase in PHRASES}),
        (
            ("struct<a:string,b:int>", "array<double>"),
            {("\t", None): [0.1, float("inf"), None], (None, 1): []},
        ),
        (
            ("int", "struct<at:timestamp,day:date,raw:binary,price:decimal(9,3)>"),
            {
                1: (
                    datetime(2024, 1, 2, 3, 4, 5, 678901, timezone.utc),
                    date(2024, 2, 29),
                    b"\0\n",
                    Decimal("1.250"),
                )
            },
        ),
    ],
)
def test_backup_and_restore_round_trip(new_table, tmp_path, types, entries):
    table = new_table(entries, types)
    expected = scan_as_dict(table)
    transfer.backup(table, str(tmp_path / "backup"))
    assert "".join(read_part_files(tmp_path / "backup")).count("\n") == len(entries)
    table.clear()
    for _ in range(2):
        transfer.restore(str(tmp_path / "backup"), table)
    assert scan_as_dict(table) == expected


# These lines are intentionally malformed.
@pytest.mark.parametrize("line", ['1\t{"address": "cut', 'x\t{"address": "a"}', "1"])
def test_corrupt_backup_restores_no_entries(new_table, tmp_path, line):
    table = new_table().create(*PAGE_TYPES)
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|no null key or value|TASK_WRITE_FAILED"
    ):
        transfer.restore(
            write_files(tmp_path / "backup", {"part": f"2\t{{}}\n{line}\n"}), table
        )
    assert table.is_empty()


@pytest.mark.parametrize("files", [1, 5])
def test_sorted_export_is_globally_ordered_across_files(new_table, tmp_path, files):
    entries = dict(enumerate(PHRASES + ["same"] * 40))
    transfer.export_sorted(new_table(entries), str(tmp_path / "out"), files)
    parts = read_part_files(tmp_path / "out")
    keys = [int(line.partition("\t")[0]) for line in "".join(parts).split("\n")[:-1]]
    assert len(parts) == files
    assert keys == sorted(entries, key=lambda key: (entries[key].encode(), key))


def test_sorted_export_rejects_too_many_files(new_table, tmp_path):
    with pytest.raises(KeyloomError, match="would not sort"):
        transfer.export_sorted(
            new_table({1: "a"}), str(tmp_path / "out"), text.MAX_ORDERED_FILES + 1
        )


def test_restoring_multiple_backups_deduplicates_keys_and_rejects_conflicts(
    new_table, tmp_path
):
    table = new_table({1: "a", 2: "b"})
    restored = new_table().create("bigint", "string")
    for name in ("monday", "tuesday"):
        transfer.backup(table, f"{tmp_path}/backups/{name}")
    transfer.restore(f"{tmp_path}/backups", restored)
    table.put(2, "changed")
    transfer.backup(table, f"{tmp_path}/backups/wednesday")
    with pytest.raises(Exception, match="several values|TASK_WRITE_FAILED"):
        transfer.restore(f"{tmp_path}/backups", restored)
    assert scan_as_dict(restored) == {1: "a", 2: "b"}
