"""Word count queries over text files and keyed tables, and the queries built on them."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import GAP_PATTERN, words
from keyloom.jobs import transfer
from keyloom.jobs import words as word_jobs
from keyloom.jobs.count_files import COUNT_LINE_SUM, import_counts, parse_count_output
from keyloom.jobs.word_rank import rank_words
from keyloom.jobs.words import VALUE_COUNT, WORD_COUNT, WORD_PAIR_COUNT
from keyloom.plans.job import Job
from keyloom.plans.rules import ArrowMapper, ColumnMapper, PythonReducer
from keyloom.queries import sql
from keyloom.queries.dataset import Dataset, read_table_counts, read_sink_counts
from keyloom.queries.drills import write_in_flight
from keyloom.sources import text
from keyloom.sources.endpoints import TableSink, TableSource

WORD_COUNT_TEXT_TO_TEXT_SQL = sql.LINE_WORD_COUNTS_SQL


def word_count_text_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count words in text files, write sorted tab-separated output and return one row per output line."""
    dataset = Dataset(spark, folder)
    sink = dataset.text_sink()
    WORD_COUNT.run(dataset.text_source("text_lines"), sink)
    output_df = text.read_lines(spark, sink.folder)
    return parse_count_output(output_df, "word", "word_count").select(
        "word", "word_count"
    )


WORD_COUNT_KEYED_TO_KEYED_SQL = sql.upsert_counts_sql(
    sql.PHRASE_WORD_COUNTS_SQL, "words", "word", "word_count"
)


def word_count_keyed_to_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Count words between keyed tables using converters and return the target table, including pre-existing keys."""
    dataset = Dataset(spark, folder)
    phrases_table = dataset.keyed("phrases")
    counts_table = dataset.stored_counts("words")
    WORD_COUNT.run(
        TableSource(phrases_table, converter="text_line"),
        TableSink(counts_table, "plain_count"),
    )
    return read_table_counts(counts_table, "word", "word_count")


LOAD_COUNT_DUMP_SQL = (
    f"SELECT word || chr(9) || word_count AS line FROM ({sql.LINE_WORD_COUNTS_SQL})"
)


def load_count_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Load text into a keyed table, count its words into another, export the counts and return the exported lines."""
    dataset = Dataset(spark, folder)
    files = dataset.text_folder("text_lines")
    lines_table = dataset.new_table("lines", "text_lines")
    counts_table = dataset.new_table("counts", "text_lines")
    transfer.load_lines(files, lines_table)
    WORD_COUNT.run(TableSource(lines_table), TableSink(counts_table))
    transfer.dump(counts_table, dataset.path("dump"))
    return text.read_lines(spark, dataset.path("dump")).select("line")


def shuffle_to_sorted_parts(
    spark: SparkSession, folder: str, files: int = 4
) -> DataFrame:
    """Write word counts to ``files`` sorted part files and return each word with its file and line number."""
    dataset = Dataset(spark, folder)
    sink = dataset.text_sink(files)
    WORD_COUNT.run(TableSource(dataset.keyed("phrases")), sink)
    file_no = text.extract_part_number(F.col("file")).alias("file_no")
    return read_sink_counts(sink, "word", "word_count").select(
        "word", "word_count", file_no, "line_no"
    )


WORD_FREQUENCY_SPECTRUM_SQL = f"SELECT word_count, count(*) AS n_words FROM ({sql.PHRASE_WORD_COUNTS_SQL}) GROUP BY 1"


def word_frequency_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Chain two jobs through a keyed table to find how many words have each count."""
    dataset = Dataset(spark, folder)
    phrases_table = dataset.keyed("phrases")
    counts_table = dataset.new_table("counts", "phrases")
    WORD_COUNT.run(TableSource(phrases_table), TableSink(counts_table))
    return VALUE_COUNT.transform(counts_table.scan()).toDF("word_count", "n_words")


TOP_WORDS_SQL = f"""
    SELECT word, (row_number() OVER (ORDER BY word_count DESC, word))::INT AS place, word_count,
           word_count / sum(word_count) OVER () AS share
    FROM ({sql.PHRASE_WORD_COUNTS_SQL}) QUALIFY place <= 100
"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent words in the phrases, with their share of the total word count."""
    return word_jobs.get_most_frequent_words(Dataset(spark, folder).entries("phrases"))


WORD_PAIR_COUNTS_SQL = f"""
    SELECT first_word, second_word, count(*) AS pair_count
    FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word
          FROM (SELECT {sql.word_list_sql("phrase")} AS words FROM phrases))
    WHERE second_word IS NOT NULL GROUP BY ALL
"""


def word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count adjacent word pairs (bigrams) into a table keyed by the pair."""
    dataset = Dataset(spark, folder)
    phrases_table = dataset.keyed("phrases")
    pairs_table = dataset.new_table("pairs", "phrases")
    WORD_PAIR_COUNT.run(TableSource(phrases_table), TableSink(pairs_table))
    return pairs_table.scan().selectExpr("key.*", "value AS pair_count")


INVERTED_INDEX_SQL = f"""
    SELECT word, ((entry_key % 60 + 60) % 60)::INT AS segment,
           list(DISTINCT entry_key ORDER BY entry_key) AS entry_keys, count(*) AS occurrences
    FROM (SELECT entry_key, unnest({sql.word_list_sql("phrase")}) AS word FROM phrases) GROUP BY ALL
"""


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an inverted index over 60 segments and return the posting list of phrase keys per word and segment."""
    dataset = Dataset(spark, folder)
    phrases_df = dataset.entries("phrases")
    index_table = dataset.new_table("index", "phrases")
    word_jobs.build_inverted_index(phrases_df, index_table, segments=60)
    return word_jobs.merge_posting_lists(index_table.scan())


WORD_RANKS_SQL = f"""
    WITH RECURSIVE
    links AS MATERIALIZED (
        SELECT first_word, second_word, pair_count / sum(pair_count) OVER (PARTITION BY first_word) AS part
        FROM ({WORD_PAIR_COUNTS_SQL})
    ),
    ranks(step, word, score) AS (
        SELECT 0, word, 1 / count(*) OVER () FROM ({sql.PHRASE_WORD_COUNTS_SQL})
        UNION ALL
        SELECT step + 1, word,
               (0.15 + 0.85 * sum(CASE WHEN linked.first_word IS NULL THEN score ELSE 0 END) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0)
        FROM ranks
        LEFT JOIN (SELECT DISTINCT first_word FROM links) AS linked ON linked.first_word = word
        LEFT JOIN (SELECT second_word, sum(score * part) AS received
                   FROM ranks JOIN links ON first_word = word GROUP BY second_word) ON second_word = word
        WHERE step < 10
    )
    SELECT word, score FROM ranks WHERE step = 10
"""


def word_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's PageRank score after ten iterations, storing intermediate scores in a keyed table."""
    dataset = Dataset(spark, folder)
    return rank_words(
        dataset.entries("phrases"), dataset.new_table("scores", "phrases")
    )


ADD_WORD_COUNTS_SQL = f"""
    SELECT word, sum(word_count)::BIGINT AS word_count
    FROM ({sql.LINE_WORD_COUNTS_SQL} UNION ALL SELECT entry_key, amount FROM stored_counts WHERE cache_name = 'words')
    GROUP BY word
"""


def add_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Add word counts from a batch of text files to stored totals, submitting it twice to exercise idempotency."""
    dataset = Dataset(spark, folder)
    source = dataset.text_source("text_lines")
    totals_table = dataset.stored_counts("words")
    for _ in range(2):
        word_jobs.add_incremental_word_counts(source, totals_table)
    return read_table_counts(totals_table, "word", "word_count")


def concurrent_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Run one word count while another is paused mid-write to the same table. The paused job commits last."""
    dataset = Dataset(spark, folder)
    phrases_source = TableSource(dataset.keyed("phrases"))
    counts_table = dataset.stored_counts("words")
    with write_in_flight(
        counts_table, lambda table: WORD_COUNT.run(phrases_source, TableSink(table))
    ):
        WORD_COUNT.run(dataset.text_source("text_lines"), TableSink(counts_table))
    return read_table_counts(counts_table, "word", "word_count")


_GOOD_COUNT_LINES = """
    SELECT file_id, byte_offset, fields[1] AS word, TRY_CAST(fields[2] AS INT)::BIGINT AS amount
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM count_lines)
    WHERE regexp_full_match(fields[2], '[+-]?[0-9]+') AND amount IS NOT NULL
"""
SUM_COUNT_FILES_SQL = f"SELECT word, sum(amount)::BIGINT AS total FROM ({_GOOD_COUNT_LINES}) GROUP BY word"


def sum_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the partial counts in tab-separated files into one total per word, quarantining malformed lines."""
    dataset = Dataset(spark, folder)
    source = dataset.text_source("count_lines")
    totals_table = dataset.new_table("totals", "count_lines")
    COUNT_LINE_SUM.run(source, TableSink(totals_table), dataset.new_table("quarantine"))
    return read_table_counts(totals_table, "word", "total")


IMPORT_COUNT_FILES_SQL = sql.upsert_counts_sql(
    f"SELECT word, last(amount ORDER BY file_id, byte_offset) AS word_count FROM ({_GOOD_COUNT_LINES}) GROUP BY word",
    "words",
    "word",
    "word_count",
)


def import_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert tab-separated counts into an existing table, keeping the last valid line for each word."""
    dataset = Dataset(spark, folder)
    files = dataset.text_folder("count_lines", in_order=True)
    counts_table = dataset.stored_counts("words")
    import_counts(spark, files, counts_table, dataset.new_table("quarantine"))
    return read_table_counts(counts_table, "word", "word_count")


USER_MAP_WORDS_SQL = f"""
    SELECT entry_key, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
    FROM (SELECT entry_key, {sql.word_list_sql("phrase")} AS words FROM phrases)
"""


def user_map_words(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a user-defined mapper that emits one row per word in a phrase, with its 1-based position."""

    def enumerate_words(key: Column, phrase: Column) -> Column:
        return F.transform(
            words(phrase), lambda word, index: F.struct(key, index + 1, word)
        )

    mapper = ColumnMapper(enumerate_words, "entry_key bigint, word_no int, word string")
    return mapper(Dataset(spark, folder).entries("phrases"))


PYTHON_WORD_COUNT_SQL = sql.PHRASE_WORD_COUNTS_SQL


def python_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words with a Python mapper that pre-aggregates each Arrow batch and a Python reducer."""

    def count_words(_: pa.Array, phrases: pa.Array) -> list[pa.Array]:
        tokens = pc.split_pattern_regex(phrases, GAP_PATTERN).flatten()
        return pc.value_counts(tokens.filter(pc.not_equal(tokens, ""))).flatten()

    reducer = PythonReducer(lambda _, counts: sum(counts), "bigint")
    job = Job(
        "python word count",
        ArrowMapper(count_words, "key string, value bigint"),
        word_jobs.SUM_REDUCER,
        reducer,
    )
    return job.transform(Dataset(spark, folder).entries("phrases")).toDF(
        "word", "word_count"
    )
