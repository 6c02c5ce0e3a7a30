"""Detect benchmark contamination, including copies with different numbers, names or units. DataFrame operations only.

Texts are normalised to templates in which numbers, names and units are typed placeholders (slots). Sliding windows of
template tokens are hashed, and the hash is used as the join key. Windows that align with the same item at the same
offset form a passage. A passage counts only if its slot mapping is consistent, which excludes text that merely shares
the item's template.

Consecutive capitalised words may be one entity or several, and so may number words. A document or item containing such
a run gets two tokenisations (the ``reading`` column): one word by word, and one with each run merged into a single
token. A leak may be detected in any pair of tokenisations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import (
    ROW_KEY,
    join_materialised,
    select_keyed_texts,
    stored,
    text_or_empty,
    join_row_results,
)

# Slot type codes. Any other value in a template is the hash of a lower-cased word.
NUMBER, UNIT, NAME = 1, 2, 3
# Tokens are numbers, runs of letters, single CJK characters, and per cent and currency signs.
CJK_RANGES = r"぀-ヿ一-鿿"
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++)*+|[%\p{{Sc}}{CJK_RANGES}]"
# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen half""".split()
# Units of length, mass, volume, time, speed, temperature, proportion and money.
UNIT_WORDS = """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters inch
inches foot feet yard yards mile miles mg kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons
ml liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years mph kph degree degrees celsius fahrenheit % percent $ € £ ¥ dollar dollars euro euros cent
cents yen""".split()
# Common sentence-initial English words, which are not treated as names when capitalised.
SENTENCE_STARTERS = """a after all an and are as at before but by calculate can did do does each every find for from given he
her his how if in is it its of on she so that the their then there these they this to was we what when where which
while who why with you""".split()
# Grouping keys for one tokenisation of an item, and for its alignment with one tokenisation of a document.
_ITEM_COLUMNS = ["item_id", "item_variant", "item_tokens"]
_PASSAGE_KEY = [*ROW_KEY, "reading", *_ITEM_COLUMNS, "shift"]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting benchmark leaks."""

    # Tokens per hashed window. A shorter item is hashed as a single window.
    window: int = 8
    # Consistent passages must cover this many tokens of an item, or all tokens of a shorter item.
    covered_tokens: int = 13
    # Minimum item length in tokens. Shorter items, such as "Yes", are too generic to match reliably.
    shortest_item: int = 4
    # Minimum ratio of distinct item values to distinct (item value, document value) pairs. It is below 1 because two
    # numbers or units in an item may be equal by chance. Names must always map one to one.
    consistency: float = 0.75


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids`` and ``reparameterised`` to every row of ``docs``.

    ``reparameterised`` is true if any leak has different slot values from its benchmark item. Existing columns with
    these three names are overwritten; all others are preserved. See :func:`find_leaks` for the matching rules.
    """
    grouped_leaks = find_leaks(docs, benchmark, rule).groupBy(*ROW_KEY)
    leak_summary = grouped_leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.max("changed_slots").alias("changed"),
    )
    return join_row_results(
        docs,
        stored(leak_summary),
        lambda leak: {
            "contaminated": leak.isNotNull(),
            "item_ids": F.coalesce(leak["items"], F.array()),
            "reparameterised": F.coalesce(leak["changed"] > 0, F.lit(False)),
        },
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``covered``, ``item_tokens`` and ``changed_slots`` per row key and leaked item (``item_id``, ``text``).

    Texts are never truncated. Matching ignores punctuation and whitespace, and still finds passages converted to all
    upper or lower case. Null and empty texts never match. Null or duplicate ids and duplicate rows, on either side, do
    not affect matching. If either table is empty, so is the result. Counts come from the pair of tokenisations that
    covers the most tokens.
    """
    benchmark_windows = stored(_build_benchmark_windows(benchmark, rule))
    texts = select_keyed_texts(docs)
    widths = sorted(
        row.width for row in benchmark_windows.select("width").distinct().collect()
    ) or [rule.window]
    matches = join_materialised(
        _hash_text_windows(texts, widths, _window_hash), benchmark_windows, "window"
    )
    matches = stored(matches.withColumn("shift", F.col("doc_at") - F.col("item_at")))
    passages = _aggregate_passages(matches)

    # Match slot-heavy windows by template hash, but only where ordinary words already align the item with a document.
    anchors = matches.filter("window = shape").select(*_PASSAGE_KEY).distinct()
    slot_heavy_windows = benchmark_windows.filter("window != shape").selectExpr(
        "item_variant",
        "item_tokens AS tokens_read",
        "item_at",
        "width",
        "slots",
        "shape AS window",
    )
    candidates = join_materialised(anchors, slot_heavy_windows, "item_variant").filter(
        "item_tokens = tokens_read"
    )
    candidates = stored(
        candidates.withColumn("doc_at", F.col("item_at") + F.col("shift"))
    )
    if not candidates.isEmpty():
        anchored_texts = join_materialised(
            texts, stored(candidates.select("variant").distinct()), "variant"
        )
        template_windows = _hash_text_windows(
            anchored_texts.dropDuplicates(["variant"]), widths, _template_hash
        ).drop("doc_id")
        template_windows = join_materialised(
            template_windows, stored(candidates.select("window").distinct()), "window"
        )
        extra_matches = candidates.join(
            template_windows, ["variant", "reading", "doc_at", "window"]
        )
        # Keep the original passages too: a consistent passage still counts if its extension is inconsistent.
        passages = passages.union(
            _aggregate_passages(
                matches.unionByName(extra_matches, allowMissingColumns=True)
            )
        )

    leaks = passages.filter(_is_slot_mapping_consistent(F.col("pairs"), rule)).groupBy(
        *ROW_KEY, "reading", *_ITEM_COLUMNS
    )
    leaks = leaks.agg(
        F.size(_collect_array_union(F.col("places"))).alias("covered"),
        F.max(
            F.size(F.filter("pairs", lambda pair: pair["value"] != pair["filler"]))
        ).alias("changed_slots"),
    )
    leaks = leaks.filter(
        F.col("covered") >= F.least("item_tokens", F.lit(rule.covered_tokens))
    )
    best_match = F.min(
        F.struct(-F.col("covered"), "changed_slots", "item_tokens", "covered")
    ).alias("best")
    leaks = leaks.groupBy(*ROW_KEY, "item_id", "item_variant").agg(best_match)
    return leaks.select(
        *ROW_KEY, "item_id", "best.item_tokens", "best.covered", "best.changed_slots"
    )


def _hash_text_windows(
    texts: DataFrame, widths: list[int], hash_fn: Callable[[Column, int], Column]
) -> DataFrame:
    tokenised = _with_template(texts, F.lit(True))
    window_dfs = [
        tokenised.select(
            *ROW_KEY,
            "reading",
            "tokens",
            "template",
            _explode_window_starts(width).alias("doc_at"),
        ).select(
            *ROW_KEY,
            "reading",
            "doc_at",
            hash_fn(F.col("doc_at"), width).alias("window"),
            F.slice("tokens", F.col("doc_at") + 1, width).alias("found"),
        )
        for width in widths
    ]
    return reduce(DataFrame.union, window_dfs)


def _aggregate_passages(matches: DataFrame) -> DataFrame:
    def with_doc_value(slot: Column) -> Column:
        return slot.withField(
            "filler", F.lower(F.col("found")[slot["offset"]])
        ).dropFields("offset")

    return matches.groupBy(*_PASSAGE_KEY).agg(
        _collect_array_union(
            F.sequence("item_at", F.col("item_at") + F.col("width") - 1)
        ).alias("places"),
        _collect_array_union(F.transform("slots", with_doc_value)).alias("pairs"),
    )


def _build_entity_or_token_pattern() -> str:
    """Extend :data:`TOKEN_PATTERN` to match space- or hyphen-joined names and numbers: "Mary Ann", "2 million"."""
    letter = rf"[\p{{L}}\p{{M}}&&[^{CJK_RANGES}]]"
    separator = "(?: ++|-)"

    def one_of(words: list[str]) -> str:
        return f"(?i:{'|'.join(filter(str.isalpha, words))})(?!{letter})"

    number_word = one_of(NUMBER_WORDS)
    name = rf"(?=\p{{Lu}}[\p{{Lu}}\p{{M}}]*+\p{{Ll}})(?!{one_of(SENTENCE_STARTERS + UNIT_WORDS + NUMBER_WORDS)}){letter}++"
    compound_number = rf"(?:{number_word}|[0-9]++(?:[.,][0-9]++)*+)(?:(?:(?<=hundred|thousand) and |{separator}){number_word})++"
    return f"{name}(?:{separator}{name})++|{compound_number}|{TOKEN_PATTERN}"


def _with_template(texts: DataFrame, detect_names: Column) -> DataFrame:
    """Return one row with ``tokens`` and ``template`` for each distinct tokenisation (``reading``) of a text."""

    def encode_token(token: Column, lower: Column) -> Column:
        is_capitalised = (token != lower) & (token != F.upper(token))
        first_word = F.substring_index(F.substring_index(lower, " ", 1), "-", 1)
        return (
            F.when(
                F.ascii(token).between(ord("0"), ord("9"))
                | first_word.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(lower.isin(UNIT_WORDS), UNIT)
            .when(detect_names & is_capitalised & ~lower.isin(SENTENCE_STARTERS), NAME)
            .otherwise(F.xxhash64(lower))
        )

    tokenisations = F.array(
        *(
            F.regexp_extract_all("text", F.lit(pattern), 0)
            for pattern in (TOKEN_PATTERN, _build_entity_or_token_pattern())
        )
    )
    tokenised = texts.select(
        "*",
        F.posexplode_outer(F.array_distinct(tokenisations)).alias("reading", "tokens"),
    ).drop("text")
    return tokenised.withColumn(
        "template", F.zip_with("tokens", F.transform("tokens", F.lower), encode_token)
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Build each item's windows and ``slots``, both with and without name detection to match case-folded copies."""
    items = benchmark.select(
        "item_id",
        F.xxhash64(text_or_empty()).alias("item_variant"),
        text_or_empty().alias("text"),
    )
    items = _with_template(
        items.withColumn("has_names", F.explode(F.lit([True, False]))),
        F.col("has_names"),
    )
    items = items.withColumn("item_tokens", F.size("tokens")).filter(
        F.col("item_tokens") >= rule.shortest_item
    )
    items = items.withColumn("width", F.least("item_tokens", F.lit(rule.window)))
    at, width = F.col("item_at"), F.col("width")

    def build_slot(offset: Column) -> Column:
        kind = F.col("template")[at + offset]
        value = F.lower(F.col("tokens")[at + offset])
        return F.struct(
            offset.alias("offset"), kind.alias("kind"), value.alias("value")
        )

    slots = F.filter(
        F.transform(F.sequence(F.lit(0), width - 1), build_slot),
        lambda slot: _is_slot(slot["kind"]),
    )
    window_sizes = range(min(rule.shortest_item, rule.window), rule.window + 1)
    window_hash = F.coalesce(
        *(F.when(width == size, _window_hash(at, size)) for size in window_sizes)
    )
    template_hash = F.coalesce(
        *(F.when(width == size, _template_hash(at, size)) for size in window_sizes)
    )
    windows = items.withColumn("item_at", _explode_window_starts(width))
    windows = windows.withColumns(
        {"window": window_hash, "shape": template_hash, "slots": slots}
    )
    return windows.drop("reading", "tokens", "template", "has_names").distinct()


def _explode_window_starts(width: Column | int) -> Column:
    last_start = F.size("template") - width
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _window_hash(at: Column, width: int) -> Column:
    """Hash a window's template, or its literal words if it is mostly slots and would match any table or name list."""
    n_slots = sum(
        _is_slot(F.col("template")[at + offset]).cast("int") for offset in range(width)
    )
    words = [F.lower(F.col("tokens")[at + offset]) for offset in range(width)]
    return F.when(n_slots * 3 > width * 2, F.xxhash64(*words)).otherwise(
        _template_hash(at, width)
    )


def _template_hash(at: Column, width: int) -> Column:
    return F.xxhash64(*(F.col("template")[at + offset] for offset in range(width)))


def _is_slot(token: Column) -> Column:
    return token.between(NUMBER, NAME)


def _collect_array_union(values: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(values)))


def _is_slot_mapping_consistent(pairs: Column, rule: LeakRule) -> Column:
    def count_distinct(structs: Column, field: str) -> Column:
        return F.size(F.array_distinct(structs[field]))

    name_pairs = F.filter(pairs, lambda pair: pair["kind"] == NAME)
    names_are_one_to_one = F.least(
        count_distinct(name_pairs, "value"), count_distinct(name_pairs, "filler")
    ) == F.size(name_pairs)
    return names_are_one_to_one & (
        count_distinct(pairs, "value") >= rule.consistency * F.size(pairs)
    )
