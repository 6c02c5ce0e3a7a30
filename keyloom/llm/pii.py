"""Information-theoretic PII sanitisation, based on Sánchez and Batet. Uses only DataFrame operations.

Regular expressions detect the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers.
Masking them is not enough if a remaining term, such as a surname or a street name, identifies the same entity. The
disclosure risk is estimated from corpus statistics:

    disclosure(term, entity) = PMI(term, entity) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

The score is 1 if the term only occurs near the entity, and 0 if the two are independent. Every occurrence of a term at
or above the threshold is generalised to its prefix, or redacted if the prefix would also disclose an entity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.corpus import (
    ROW_KEY,
    join_materialised,
    select_keyed_texts,
    let,
    stored,
    unique_column_name,
    text_or_empty,
    join_row_results,
)
from keyloom.operators.skew import lookup_join

# Possessive quantifiers and anchoring at the start of a run keep matching linear in time and constant in stack depth.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Prefilter: every valid match contains an @, four dot-separated numbers, or nine digits with optional separators.
LONG_NUMBER = r"[0-9](?:(?:\.[0-9]++){3}|(?:[\x20().-]*+[0-9]){8})"
# Number of hash buckets for texts and entities. Bounds the size of broadcast bucket lists regardless of corpus size.
HASH_BUCKETS = 1 << 20
# Tie-break order for spans with the same start offset.
KINDS = [*PATTERNS, "term"]
SEPARATOR = r"[^\p{L}\p{M}\p{N}]"
REMOVED = "[REMOVED]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that disclose a protected entity."""

    threshold: float = 0.95
    # Co-occurrence window, in words before and after an entity mention.
    context_words: int = 10
    # Minimum number of distinct texts with the term-entity pair, since a rare word can co-occur once by chance.
    min_texts: int = 3
    # Length of the prefix kept when a term is generalised.
    stem_chars: int = 3


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``docs`` with ``spans`` (kind, start, end, replacement) and ``sanitised_text`` columns added.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by :data:`KINDS` order. Spans of
    different kinds may overlap, in which case the first span's replacement covers all of them. Texts are never
    truncated, and null text is treated as empty. Ids may be null or duplicated; duplicate rows each count towards the
    statistics and get the same result. Other columns are preserved unless their names collide with the two output
    columns. Empty input produces an empty result.
    """
    texts = select_keyed_texts(docs)
    mentions = stored(find_mentions(texts, policy))
    terms = stored(find_disclosive_terms(texts, mentions, policy))
    spans = mentions.select(
        *ROW_KEY,
        "kind",
        "start",
        "end",
        F.format_string("[%s]", F.upper("kind")).alias("instead"),
    )
    if not terms.isEmpty():
        spans = spans.unionByName(_find_term_spans(texts, terms))

    sort_key = F.struct(
        "start", F.array_position(F.lit(KINDS), F.col("kind")).alias("rank")
    )
    preceding_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    span = F.struct(
        sort_key.alias("order"),
        "kind",
        "start",
        "end",
        F.col("instead").alias("replacement"),
        "covered",
    )
    spans_by_row = spans.filter("kind != 'term' OR end > covered").groupBy(*ROW_KEY)

    def build_output_columns(finding: Column) -> dict[str, Column]:
        output_spans = F.transform(
            finding["spans"], lambda s: s.dropFields("order", "covered")
        )
        sanitised = F.when(finding.isNull(), text_or_empty()).otherwise(
            _replace_spans(text_or_empty(), finding["spans"])
        )
        return {
            "spans": F.coalesce(output_spans, F.array()),
            "sanitised_text": sanitised,
        }

    findings = stored(
        spans_by_row.agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    candidate_docs, clean_docs = _split_candidate_and_clean_docs(docs, findings)
    null_finding = F.lit(None).cast(findings.schema)
    return join_row_results(candidate_docs, findings, build_output_columns).union(
        clean_docs.withColumns(build_output_columns(null_finding))
    )


def _split_candidate_and_clean_docs(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may have ``findings`` and clean rows that can skip the shuffle join.

    Possible entity mentions are detected from the text alone. Texts with only term spans are matched by hash bucket.
    """
    text = text_or_empty()
    bucket_col = unique_column_name(docs, "bucket")
    term_only_findings = findings.filter(
        F.forall("spans", lambda span: span["kind"] == "term")
    )
    buckets = term_only_findings.select(
        F.pmod("variant", HASH_BUCKETS).alias(bucket_col)
    ).distinct()
    joined = docs.join(
        F.broadcast(buckets),
        F.pmod(F.xxhash64(text), HASH_BUCKETS) == F.col(bucket_col),
        "left",
    )
    is_candidate = (
        F.col(bucket_col).isNotNull() | text.contains("@") | text.rlike(LONG_NUMBER)
    )
    return joined.filter(is_candidate).drop(bucket_col), joined.filter(
        ~is_candidate
    ).drop(bucket_col)


def find_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the valid leftmost non-overlapping matches of each kind, with their ``entity`` hash and ``context``."""
    text = F.col("text")
    match_structs = [
        F.when(
            text.contains("@") if kind == "email" else F.lit(True),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"),
                F.split(text, pattern).alias("gaps"),
            ),
        )
        for kind, pattern in PATTERNS.items()
    ]
    matches = texts.filter(text.rlike("[0-9@]")).select(
        *ROW_KEY, F.inline(F.array(*match_structs))
    )
    matches = _filter_valid_matches(matches)

    def tokenize_range(first_gap: Column, last_gap: Column) -> Column:
        return F.array_remove(
            F.split(F.lower(_concat_text_range(first_gap, last_gap)), f"{SEPARATOR}+"),
            "",
        )

    # Neighbouring mentions count as words, so the context spans at most window_size mentions on each side.
    match_idx = F.col("n")
    window_size = policy.context_words
    words_before = F.reverse(
        tokenize_range(F.greatest(match_idx - window_size, F.lit(0)), match_idx)
    )
    words_after = tokenize_range(
        match_idx + 1, F.least(match_idx + 1 + window_size, F.size("values"))
    )
    context = F.array_union(
        F.slice(words_before, 1, window_size), F.slice(words_after, 1, window_size)
    )

    kind, value = F.col("kind"), F.col("value")
    entity = F.xxhash64(
        kind,
        F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
            F.lower(value)
        ),
    )
    return (
        _explode_match_offsets(matches, context.alias("context"))
        .withColumn("entity", entity)
        .drop("value")
    )


def _filter_valid_matches(matches: DataFrame) -> DataFrame:
    """Drop the ``values`` that fail validation for their kind and merge their text back into ``gaps``."""
    kind = F.col("kind")
    values = F.col("values")
    boundaries = F.col("edges")

    def is_valid(value: Column) -> Column:
        digits = _extract_digits(value)
        return (
            F.when(
                kind == "ip",
                F.forall(
                    F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
                ),
            )
            .when(
                kind == "card",
                F.when(F.length(digits).between(12, 19), _passes_luhn(digits)),
            )
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(True)
        )

    valid_indices = F.array_compact(
        F.transform(values, lambda value, i: F.when(is_valid(value), i))
    )
    with_boundaries = matches.withColumn(
        "edges", F.concat(F.array(F.lit(-1)), valid_indices, F.array(F.size(values)))
    )
    valid_values = F.transform(
        F.slice(boundaries, 2, F.size(boundaries) - 2), lambda i: values[i]
    )
    gaps = F.transform(
        F.slice(boundaries, 2, F.size(boundaries) - 1),
        lambda last_gap, i: _concat_text_range(boundaries[i] + 1, last_gap),
    )
    return (
        with_boundaries.withColumn("gaps", gaps)
        .withColumn("values", valid_values)
        .drop("edges")
    )


def _concat_text_range(first_gap: Column, last_gap: Column) -> Column:
    """Concatenate ``gaps`` from index ``first_gap`` to ``last_gap`` inclusive, with the ``values`` between them."""

    def get_segment(i: Column) -> Column:
        return F.concat(
            F.col("gaps")[i], F.when(i < last_gap, F.col("values")[i]).otherwise("")
        )

    return F.array_join(F.transform(F.sequence(first_gap, last_gap), get_segment), "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def find_disclosive_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` at or above the threshold, with its maximum ``disclosure`` and replacement (``instead``)."""

    def stem(term: Column) -> Column:
        return F.concat(F.left(term, F.lit(policy.stem_chars)), F.lit("*"))

    def explode_terms_and_stems(terms: Column) -> Column:
        return F.explode(
            let(terms, lambda arr: F.array_union(arr, F.transform(arr, stem)))
        ).alias("term")

    rows_by_entity = (
        mentions.select(*ROW_KEY, "copies", "entity").distinct().groupBy("entity")
    )
    # A term-entity pair cannot occur in more texts than its entity, so most contexts can be pruned before the explode.
    entity_counts = stored(
        rows_by_entity.agg(F.sum("copies").alias("with_entity")).filter(
            F.col("with_entity") >= policy.min_texts
        )
    )
    bucket = F.pmod("entity", HASH_BUCKETS)
    buckets = F.broadcast(entity_counts.select(bucket.alias("bucket")).distinct())
    candidate_mentions = mentions.withColumn("bucket", bucket).join(
        buckets, "bucket", "left_semi"
    )
    context_terms = candidate_mentions.select(
        *ROW_KEY, "copies", "entity", explode_terms_and_stems(F.col("context"))
    ).distinct()
    pair_counts = context_terms.groupBy("entity", "term", "variant").agg(
        F.sum("copies").alias("copies")
    )
    pair_counts = pair_counts.groupBy("entity", "term").agg(
        F.sum("copies").alias("with_both"), F.count("*").alias("texts")
    )
    pair_counts = stored(pair_counts.filter(F.col("texts") >= policy.min_texts))

    candidate_terms = stored(pair_counts.select("term").distinct())
    occurrences = join_materialised(
        texts.select(explode_terms_and_stems(_extract_terms(F.col("text")))),
        candidate_terms,
        "term",
    )
    term_counts = stored(
        occurrences.groupBy("term").agg(F.count("*").alias("with_term"))
    )
    pair_stats = lookup_join(
        lookup_join(pair_counts, entity_counts, ["entity"]),
        term_counts,
        ["term"],
        skewed_like=pair_counts,
    )

    information_content = F.log(F.lit(texts.count()) / F.col("with_entity"))
    disclosure = F.try_divide(
        F.log(F.col("with_both") / F.col("with_term")) + information_content,
        information_content,
    )
    term_scores = pair_stats.groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    risky_terms = stored(term_scores.filter(F.col("disclosure") >= policy.threshold))

    term = F.col("term")
    risky_stems = risky_terms.filter(term.endswith("*")).select(
        term.alias("stem"), F.lit(True).alias("stem_is_risky")
    )
    stemmed = (
        risky_terms.filter(~term.endswith("*"))
        .withColumn("stem", stem(term))
        .join(risky_stems, "stem", "left")
    )
    can_generalise = F.col("stem_is_risky").isNull() & (
        F.length(term) > policy.stem_chars
    )
    return stemmed.select(
        term,
        "disclosure",
        F.when(can_generalise, F.col("stem")).otherwise(REMOVED).alias("instead"),
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), f"{SEPARATOR}+"))


def _find_term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return a span for every occurrence of ``terms``, including in texts with no entity mentions."""
    term_hits = texts.select(
        *ROW_KEY, F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    term_hits = join_materialised(term_hits, terms, "term").groupBy(*ROW_KEY)
    term_hits = stored(
        term_hits.agg(
            F.map_from_entries(F.collect_set(F.struct("term", "instead"))).alias(
                "changes"
            )
        )
    )
    affected_texts = join_materialised(
        texts, stored(term_hits.select("variant").distinct()), "variant"
    )
    affected_texts = join_row_results(
        affected_texts, term_hits, lambda hit: {"changes": hit["changes"]}
    )

    def delimit_if_risky(word: Column) -> Column:
        is_risky = F.try_element_at("changes", F.lower(word)).isNotNull()
        return F.when(is_risky, F.concat(F.lit("\n"), word, F.lit("\n"))).otherwise(
            word
        )

    # Each separator is replaced by one space, which preserves offsets. Segments alternate between gaps and terms.
    segments = F.split(
        F.array_join(F.transform(F.split("text", SEPARATOR), delimit_if_risky), " "),
        "\n",
    )
    matches = affected_texts.withColumn("pieces", segments).withColumns(
        {
            "kind": F.lit("term"),
            "gaps": F.filter("pieces", lambda _, i: i % 2 == 0),
            "values": F.filter("pieces", lambda _, i: i % 2 == 1),
        }
    )
    return _explode_match_offsets(
        matches, F.try_element_at("changes", F.lower("value")).alias("instead")
    ).drop("value", "copies")


def _explode_match_offsets(matches: DataFrame, extra: Column) -> DataFrame:
    """Explode ``values`` into one row per match, deriving ``start`` and ``end`` from the gap and value lengths.

    The ``extra`` expression may reference the match's ``value`` and its index ``n``.
    """
    exploded = matches.select(
        "*", F.posexplode_outer("values").alias("n", "value")
    ).filter("n IS NOT NULL")
    exploded = exploded.select(
        *ROW_KEY,
        "kind",
        "n",
        "value",
        F.length(F.col("gaps")[F.col("n")]).alias("gap"),
        extra,
    )
    exploded = exploded.groupBy(*exploded.columns).agg(F.count("*").alias("copies"))
    cumulative_window = (
        Window.partitionBy(*ROW_KEY, "kind")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = exploded.withColumn(
        "end",
        F.sum(F.col("gap") + F.length("value")).over(cumulative_window).cast("int"),
    )
    return with_end.withColumn("start", F.col("end") - F.length("value")).drop(
        "n", "gap"
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply the span replacements to ``text``. Slices a character array because taking a substring is O(offset)."""

    def apply_replacements(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column) -> Column:
            preceding_text = slice_text(span["covered"], span["start"])
            return F.when(
                span["start"] >= span["covered"],
                F.concat(preceding_text, span["replacement"]),
            )

        tail = slice_text(F.array_max(spans["end"]), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), tail)

    return let(F.split(text, ""), apply_replacements)
