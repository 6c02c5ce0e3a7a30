"""Licence detection by sentence matching (German, Manabe and Inoue), using only DataFrame operations and no shuffle.

Each text is split into sentences, each sentence is normalised and mapped to the id of a known licence sentence, and
the id sequence is matched against ordered rules. Detection therefore requires a licence grant rather than a mention
of the licence name, and can distinguish variants that differ by a single clause.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import let, text_or_empty
from keyloom.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    LEGAL_WORDING_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Split at terminal punctuation, except after an abbreviation, or at a blank line. Single newlines are line wrapping.
SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|ver|inc|ltd|co|corp)\.)\s|\n[ \t\r#*/;-]*+\n"
# Applied in this order to the lower-cased sentence.
NORMALISATIONS = [
    ("©", " copyright "),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<![0-9])\.|\.(?![0-9])|[^\p{L}\p{N}.]", " "),
    ("licence", "license"),
    ("unauthorised", "unauthorized"),
    (r"(?:\b|(?<=pl))v(?=[0-9])|\b(?:the|version|ver|v)\b|(?<=[0-9])\.0\b", " "),
    (" +", " "),
]
ORDINARY, UNKNOWN = "Text", "Unknown"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and their most restrictive ``license_category`` to ``docs``.

    ``license_sentences`` lists the licence sentence ids in text order, with ``Text`` for each run of other sentences
    between them. ``licenses`` lists the distinct SPDX ids in text order. Texts are never truncated. A text that is
    null, empty or has no licence wording gets empty lists and the category ``none``. Rows are processed independently,
    regardless of id or duplicates. Other columns pass through unless they share a name with one of the three new
    columns. Empty input gives an empty result.
    """
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    max_rank = F.array_max(F.transform("licenses", lambda name: rank_map[name]))
    return (
        docs.withColumn(
            "license_sentences",
            _match_sentence_ids(text_or_empty(), sentence_patterns, cues),
        )
        .withColumn("licenses", _apply_rules(F.col("license_sentences"), rules))
        .withColumn(
            "license_category", F.lit(CATEGORIES)[F.coalesce(max_rank, F.lit(0))]
        )
    )


def _match_sentence_ids(
    text: Column, sentence_patterns: Mapping[str, str], cues: Sequence[str]
) -> Column:
    def has_keyword(lowercased: Column) -> Column:
        return reduce(
            lambda a, b: a | b, (lowercased.contains(keyword) for keyword in cues)
        )

    def match_patterns(normalised: Column) -> Column:
        """Return all matching ids in order. Headers often omit full stops, so a fragment may hold several sentences."""
        positions = F.array(
            *(
                F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})(?![^ ])"))
                for pattern in sentence_patterns.values()
            )
        )
        matches = F.filter(
            F.arrays_zip(
                positions.alias("at"), F.lit(list(sentence_patterns)).alias("id")
            ),
            lambda x: x["at"] > 0,
        )
        known_ids = F.nullif(F.array_join(F.sort_array(matches)["id"], " "), F.lit(""))
        return F.coalesce(
            known_ids,
            F.when(normalised.rlike(LEGAL_WORDING_PATTERN), UNKNOWN).otherwise(
                ORDINARY
            ),
        )

    def classify_sentence(sentence: Column) -> Column:
        normalised = F.trim(
            reduce(
                lambda acc, substitution: F.regexp_replace(acc, *substitution),
                NORMALISATIONS,
                sentence,
            )
        )
        # Skip fragments that contain no words, such as clause numbers.
        return F.when(has_keyword(sentence), let(normalised, match_patterns)).when(
            sentence.rlike(r"\p{L}{2}"), ORDINARY
        )

    def build_id_sequence(lowercased: Column) -> Column:
        ids = F.array_join(
            F.transform(F.split(lowercased, SENTENCE_END_PATTERN), classify_sentence),
            " ",
        )
        collapsed = F.regexp_replace(ids, f"{ORDINARY}(?: {ORDINARY})++", ORDINARY)
        return F.when(
            has_keyword(lowercased),
            F.regexp_replace(collapsed, f"^{ORDINARY}|{ORDINARY}$", ""),
        ).otherwise("")

    return F.array_remove(F.split(let(F.lower(text), build_id_sequence), " "), "")


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the distinct licences matched. Each rule in turn rewrites its matches in ``<id><id>...`` to ``[licence]``."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rules:
        sequence = F.regexp_replace(
            sequence,
            "".join(map(_rule_step_to_regex, rule.sequence.split())),
            f"[{rule.license}]",
        )
    licenses = F.array_distinct(
        F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"), 1)
    )
    return F.when(F.size(sentence_ids) > 0, licenses).otherwise(F.array())


def _rule_step_to_regex(step: str) -> str:
    alternatives = "|".join(
        re.escape(name) for name in step.removesuffix("?").split("|")
    )
    return f"(?:<(?:{alternatives})>)" + "?" * step.endswith("?")
