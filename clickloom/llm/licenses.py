"""License detection using prioritized regex rules.

Text is normalized to lower-case words joined by single spaces, so line breaks, comment markers and
punctuation do not affect matching. A single-pass keyword prefilter selects the candidate rules for
each text, and only those are applied; most texts have no candidates. No shuffle is required.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import evaluate_once
from clickloom.llm.corpus import text_or_empty
from clickloom.llm.expressions import let, find_matches, max_preceding_end, split_words
from clickloom.llm.license_rules import RULES, LicenseRule

_RULE_TYPE = "struct<rule:int,label:string,keywords:array<string>,pattern:string,confidence:double>"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``findings``, ``labels`` and ``score`` per row.

    ``matches`` lists every match of every rule: ``start`` and exclusive ``end`` as zero-based word
    offsets, the ``rule`` index in ``rules``, and its ``label`` and ``confidence``. ``findings`` are
    the matches left after two filters. First, nested matches are dropped, keeping the earliest
    rule's match for identical spans. Then, matches that overlap an earlier rule's match are dropped.
    Rules without a label only suppress other matches. ``labels`` holds the findings' sorted
    distinct labels, and ``score`` is their maximum confidence, or 0 if there are none.

    Null or empty text has no words and no matches. Texts are scanned in full, and each input row
    produces one output row regardless of its id, including duplicates. Other columns are ignored,
    and empty input produces empty output.
    """
    if not rules or not all(rule.keywords for rule in rules):
        raise SettingsError("there must be rules, and each needs a keyword")
    words_df = docs.select("doc_id", evaluate_once(words=split_words(text_or_empty())))
    matches_df = words_df.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        evaluate_once(matches=_matches(F.col("words"), rules)),
    )
    resolved = let(_drop_nested_matches(F.col("matches")), _resolve_overlaps)
    findings_df = matches_df.select(
        "*",
        evaluate_once(
            findings=F.filter(resolved, lambda match: match["label"].isNotNull())
        ),
    )
    return findings_df.withColumns(
        {
            "labels": F.array_sort(F.array_distinct("findings.label")),
            "score": F.coalesce(F.array_max("findings.confidence"), F.lit(0.0)),
        }
    )


def _matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the prefiltered rules, sorted by start, descending length and rule."""
    rule_records = [
        {**rule._asdict(), "rule": index, "pattern": f" (?:{rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]
    rule_array = F.from_json(F.lit(json.dumps(rule_records)), f"array<{_RULE_TYPE}>")
    keywords = F.split(
        F.lit(" ".join(sorted({k for rule in rules for k in rule.keywords}))), " "
    )

    def prefilter_rules(keyword_hits: Column) -> Column:
        candidates = F.filter(
            rule_array, lambda rule: F.arrays_overlap(rule["keywords"], keyword_hits)
        )
        return F.when(F.size(keyword_hits) > 0, candidates).otherwise(F.array())

    def apply_rules(candidates: Column) -> Column:
        normalized = F.when(
            F.size(candidates) > 0, F.concat_ws(" ", F.lit(""), words, F.lit(""))
        )
        return let(
            normalized,
            lambda text: F.flatten(
                F.transform(candidates, lambda r: _apply_rule(r, text))
            ),
        )

    def add_sort_key(match: Column) -> Column:
        return F.struct(
            match["start"], -match["end"], match["rule"], match.alias("match")
        )

    matches = let(let(F.array_intersect(words, keywords), prefilter_rules), apply_rules)
    return F.sort_array(F.transform(matches, add_sort_key))["match"]


def _apply_rule(rule: Column, text: Column) -> Column:
    def count_words(substring: Column) -> Column:
        return F.octet_length(substring) - F.octet_length(
            F.replace(substring, F.lit(" "))
        )

    return F.transform(
        find_matches(text, rule["pattern"], count_words),
        lambda match: F.struct(
            *(match[name].alias(name) for name in ("start", "end")),
            *(rule[name].alias(name) for name in ("rule", "label", "confidence")),
        ),
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Drop nested matches from a sorted array by keeping those that end after all earlier ones."""
    return let(
        max_preceding_end(matches),
        lambda max_ends: F.filter(
            matches, lambda match, index: match["end"] > max_ends[index]
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Drop matches that overlap a match of a higher-priority rule.

    With nested matches removed, starts and ends are both strictly increasing, so a match of n words
    overlaps at most n matches on either side.
    """

    def is_suppressed(match: Column, index: Column) -> Column:
        length = match["end"] - match["start"]
        neighbours = F.slice(
            matches, F.greatest(index - length, F.lit(0)) + 1, 2 * length + 1
        )
        return F.exists(
            neighbours,
            lambda other: (other["rule"] < match["rule"])
            & (other["start"] < match["end"])
            & (match["start"] < other["end"]),
        )

    return F.filter(matches, lambda match, index: ~is_suppressed(match, index))
