"""License detection by joining on digests of canonicalized text, using only built-in DataFrame functions.

Texts are canonicalized following the SPDX matching guidelines: case, punctuation, whitespace, list markers and
copyright lines are ignored, and equivalent spellings are normalized. The digests of the full text, and of each
complete paragraph and line, are then joined to the digests of the known licenses and notices.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from shipmatch.llm.corpus import (
    broadcast_if_small,
    read_corpus,
    text_key,
    expand_struct,
)
from shipmatch.llm.known_licenses import CATEGORIES, load_known_licenses
from shipmatch.operators.joins import lookup
from shipmatch.scratch import materialize

# Maps each canonical spelling to a pattern for its variants. Both are lowercase and without spaces.
EQUIVALENT_SPELLINGS = {
    "acknowledgment": "acknowledgement",
    "authoriz": "authoris",
    "copyrightholder": "copyrightowner",
    "http": "https",
    "licens": "licenc",
    "organiz": "organis",
}
# Notice prefixes that are equivalent to "licensed under".
_NOTICE_PREFIX_PATTERN = (
    r"\n(?:this(?:work|file|software|project|program|library|code|document|content|text|page)is)?"
    "(?:licensed|released|distributed|published|available|provided)under"
)
# Matches a copyright statement (up to any "all rights reserved") or a list marker at the start of a line.
_IGNORED_TEXT_PATTERN = (
    r"\n[^\p{L}\p{N}\n©]*+(?:"
    r"(?:copyright\s*+(?:\(c\)|©|\d{4}|[<\[])|©|c\)\s*+\d{4})[^\n]*?(?=all rights reserved|\n|\z)"
    r"|(?:\d{1,2}|[a-z])[.)](?=\h++[^\d\s]))"
)


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize each line of a text and prefix it with a newline. Null is treated as an empty string."""
    lines = concat(lit("\n"), lower(coalesce(text, lit(""))))
    cleaned = replace(
        regexp_replace(lines, _IGNORED_TEXT_PATTERN, "\n"), lit(" & "), lit("and")
    )
    alphanumeric = regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", "")
    rules = [*EQUIVALENT_SPELLINGS.items(), ("\nlicensedunder", _NOTICE_PREFIX_PATTERN)]
    return reduce(
        lambda acc, rule: regexp_replace(acc, rule[1], rule[0]), rules, alphanumeric
    )


def _hash_lines(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256).alias("digest")


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and the licenses detected in its text.

    ``known_licenses`` has a ``license``, ``category`` and ``text`` per text variant, and defaults to the result of
    ``load_known_licenses``. ``is_license_text`` is true when the full text matches a variant, in which case
    ``licenses`` lists only that license. Otherwise it lists, sorted, every license matched by a paragraph or line.
    ``category`` is the most restrictive category among them.

    A text with no match, including a null or empty one, has no licenses and a null category. A mention within a
    longer line does not match. Texts are never truncated. Duplicate rows and rows with a null id are preserved,
    and other columns are ignored. Texts are not shuffled.
    """
    known_licenses = (
        load_known_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    variants = known_licenses.select(
        "license", "category", canonicalize_lines(col("text")).alias("lines")
    )
    variants = variants.filter(col("lines").rlike("[^\n]")).select(
        "license", "category", _hash_lines(col("lines"))
    )
    digests = broadcast_if_small(materialize(variants.distinct()))

    keyed_docs = docs.select("doc_id", text_key(), "text")
    lines = col("lines")
    canonical = expand_struct(
        keyed_docs, struct(canonicalize_lines(col("text")).alias("lines"))
    )
    segments = array_distinct(
        concat(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    )
    candidates = canonical.select(
        "doc_id", "text_key", posexplode(segments).alias("position", "part")
    )
    matches = candidates.select(
        "doc_id", "text_key", "position", _hash_lines(col("part"))
    ).join(digests, "digest")

    strictness = array_position(lit(list(CATEGORIES)), col("category"))
    match = struct(strictness.alias("strictness"), "category", "license")
    full_text_matches = collect_set(when(col("position") == 0, match))
    selected_matches = when(size(full_text_matches) > 0, full_text_matches).otherwise(
        collect_set(match)
    )
    matches_by_doc = matches.groupBy("doc_id", "text_key").agg(
        selected_matches.alias("matches"), size(full_text_matches).alias("n_entire")
    )
    return lookup(
        keyed_docs.drop("text"), matches_by_doc, ["doc_id", "text_key"]
    ).select(
        "doc_id",
        "text_key",
        coalesce(sort_array(array_distinct("matches.license")), array()).alias(
            "licenses"
        ),
        array_max("matches")["category"].alias("category"),
        coalesce(col("n_entire") > 0, lit(False)).alias("is_license_text"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, and their most restrictive category."""
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned.drop("text_key").withColumn("licenses", array_join("licenses", ","))
