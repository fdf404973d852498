"""Document quality scoring with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016), without UDFs.

Each rule is a labeling function that checks one text metric and votes good, votes bad or abstains. No ground truth
is needed: expectation-maximization (EM) estimates each rule's accuracy from rule agreement across the corpus.
Documents are filtered on their posterior probability of being good, so one unreliable rule cannot reject them.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    exp,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from shipmatch.llm.corpus import read_corpus, text_key, expand_struct, exclude_documents
from shipmatch.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BAD, ABSTAIN, GOOD = -1, 0, 1
Votes = tuple[int, ...]

# Priors shared by all rules, and their strength as a pseudo-count of documents.
PRIOR_RATES = {"right": 0.7, "abstains": 0.2, "wrong": 0.1}
PRIOR_GOOD_SHARE = 0.8
PRIOR_DOCUMENTS = 10
# The prior strength also grows by this fraction of the corpus, so EM does not split a clean corpus on a benign feature.
PRIOR_CORPUS_FRACTION = 0.05


@dataclass(frozen=True)
class QualityRule:
    """Votes good if the SQL expression ``measure`` is in the ``usual`` range, and bad if it is outside ``tolerated``."""

    name: str
    measure: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value.between(*self.usual), GOOD)
            .when(~value.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule("few_symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.1)),
    QualityRule(
        "mostly_letters", "try_divide(n_letters, word_chars)", (0.92, 1), (0.88, 1)
    ),
    QualityRule(
        "few_capitals", "try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.25)
    ),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3.5, 6.5), (3, 7.5)),
    QualityRule(
        "plain_words", "1 - try_divide(n_odd_words, n_words)", (0.9, 1), (0.8, 1)
    ),
    QualityRule(
        "function_words",
        "try_divide(n_short_words, n_words)",
        (0.18, 0.6),
        (0.13, 0.75),
    ),
    QualityRule(
        "sentence_ends", "try_divide(n_sentences, n_words)", (0.03, 0.25), (0.015, 0.4)
    ),
    QualityRule("fresh_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.35)),
    QualityRule(
        "fresh_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.35)
    ),
)


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by duplicate trigrams. ``trigrams`` must be sorted so that duplicates are adjacent."""

    def duplicate_positions(left: Column, right: Column) -> Column:
        is_duplicate = (
            (left["first"] == right["first"])
            & (left["second"] == right["second"])
            & (left["third"] == right["third"])
        )
        return when(
            is_duplicate,
            array(
                *(
                    trigram["at"] + offset
                    for trigram in (left, right)
                    for offset in range(3)
                )
            ),
        )

    positions = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), duplicate_positions
    )
    return size(array_distinct(flatten(array_compact(positions))))


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and the counts used by the rules. Requires no shuffle."""
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    words_and_lines = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # The last two trigrams are null-padded, so they never match another trigram.
    trigrams = arrays_zip(
        words.alias("first"),
        F.slice(words, 2, size(words)).alias("second"),
        F.slice(words, 3, size(words)).alias("third"),
        sequence(lit(0), size(words)).alias("at"),
    )
    tokenized_df = expand_struct(docs.select("doc_id", "text"), words_and_lines)
    tokenized_df = expand_struct(
        tokenized_df, struct(sort_array(trigrams).alias("windows"))
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    joined_words = array_join(words, "")
    counts = {
        "n_words": size(words),
        "word_chars": length(joined_words),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_letters": length(joined_words)
        - regexp_count(joined_words, lit(r"[^\p{L}\p{M}]")),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_odd_words": count_matches(r"[!#*$%&|<>=~^+_](?<![\p{L}\p{N}]!)(?!\S)"),
        "n_short_words": count_matches(r"\s\p{Ll}{1,3}(?!\S)"),
        "n_sentences": count_matches(r"[.?!](?<=[\p{L}\p{N}].)(?!\S)"),
    }
    return tokenized_df.select(
        "doc_id",
        text_key(),
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's P(vote | class), keyed by ``(true class, vote)``."""

    good_share: float
    rates: Sequence[Mapping[tuple[int, int], float]]

    def weight(self, rule_index: int, vote: int) -> float:
        """Return the vote's log-likelihood ratio, i.e. its contribution to the log odds of a good document."""
        return math.log(
            self.rates[rule_index][GOOD, vote] / self.rates[rule_index][BAD, vote]
        )

    def accuracy(self, rule_index: int) -> float:
        """Return the rule's estimated accuracy, excluding abstentions."""
        rates = self.rates[rule_index]
        class_priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        p_correct = sum(
            prior * rates[label, label] for label, prior in class_priors.items()
        )
        return p_correct / (
            p_correct
            + sum(prior * rates[label, -label] for label, prior in class_priors.items())
        )

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_ratio = sum(
            self.weight(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-log_ratio))

    def probability_column(self, votes: Column) -> Column:
        """Return the posterior probability as a Column expression over an array column of votes."""
        weights = (
            [self.weight(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)]
            for rule_index in range(len(self.rates))
        )
        log_ratio = sum(
            lit(rule_weights)[votes[rule_index] - BAD]
            for rule_index, rule_weights in enumerate(weights)
        )
        return 1 / (1 + (1 / self.good_share - 1) * exp(-log_ratio))


def _maximization_step(
    expected_counts: Mapping[tuple[int, Votes], float],
    n_rules: int,
    prior_strength: float,
) -> LabelModel:
    """Return the maximum a posteriori model, given the expected document count per class and vote pattern."""
    totals = {
        label: sum(
            count
            for (key_label, _), count in expected_counts.items()
            if key_label == label
        )
        for label in (GOOD, BAD)
    }
    pseudo_counts = {
        (label, vote): prior_strength * PRIOR_RATES[outcome]
        for label in (GOOD, BAD)
        for vote, outcome in (
            (label, "right"),
            (ABSTAIN, "abstains"),
            (-label, "wrong"),
        )
    }
    counts = [dict(pseudo_counts) for _ in range(n_rules)]
    for (label, votes), expected_count in expected_counts.items():
        for rule_counts, vote in zip(counts, votes):
            rule_counts[label, vote] += expected_count
    rates = [
        {
            key: count / (totals[key[0]] + prior_strength)
            for key, count in rule_counts.items()
        }
        for rule_counts in counts
    ]
    return LabelModel(
        (totals[GOOD] + prior_strength * PRIOR_GOOD_SHARE)
        / (sum(totals.values()) + prior_strength),
        rates,
    )


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_steps: int = 200, tolerance: float = 1e-6
) -> LabelModel:
    """Fit the label model to the ``votes`` column using EM.

    Spark aggregates the document count per vote pattern, which is all that EM needs. At most ``3 ** n_rules``
    patterns are collected to the driver, regardless of corpus size.
    """
    pattern_counts = dict(
        sorted(
            (tuple(votes), count)
            for votes, count in votes_df.groupBy("votes").count().collect()
        )
    )
    prior_strength = PRIOR_DOCUMENTS + PRIOR_CORPUS_FRACTION * sum(
        pattern_counts.values()
    )
    model, p_good = _maximization_step({}, n_rules, prior_strength), {}
    for _ in range(max_steps):
        prev_p_good, p_good = p_good, {
            votes: model.probability(votes) for votes in pattern_counts
        }
        if all(
            abs(p_good[votes] - prev_p_good.get(votes, math.inf)) < tolerance
            for votes in pattern_counts
        ):
            break
        expected_counts = {
            (GOOD, votes): count * p_good[votes]
            for votes, count in pattern_counts.items()
        }
        expected_counts |= {
            (BAD, votes): count * (1 - p_good[votes])
            for votes, count in pattern_counts.items()
        }
        model = _maximization_step(expected_counts, n_rules, prior_strength)
    return model


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Return the text metrics and filter decision for each row of ``docs``, along with the fitted label model.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in trigrams that occur more than once. ``base_failed`` flags texts with fewer
    than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent repeated words. The model is fitted on the
    ``votes`` of the remaining texts, which are ``kept`` if their ``quality`` is at least ``min_probability``.

    Null and empty texts have no words and fail the base check. Texts are not truncated. Duplicate rows are each
    counted and get the same result, ``doc_id`` may be null, and other columns are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_check = {"base_failed": (col("n_words") < MIN_WORDS) | too_repetitive}
    votes_df = materialize(
        _compute_text_metrics(docs).withColumns(
            base_check | {"votes": array(*(rule.vote() for rule in rules))}
        )
    )
    model = fit_label_model(votes_df.filter("NOT base_failed"), len(rules))
    scored_df = votes_df.withColumn("quality", model.probability_column(col("votes")))
    return (
        scored_df.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_probability)
        ),
        model,
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Filter out low-quality documents, preserving the input columns."""
    assessed_df, _ = assess_quality(docs)
    return exclude_documents(docs, assessed_df.filter("NOT kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, filter decision and probability of being good."""
    assessed_df, _ = assess_quality(read_corpus(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )
