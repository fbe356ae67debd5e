"""Scores document quality by weak supervision, using only DataFrame functions.

Heuristic rules vote good, vote bad or abstain. No single rule acts as a hard filter: a label model
learns vote weights from agreement between rules, and documents are filtered on the posterior
probability. No rule uses a word list, so all space-delimited languages are treated alike.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipbook.llm.corpus import document_key, let, text_or_empty, word_ngrams
from slipbook.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from slipbook.operators.joins import never_broadcast, clear_partitioning
from slipbook.scratch import materialize

MIN_PROBABILITY = 0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# In Java regexes, whitespace is only the space and the characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_END_PUNCTUATION_PATTERN = r"""[.!?:…。！？"'”»)]"""

BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts
), phrases AS (
    SELECT row, start, list(word) OVER ahead AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), windows AS (
    SELECT row, start, count(*) OVER (PARTITION BY row, phrase) AS occurrences
    FROM phrases WHERE len(phrase) = 5
), repeats AS (
    SELECT row, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(5) AS steps(step) WHERE occurrences > 1 GROUP BY row
), lines AS (
    SELECT row, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM texts, unnest(string_split(text, chr(10))) AS parts(line)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (row) LEFT JOIN lines USING (row)
"""


def score_quality(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Score the quality of each document.

    Returns `doc_id`, text statistics, `votes`, `quality_probability`, `base_failed` and `kept`.

    `base_failed` flags documents with fewer than 10 words, or with over 20% of their words in
    repeated 5-grams; these are always rejected. Others are kept if their posterior is at least
    `min_probability`. Null and blank texts have no words, so all rules abstain and the base check
    fails. The model is fitted on distinct texts, so duplicates cannot bias it.
    """
    return _score_documents(docs, min_probability).select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`, unchanged."""
    rejected_df = (
        _score_documents(docs, min_probability)
        .where(~F.col("kept"))
        .select("key")
        .distinct()
    )
    rejected_df = never_broadcast(clear_partitioning(rejected_df))
    return docs.join(rejected_df, document_key(docs) == rejected_df["key"], "left_anti")


def rule_votes() -> dict[str, Column]:
    """Return each rule's vote expression over the text statistics columns, keyed by rule name."""
    per_word = {
        name: F.try_divide(name, "n_words")
        for name in (
            "n_symbols",
            "word_chars",
            "n_repeat_words",
            "n_stutters",
            "n_exclamations",
        )
    }
    alphanumeric_ratio = F.try_divide("n_alphanumerics", "word_chars")
    uppercase_ratio = F.try_divide("n_capitals", "n_alphanumerics")
    duplicate_line_ratio = F.try_divide("n_dup_lines", "n_lines")
    end_punctuation_ratio = F.try_divide("n_closed_lines", "n_lines")
    # Vocabulary grows as a power of length (Heaps' law), so a ratio of logs suits any text size.
    lexical_diversity = F.try_divide(F.log("n_distinct_words"), F.log("n_words"))
    mean_word_length = per_word["word_chars"]
    return {
        "symbols": _threshold_vote(per_word["n_symbols"], 0.02, 0.1),
        "alphanumerics": _vote(alphanumeric_ratio >= 0.93, alphanumeric_ratio < 0.88),
        "capitals": _threshold_vote(uppercase_ratio, 0.15, 0.5),
        "exclamations": _threshold_vote(per_word["n_exclamations"], 0.05, 0.25),
        "word_length": _vote(
            mean_word_length.between(3.5, 7), ~mean_word_length.between(3, 10)
        ),
        "closed_lines": _vote(
            end_punctuation_ratio >= 0.8, end_punctuation_ratio < 0.3
        ),
        "duplicate_lines": _threshold_vote(duplicate_line_ratio, 0.1, 0.35),
        "repeated_phrases": _threshold_vote(per_word["n_repeat_words"], 0.1, 0.2),
        "stutters": _threshold_vote(per_word["n_stutters"], 0.05, 0.2),
        "variety": _vote(lexical_diversity >= 0.88, lexical_diversity < 0.8),
    }


def _score_documents(docs: DataFrame, min_probability: float) -> DataFrame:
    keyed_df = docs.select(document_key(docs).alias("key"), text_or_empty())
    stats_df = materialize(_compute_text_stats(keyed_df))
    rules = rule_votes()
    votes_df = stats_df.withColumn(
        "votes", F.struct(*(rules[name].alias(name) for name in rules))
    )
    probability = _fit_from_votes(votes_df, len(rules)).probability_column(
        [F.col("votes")[n] for n in rules]
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return votes_df.withColumns(
        {
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
        }
    )


def _fit_from_votes(votes_df: DataFrame, n_rules: int) -> LabelModel:
    vote_counts_df = votes_df.groupBy("votes").agg(F.count_distinct("key.text_hash"))
    return fit_label_model(
        {tuple(votes): n for votes, n in vote_counts_df.collect()}, n_rules
    )


def _vote(is_good: Column, is_bad: Column) -> Column:
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def _threshold_vote(
    ratio: Column, good_threshold: float, bad_threshold: float
) -> Column:
    return _vote(ratio <= good_threshold, ratio > bad_threshold)


def _compute_text_stats(texts_df: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = texts_df.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            word_ngrams(words, REPEAT_WINDOW), _count_repeated_ngram_words
        ),
        "n_lines": F.size(lines),
        "n_closed_lines": F.size(F.filter(lines, _has_end_punctuation)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stutters": let(words, _count_adjacent_duplicates),
        "n_alphanumerics": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
    }
    return tokenized_df.select(
        "key", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _has_end_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).rlike(
        _END_PUNCTUATION_PATTERN
    )


def _count_adjacent_duplicates(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1)))


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting avoids O(n^2) cost on long texts."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous = F.get(entries, i - 1)["window"]
            following = F.get(entries, i + 1)["window"]
            return (entry["window"] == previous) | (entry["window"] == following)

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        ngrams, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
    starts = let(F.sort_array(indexed_ngrams), find_duplicate_starts)
    return F.when(has_duplicates, let(starts, count_covered_words)).otherwise(0)
