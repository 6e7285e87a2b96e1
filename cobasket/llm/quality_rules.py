"""Quality rules whose cutoffs carry a guarantee on good texts.

Every rule compares one measure of a text with a cutoff.  Cutoffs are not
set by hand: all rules tighten together along a fixed sequence, up to the
strictest step for which labelled texts prove, by an exact binomial bound,
that the rules between them reject at most a small share of good texts.  The
proof is made for every stratum (such as a language) on its own, and the error
probability is divided by the number of strata.  Everything runs as Spark
expressions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.columns import WHITE_SPACE, document_key, free_names, text_or_empty, without_white_space
from cobasket.session import write_and_reread
from cobasket.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE, -1), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in an eight-word window that occurs twice or more in the text.

    Windows are hashed by doubling: words, then pairs, fours and eights.
    Only texts with an equal pair of hashes look up where the windows are.
    """

    def doubled(step: int):
        def pairs(hashes: Column) -> Column:
            n = F.greatest(F.size(hashes) - step, F.lit(0))
            return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))

        return pairs

    def equal_neighbours(ordered: Column, value) -> Column:
        """Elements of a sorted array whose value an element beside them has too."""
        last = F.size(ordered) - 1

        def same(x: Column, i: Column) -> Column:
            before = (i > 0) & (value(ordered[F.greatest(i - 1, F.lit(0))]) == value(x))
            return before | ((i < last) & (value(ordered[F.least(i + 1, last)]) == value(x)))

        return F.filter(ordered, same)

    def covered(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeated = let(F.sort_array(placed), lambda o: equal_neighbours(o, lambda x: x["h"]))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        reach = F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, s: F.struct(
                (a["n"] + s + REPEAT_WINDOW - F.greatest(s, a["end"])).alias("n"), (s + REPEAT_WINDOW).alias("end")
            ),
        )
        return reach["n"]

    eights = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        eights = let(eights, doubled(step))
    return let(
        eights,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)),
    )


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; a null text counts as empty."""
    (listed,) = free_names(docs, "words")
    whole = text_or_empty(text)
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn(listed, words(whole)).withColumns(
        {
            "n_words": F.size(listed).cast("long"),
            "word_chars": F.length(without_white_space(text)).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(F.col(listed)).cast("long"),
        }
    ).drop(listed)


#: Share of good texts of a stratum, of those that pass the base rules, that all others together may reject, and the chance that this fails anywhere.
MAX_FALSE_REJECTION = 0.01
ERROR_PROBABILITY = 0.05


def rules() -> dict[str, tuple[Column, list[float]]]:
    """For each rule its measure, which is high in bad texts, and candidate cutoffs from lax to strict."""
    per_word = F.greatest("n_words", F.lit(1))
    return {
        "symbol_share": (F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), [x / 100 for x in range(30, 0, -1)]),
        "repeated_share": (F.col("n_repeat_words") / per_word, [x / 50 for x in range(49, 0, -2)]),
        "copied_lines": (F.col("n_dup_lines") / per_word, [x / 200 for x in range(20, 0, -1)]),
        "word_length": (F.col("word_chars") / per_word, [x / 4 for x in range(60, 19, -1)]),
    }


def at_most(k: Column, n: Column, share: float) -> Column:
    """The exact probability of at most ``k`` hits in ``n`` draws that each hit with probability ``share``.

    Only ``k`` below the expected number is worked out, one otherwise.  The
    largest term comes first, as a logarithm; each further one is a fraction
    of the one before.
    """
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    ways = F.aggregate(steps, F.lit(0.0), lambda total, j: total + F.log((n - k + j) / j))
    largest = ways + k * math.log(share) + (n - k) * math.log1p(-share)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def next_term(sums: Column, j: Column) -> Column:
        """From the term of ``k - j + 1`` hits to that of ``k - j``."""
        hits = k - j + 1
        term = sums["term"] * hits * (1 - share) / ((n - hits + 1) * share)
        return F.struct(term.alias("term"), (sums["total"] + term).alias("total"))

    return F.when(k >= n * share, F.lit(1.0)).otherwise(F.exp(largest) * F.aggregate(steps, start, next_term)["total"])


def learned_cutoffs(good: DataFrame, stratum: str) -> DataFrame:
    """One row per stratum: for every rule its cutoff, or null where nothing is proven.

    ``good`` holds measures of texts that were labelled good and pass the base
    rules.  All rules tighten together, step by step, and what they reject
    between them is tested.  Testing ends at the first failure, so only strata
    count as separate tests, and of these only ones with enough labels to
    pass any.  Of a good text's measures only counts per step leave a task.
    """
    measures = rules()
    n_steps = max(len(cutoffs) for _, cutoffs in measures.values())
    steps = {rule: [c[i * len(c) // n_steps] for i in range(n_steps)] for rule, (_, c) in measures.items()}
    passed = [F.size(F.filter(F.array(*map(F.lit, steps[r])), lambda c: v <= c)) for r, (v, _) in measures.items()]
    rejected = F.array(*[F.count_if(F.col("n_passed") <= i) for i in range(n_steps)]).alias("rejected")
    first_failures = good.select(stratum, F.least(*passed).alias("n_passed"))
    counted = first_failures.groupBy(stratum).agg(F.count("*").alias("n_good"), rejected)
    testable = F.pow(F.lit(1 - MAX_FALSE_REJECTION), "n_good") <= ERROR_PROBABILITY
    tests = counted.select(F.greatest(F.count_if(testable), F.lit(1)).alias("n_tests"))
    proven = F.filter(
        "rejected",
        lambda k: at_most(k, F.col("n_good"), MAX_FALSE_REJECTION) <= ERROR_PROBABILITY / F.col("n_tests"),
    )
    return (
        counted.join(F.broadcast(tests))
        .withColumn("n_proven", F.size(proven))
        .select(stratum, *[F.get(F.array(*map(F.lit, c)), F.col("n_proven") - 1).alias(r) for r, c in steps.items()])
    )


def judged(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang"
) -> DataFrame:
    """For every row of ``docs`` its id, ``text_key``, measures, ``base_failed`` and ``kept``.

    ``labels`` holds ids with ``quality`` 1 for good texts.  A text fails the
    base rules with under 20 words or over 30 % of them in repeated windows;
    otherwise it is rejected when a measure is above the cutoff of its
    stratum.  A null stratum is one of its own.  Null and empty texts have no
    words and fail.  Repeated rows get equal verdicts, labels that repeat an
    id or lack one add nothing, and empty tables are fine: without labels
    only the base rules reject.  Measures are worked out once and kept in the
    shared folder without the texts.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(stratum).alias("stratum"))
    measured = write_and_reread(
        with_measures(rows).withColumn("text_key", document_key("id", "text")).drop("text"), "quality-measures"
    )
    is_good = labels.where(F.col("quality") == 1).select(F.col(id).alias("id")).distinct()
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    good = measured.where(~base).join(is_good, "id", "left_semi")
    cutoffs = write_and_reread(learned_cutoffs(good, "stratum").withColumnRenamed("stratum", "of"), "quality-cutoffs")
    above = [F.coalesce(value > cutoffs[rule], F.lit(False)) for rule, (value, _) in rules().items()]
    return measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id),
        "text_key",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        (~base & ~reduce(or_, above)).alias("kept"),
    )


def keep_good(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, as they are."""
    (key,) = free_names(docs, "text_key")
    rejected = judged(docs, labels, id, text, stratum).where(~F.col("kept")).select(F.col("text_key").alias(key))
    return docs.withColumn(key, document_key(id, text)).join(rejected, key, "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs proven on the table of labels."""
    labels = read_table(spark, data_dir, "labels")
    return judged(read_table(spark, data_dir, "documents"), labels).drop("text_key")
