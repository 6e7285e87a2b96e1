"""Scoring texts by prediction by partial matching.

The model is a trie of byte contexts of up to five bytes, learned from a
corpus.  A byte is predicted by the longest context that was followed by it in
training.  Each longer context that wasn't costs an escape, whose probability
follows from how many different bytes came after it, and the bytes that it
knows are excluded from the shorter contexts below.

Contexts and words are counted over all training texts in Spark.  What tasks
carry along is bounded: the most frequent contexts, each with all bytes that
followed it, and the most frequent words.  All other contexts and words are
joined to the documents that use them, so scores don't depend on the bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.columns import document_key
from cobasket.llm.words import find_words, slices, text_bytes
from cobasket.session import write_and_reread
from cobasket.sources.tables import read_table

#: Bytes of context.
ORDER = 5
#: A byte that UTF-8 never uses stands before and after each text.
EDGE = 255
#: Sizes of the model that tasks carry along.
MAX_CONTEXT_BYTES = 2_000_000
MAX_WORDS = 1_000_000
#: Different strings that a task counts before it passes them on.
COUNTED_AT_ONCE = 1_500_000
WORD, BYTES = 0, 1
END_OF_TEXT = 0x5EED_0F_7E47


def byte_strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text and the edge after it, with its context above it, and the text's index."""
    data, bounds = text_bytes(column)
    sizes = np.diff(bounds)
    texts = np.repeat(np.arange(len(sizes)), sizes + 1)
    begins = np.concatenate([[0], np.cumsum(sizes + ORDER)])
    padded = np.full(begins[-1] + ORDER, EDGE, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins[:-1] - bounds[:-1] + ORDER, sizes)] = data
    codes = np.zeros(len(padded) - ORDER, np.uint64)
    for back in range(ORDER + 1):
        codes |= padded[ORDER - back : len(padded) - back].astype(np.uint64) << np.uint64(8 * back)
    scored = np.arange(len(texts)) + np.repeat(begins[:-1] - bounds[:-1] - np.arange(len(sizes)), sizes + 1)
    return codes[scored], texts


def totals(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order with the sum of their counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(codes)), bool), codes[1:] != codes[:-1]]))
    return codes[begins], np.add.reduceat(counts, begins) if len(begins) else counts


def corpus_counts(texts: DataFrame) -> DataFrame:
    """How often words (``kind`` 0, by hash) and byte strings (``kind`` 1) occur in column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {WORD: [], BYTES: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            return totals(*map(np.concatenate, zip(*held[kind], strict=True)))

        def passed_on(kind: int) -> pa.RecordBatch:
            codes, counts = merged(kind)
            held[kind] = []
            columns = [np.full(len(codes), kind, np.int32), codes.view(np.int64), counts]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["kind", "code", "n"])

        for batch in batches:
            for part in slices(batch):
                ends = np.array([END_OF_TEXT], np.uint64), np.array([part.num_rows])
                found = np.unique(find_words(part["text"], lower=True).hashes(), return_counts=True)
                held[WORD] += [found, ends]
                held[BYTES].append(np.unique(byte_strings(part["text"])[0], return_counts=True))
                for kind, parts in held.items():
                    if sum(len(codes) for codes, _ in parts) > COUNTED_AT_ONCE:
                        held[kind] = [merged(kind)]
                        if len(held[kind][0][0]) > COUNTED_AT_ONCE // 2:
                            yield passed_on(kind)
        for kind, parts in held.items():
            if parts:
                yield passed_on(kind)

    found = texts.select("text").mapInArrow(count, "kind int, code long, n long")
    return found.groupBy("kind", "code").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int, size: Column | None = None) -> Column:
    """Whether a row is among those with the largest ``n`` whose sizes, one each by default, add up to ``limit`` at most."""
    step = F.floor(F.log2("n") * 8)
    sizes = F.sum(F.lit(1) if size is None else size).alias("size")
    left, least = limit, float("inf")
    for row in counts.groupBy(step.alias("step")).agg(sizes).orderBy(F.desc("step")).collect():
        if row["size"] > left:
            break
        left, least = left - row["size"], row["step"]
    return step >= F.lit(least)


def sorted_table(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes in order and their counts, on the driver; the caller has bounded their number."""
    table = counts.select("code", "n").toArrow()
    codes, n = (table[c].to_numpy() for c in ("code", "n"))
    return totals(codes.view(np.uint64), n)


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The row of each wanted code among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    rows = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[rows] == wanted, rows, -1)


def lowest(codes: np.ndarray, n_bytes: int) -> np.ndarray:
    return codes & np.uint64((1 << 8 * n_bytes) - 1)


class ByteModel:
    """Log probabilities of bytes after contexts of each length.

    ``strings[m]`` holds the sorted contexts of ``m`` bytes with the byte
    that followed.  Symbols of a context are always known to the next shorter
    one too, so what a context excludes there is a constant of the context.

    Each context comes with all its strings and all its shorter contexts.  A
    model that isn't ``whole`` lacks some contexts of the training texts.
    """

    def __init__(self, strings: list[tuple[np.ndarray, np.ndarray]], whole: bool = True):
        self.whole = whole
        self.strings = [codes for codes, _ in strings]
        self.counts = [n for _, n in strings]
        self.direct, self.contexts, self.escape, self.rest, self.rest_escape = [], [], [], [], []
        shorter = None
        for m, (codes, n) in enumerate(strings):
            contexts, begins, sizes = np.unique(codes >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(n, begins) if len(begins) else n
            self.contexts.append(contexts)
            self.direct.append(np.log(n) - np.repeat(np.log(total + sizes), sizes))
            self.escape.append(np.log(sizes) - np.log(total + sizes))
            if m:
                below = find(shorter[0], lowest(contexts, m - 1))
                excluded = strings[m - 1][1][find(strings[m - 1][0], lowest(codes, m))]
                excluded = np.add.reduceat(excluded, begins) if len(begins) else excluded
                n_left = shorter[1][below] - excluded
                kinds_left = shorter[2][below] - sizes
                self.rest.append(np.log(np.maximum(n_left + kinds_left, 1)))
                self.rest_escape.append(np.log(np.maximum(kinds_left, 1)) - self.rest[-1])
            else:
                self.rest.append(np.zeros(0))
                self.rest_escape.append(np.zeros(0))
            shorter = contexts, total, sizes
        self.new_byte = -np.log(256 - min(255, len(self.strings[0])))

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """The natural logarithm of each byte's probability after its context.

        It is NaN where the full context may be one that the model lacks.
        """
        different, which = np.unique(codes, return_inverse=True)
        return self.of_different(different)[which]

    def of_different(self, codes: np.ndarray) -> np.ndarray:
        """:meth:`log_probabilities` of sorted codes, which are found faster."""
        result = np.zeros(len(codes))
        left = np.arange(len(codes))
        escaped = np.full(len(codes), -1)
        for m in range(ORDER, -1, -1):
            strings = lowest(codes[left], m + 1)
            rows = find(self.strings[m], strings)
            hit, before = rows >= 0, escaped >= 0
            fresh, after = hit & ~before, hit & before
            result[left[fresh]] += self.direct[m][rows[fresh]]
            if m < ORDER:
                result[left[after]] += np.log(self.counts[m][rows[after]]) - self.rest[m + 1][escaped[after]]
            left, strings, escaped = left[~hit], strings[~hit], escaped[~hit]
            contexts = find(self.contexts[m], strings >> np.uint64(8))
            if m == ORDER and not self.whole:
                result[left[contexts < 0]] = np.nan
            fresh, after = (contexts >= 0) & (escaped < 0), escaped >= 0
            result[left[fresh]] += self.escape[m][contexts[fresh]]
            if m < ORDER:
                result[left[after]] += self.rest_escape[m + 1][escaped[after]]
            escaped = contexts
        result[left] += self.new_byte
        return result

    def strings_after(self, contexts: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
        """The strings of those of the contexts, given in full length, whose last ``m`` bytes the model has."""
        wanted = np.unique(lowest(contexts, m)) << np.uint64(8)
        begins = np.searchsorted(self.strings[m], wanted)
        sizes = np.searchsorted(self.strings[m], wanted + np.uint64(256)) - begins
        rows = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        return self.strings[m][rows], self.counts[m][rows]


def byte_contexts(counts: DataFrame) -> DataFrame:
    """Each context by ``order`` and ``context``, its count ``n`` and its ``strings``; ``counts`` has full-length ones."""
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order")
    masks = F.array(*[F.lit((1 << 8 * (m + 1)) - 1).cast("long") for m in range(ORDER + 1)])
    code = F.col("code").bitwiseAND(masks[F.col("order")])
    strings = (
        counts.select("code", "n", orders).groupBy("order", code.alias("code")).agg(F.sum("n").alias("n"))
    )
    return strings.groupBy("order", F.shiftright("code", 8).alias("context")).agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("order", "code", "n")).alias("strings")
    )


def byte_model(contexts: DataFrame) -> tuple[ByteModel, DataFrame]:
    """The trie of the most frequent contexts, and the contexts that it lacks."""
    kept = (F.col("order") == 0) | most_frequent(contexts, MAX_CONTEXT_BYTES, F.size("strings"))
    strings, others = contexts.where(kept).select(F.inline("strings")), contexts.where(~kept)
    tables = [sorted_table(strings.where(F.col("order") == m)) for m in range(ORDER + 1)]
    return ByteModel(tables, whole=others.isEmpty()), others


def other_log_probabilities(strings: DataFrame, shared: Broadcast, contexts: DataFrame) -> DataFrame:
    """``log_p`` of each different ``code`` in ``strings``, whose full contexts the shared model lacks.

    Contexts that the model lacks are looked up in ``contexts``.  With those
    that it has they make up a small model that is whole for these strings.
    """

    def lacking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value[0]
        for batch in batches:
            codes = batch["code"].to_numpy().view(np.uint64)
            for m in range(1, ORDER + 1):
                ends = lowest(codes >> np.uint64(8), m)
                other = find(model.contexts[m], ends) < 0
                columns = [codes[other].view(np.int64), np.full(other.sum(), m, np.int32), ends[other].view(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["code", "order", "context"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value[0]
        for batch in batches:
            codes = batch["code"].to_numpy().view(np.uint64)
            order, code, n = (x.to_numpy() for x in batch["strings"].flatten().flatten().flatten())
            tables = []
            for m in range(ORDER + 1):
                known, known_n = model.strings_after(codes >> np.uint64(8), m)
                found, first = np.unique(code[order == m].view(np.uint64), return_index=True)
                tables.append(totals(np.concatenate([known, found]), np.concatenate([known_n, n[order == m][first]])))
            log_p = ByteModel(tables).log_probabilities(codes)
            yield pa.RecordBatch.from_arrays([batch["code"], pa.array(log_p)], ["code", "log_p"])

    return (
        strings.select("code")
        .distinct()
        .mapInArrow(lacking, "code long, order int, context long")
        .join(contexts.select("order", "context", "strings"), ["order", "context"], "left")
        .groupBy("code")
        .agg(F.collect_list("strings").alias("strings"))
        .mapInArrow(look_up, "code long, log_p double")
    )


def with_other_strings(known: DataFrame, shared: Broadcast, contexts: DataFrame) -> DataFrame:
    """``known`` with the strings that each row lists in ``others`` added to its ``score``."""
    known = write_and_reread(known, "known-scores")
    strings = known.select("key", F.posexplode("others").alias("place", "code"))
    # Rows that repeat id and text add up under one key, so sums are divided by their number.
    more = (
        strings.join(other_log_probabilities(strings, shared, contexts), "code")
        .groupBy("key")
        .agg((F.sum("log_p") / F.count_if(F.col("place") == 0) / F.log(F.lit(10.0))).alias("more_score"))
    )
    return known.join(more, "key", "left").withColumn("score", F.col("score") + F.coalesce("more_score", F.lit(0.0)))


def scored(docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its id and how well a model learned from the training documents predicts it.

    ``score`` is the log10 probability of the text and its end under the byte
    model.  ``base_score`` is that of its lower-case words and an end token
    under their smoothed frequencies, ``n_tokens`` counts these and
    ``n_known`` those seen in training, which had ``train_tokens``.

    ``training`` tells which rows to learn from.  A null text counts as
    empty: it has an end.  Repeated rows are learned from and scored each;
    an empty table gives an empty one.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), document_key(id, text).alias("key"),
                       F.coalesce(training, F.lit(False)).alias("learned"))
    counts = write_and_reread(corpus_counts(rows.where("learned")), "corpus-counts")
    contexts = write_and_reread(byte_contexts(counts.where(F.col("kind") == BYTES)), "byte-contexts")
    model, other_contexts = byte_model(contexts)
    words = counts.where(F.col("kind") == WORD)
    n_train, n_different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(most_frequent(words, MAX_WORDS))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model, *sorted_table(frequent)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, n = shared.value
        logs = np.append(np.log10(n + 0.1), 0.0)
        for batch in batches:
            for part in slices(batch):
                size = part.num_rows
                words = find_words(part["text"], lower=True)
                hashes = np.concatenate([words.hashes(), np.full(size, END_OF_TEXT, np.uint64)])
                texts = np.concatenate([words.texts(), np.arange(size)])
                found = find(known, hashes)
                codes, of_text = byte_strings(part["text"])
                log_p = model.log_probabilities(codes)
                other = np.isnan(log_p)
                sums = np.bincount(of_text, np.where(other, 0, log_p), size) / np.log(10)
                bounds = np.concatenate([[0], np.cumsum(np.bincount(of_text[other], minlength=size))])
                columns = [
                    pa.array(np.bincount(texts, minlength=size)),
                    pa.array(np.bincount(texts[found >= 0], minlength=size)),
                    pa.array(np.bincount(texts, logs[found], size)),
                    pa.array(sums),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(codes[other].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["key"], *columns],
                    ["id", "key", "n_tokens", "n_known", "logs", "score", "others"],
                )

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known, _ = shared.value
        for batch in batches:
            for part in slices(batch):
                words = find_words(part["text"], lower=True)
                hashes = np.concatenate([words.hashes(), np.full(part.num_rows, END_OF_TEXT, np.uint64)])
                texts = np.concatenate([words.texts(), np.arange(part.num_rows)])
                other = find(known, hashes) < 0
                keys = part["key"].to_numpy()
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": np.concatenate([keys[texts[other]], keys]),
                        "code": np.concatenate([hashes[other].view(np.int64), keys]),
                        "is_row": np.concatenate([np.zeros(other.sum(), bool), np.ones(len(keys), bool)]),
                    }
                )

    kind = docs.schema[id].dataType.simpleString()
    known = rows.select("id", "key", "text").mapInArrow(
        score, f"id {kind}, key long, n_tokens long, n_known long, logs double, score double, others array<long>"
    )
    if not model.whole:
        known = with_other_strings(known, shared, other_contexts)
    # Rows that repeat id and text add up under one key, so sums are divided by their number.
    is_word, times = ~F.col("is_row"), F.count_if("is_row")
    others = (
        rows.select("key", "text")
        .mapInArrow(rare, "key long, code long, is_row boolean")
        .join(words.select("code", "n"), "code", "left")
        .groupBy("key")
        .agg(
            (F.count_if(is_word & F.col("n").isNotNull()) / times).cast("long").alias("more_known"),
            (F.sum(F.when(is_word, F.log10(F.coalesce("n", F.lit(0)) + 0.1)).otherwise(0.0)) / times).alias("more_logs"),
        )
    )
    divisor = float(np.log10(n_train + 0.1 * (n_different + 1)))
    result = known.join(others, "key").select(
        F.col("id").alias(id),
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * divisor).alias("base_score"),
        "score",
    )
    result = write_and_reread(result, "text-scores")
    shared.destroy()
    return result


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model of the nine tenths whose id doesn't hash to the held-out fold."""

    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))

    result = scored(read_table(spark, data_dir, "documents"), ~held_out())
    return result.select("doc_id", held_out().alias("held_out"), *result.columns[1:])
