"""Operators built from Spark expressions alone, against plain Python."""

import hashlib
import math
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cobasket.llm.chat_format import conversation_digests, format_conversations, read_turns
from cobasket.llm.exact_dedup import drop_copies, with_copy_groups
from cobasket.llm.mixing import block_of, in_order, mixed, mixing_exponent
from cobasket.llm.quality_rules import at_most, judged, keep_good, with_measures

DOCS = "doc_id long, text string, lang string, source string, size long, words string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, l, s, 1, "w") for i, t, l, s in rows], DOCS)


def test_copies_keep_the_longest_then_the_smallest_id(spark):
    texts = ["a b", "ab", "a  b", "ab\n\n", "xy", None, "", " \t", "é" * 5000, "é " * 5000, "a\xa0b"]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(8, texts[8], None, None), (None, "x y ", None, None)]
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    result = with_copy_groups(docs(spark, rows)).collect()
    assert len(result) == len(rows)
    for r in result:
        group = groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")]
        best = min(group)
        assert (r.keep_id, r.group_size) == (best[2], len(group))
        assert r.kept == ((-len(r.text or ""), r.doc_id is None, r.doc_id) == best)
    assert drop_copies(docs(spark, rows)).count() == len(groups)
    assert drop_copies(docs(spark, [(1, "same", None, None)] * 3)).count() == 1
    assert with_copy_groups(docs(spark, rows).limit(0)).count() == 0


def test_conversations_come_back_as_they_were(spark):
    # Made up: turns that imitate control strings.
    texts = ["hi", "\\", "<|end|>", "<|role:user|>x", "<\\|next|>", "", None, "a|", "<", "### User: é🤗\n", "\\<|"]
    rows = [(c, t, ["user", "assistant", "assistant", "a|>b", None][(c + t) % 5], texts[(c * 3 + t) % 11], 0)
            for c in range(12) for t in range(c)]
    rows += [(None, None, "user", "x", 0), (99, 1, "user", "same", 0), (99, 1, "user", "same", 0)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, formatted long")
    want = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, r[1] or 0)):
        want.setdefault(c, []).append((role or "", text or ""))
    read = format_conversations(turns).select("conv_id", read_turns("formatted").alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == want
    for r in conversation_digests(turns).collect():
        learned = "".join(text for role, text in want[r.conv_id] if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.n_turns == len(want[r.conv_id])
    assert conversation_digests(turns.limit(0)).count() == 0


def test_quality_measures_by_definition(spark):
    line = "one two three four five six seven eight nine"
    texts = [None, "", " \n ", line, f"{line}\n{line}", f"{line} x {line} y", "a " * 30, "é#é $$ <b>\n\n \n", "a\x0bb a\xa0b",
             "\n".join([line, "z", line, "z", ""])]
    for r in with_measures(docs(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
            len(lines) - len(set(lines)), len(repeated),
        ), r.text


@pytest.mark.parametrize(("k", "n"), [(0, 100), (3, 900), (7, 1000), (9, 1000), (10, 1000), (50, 9000)])
def test_binomial_probability(spark, k, n):
    got = spark.range(1).select(at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), 0.01)).first()[0]
    want = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < n * 0.01 else 1
    assert got == pytest.approx(want)


def test_learned_cutoffs_reject_junk_and_spare_good_texts(spark):
    words = " ".join(f"word{i}" for i in range(30))
    rows = [(i, f"{words} {i}", "en", None) for i in range(4000)]
    rows += [(i, f"{words} {'$$$ ' * 40} {i}", "en", None) for i in range(4000, 4050)]
    rows += [(5000, f"{words} {'$$$ ' * 2}" * 1 + " ".join(f"${i}" for i in range(60)), None, None), (5001, None, "en", None)]
    table = docs(spark, rows)
    labels = spark.createDataFrame([(i, int(i < 4000)) for i in range(0, 4050)] + [(None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in keep_good(table, labels).collect()}
    assert kept == {*range(4000), 5000}
    assert judged(table, labels.limit(0)).where("kept = base_failed").count() == 0
    assert judged(table.limit(0), labels).count() == 0


def test_cutoffs_need_few_labels_in_a_stratum(spark):
    words = " ".join(f"word{i}" for i in range(30))
    langs = {"en": 450, "de": 450, "fr": 20, "es": 20, "it": 20}
    good = [(f"{words} {i}", lang) for lang, n in langs.items() for i in range(n)]
    junk = [(f"{words} {'$$$ ' * 7} {i}", lang) for lang in langs for i in range(5)]
    rows = [(i, text, lang, None) for i, (text, lang) in enumerate(good + junk)]
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(len(rows))], "doc_id long, quality int")
    rejected = judged(docs(spark, rows), labels).where("not kept and not base_failed")
    assert {r.doc_id for r in rejected.collect()} == {i for i, _, lang, _ in rows[len(good):] if lang in ("en", "de")}


def test_mixing_keeps_every_text_and_lifts_small_sources(spark):
    sizes = {"big": 3000, "middle": 900, "small": 300, None: 100}
    rows = [(i, f"text {i}", None, s) for s, n in sizes.items() for i in range(n)] + [(1, None, None, "big")]
    result = mixed(docs(spark, rows), F.lit(10), max_repeats=3)
    first = {r.source: r.n for r in result.where("pass = 0").groupBy("source").agg(F.count("*").alias("n")).collect()}
    every = {r.source: r.n for r in result.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert first == sizes | {"big": 3001}
    assert every["big"] == 3001 and every["middle"] / 900 < every["small"] / 300 < every[None] / 100 <= 3.2
    assert every[None] / 100 > 2.6
    assert mixed(docs(spark, rows).limit(0), F.lit(1)).count() == 0


def test_each_pass_of_the_mix_runs_block_by_block(spark):
    rows = [(i, f"text {i}", None, "ab"[i % 7 == 0]) for i in range(6000)] + [(5, "text 5", None, "a")] * 3
    named = docs(spark, rows).withColumn("pass", F.lit("old")).withColumn("place", F.lit("old"))
    ordered = in_order(mixed(named, F.lit(10), max_repeats=3)).withColumn("block", block_of("doc_id", "text")).collect()
    blocks = [key for key, _ in groupby((r["pass"], r.source, r.block) for r in ordered)]
    assert len(blocks) == len(set(blocks)) > 1000
    assert [b[0] for b in blocks] == sorted(b[0] for b in blocks)
    starts = {p: [r.doc_id for r in ordered if r["pass"] == p and r.source == "b"] for p in (0, 1)}
    assert starts[0] != starts[1] and set(starts[0]) == set(starts[1])


def test_exponent_meets_an_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    x = mixing_exponent(shares, entropy=1.0)
    lifted = [s**x for s in (0.7, 0.2, 0.1)]
    assert -sum(w / sum(lifted) * math.log(w / sum(lifted)) for w in lifted) == pytest.approx(1.0, abs=1e-3)
