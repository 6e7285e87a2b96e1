"""Mixing sources by temperature, without losing a text.

A source's weight is its share of all tokens raised to an exponent below one,
which lifts small sources.  The exponent is the smallest that repeats no
source more often than allowed, or that reaches a wanted entropy.  Weights
become whole passes over a source and one partial pass: each source is cut
into blocks by hash, every pass runs through them in an order of its own, and
the partial pass ends when its token budget is spent.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm.columns import document_key, free_names
from cobasket.llm.word_tokens import token_counter
from cobasket.session import write_and_reread
from cobasket.sources.tables import read_table

#: Blocks of a source; a budget is met to half a block.
BLOCKS = 1024
#: Exponents tried in one pass over the shares, and passes.
SECTIONS, PASSES = 16, 5
MAX_REPEATS = 2.0


def mixing_exponent(shares: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent in [0, 1] nearest to 0 with at most ``max_repeats``, or nearest to 1 with at least ``entropy`` (nats).

    ``shares`` has each source's ``share`` of tokens, on any scale.  Both measures fall as
    the exponent grows, so an interval is narrowed around the point where
    the limit is met; each pass weighs all sources for several exponents.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        sums = []
        for x in tried:
            lifted = F.pow("share", F.lit(x))
            repeats = F.max(lifted / F.col("share")) / F.min(lifted / F.col("share"))
            spread = F.log(F.sum(lifted)) - F.sum(lifted * F.log(lifted)) / F.sum(lifted)
            sums.append(repeats if entropy is None else spread)
        values = shares.agg(F.array(*sums).alias("values")).first()["values"]
        if values[0] is None:
            return 1.0
        if entropy is None:
            met = next((i for i, v in enumerate(values) if v <= (max_repeats or MAX_REPEATS)), SECTIONS)
            low, high = tried[max(0, met - 1)], tried[met]
        else:
            met = next((i for i in range(SECTIONS, -1, -1) if values[i] >= entropy), 0)
            low, high = tried[met], tried[min(SECTIONS, met + 1)]
    return high if entropy is None else low


def block_of(id: str, text: str) -> Column:
    return F.pmod(document_key(id, text), F.lit(BLOCKS)).cast("int")


def block_passes(blocks: DataFrame, exponent: float) -> DataFrame:
    """How many passes include each block of each source; at least one."""
    source = Window.partitionBy("source")
    shares = blocks.groupBy("source").agg(F.sum("tokens").alias("of_source"))
    weighed = shares.withColumn("lift", F.pow("of_source", F.lit(exponent - 1)))
    least = weighed.agg(F.min("lift").alias("least"))
    repeats = weighed.join(F.broadcast(least)).select(
        F.col("source").alias("of"), "of_source", (F.col("lift") / F.col("least")).alias("repeats")
    )
    ordered = source.orderBy(F.xxhash64("source", "block", F.floor("repeats")), "block")
    before = F.sum("tokens").over(ordered) - F.col("tokens") / 2
    partial = (F.col("repeats") - F.floor("repeats")) * F.col("of_source")
    return blocks.join(repeats, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "block", (F.floor("repeats") + (before < partial).cast("int")).cast("int").alias("passes")
    )


def mixed(
    docs: DataFrame,
    tokens: Column,
    max_repeats: float | None = None,
    entropy: float | None = None,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Rows of ``docs`` once for each pass that includes them, with ``pass`` from 0 and ``place``.

    :func:`in_order` sorts by pass and place, which gives the training order:
    pass by pass, and in each pass block by block.  ``tokens`` is a
    text's number of tokens; an empty or null text counts as one token.  The
    source with the highest share has one pass and every row of ``docs`` is
    in pass 0, repeated rows each on their own.  A null source is a source.
    An empty table gives an empty one.  Columns of ``docs`` named like a
    result are replaced.

    Only token sums of blocks are gathered, so a source with most of the
    rows is as even as any other.
    """
    docs = docs.drop("pass", "place")
    block, passes, of, of_block = free_names(docs, "block", "passes", "of_source", "of_block")
    sums = (
        docs.groupBy(F.col(source).alias("source"), block_of(id, text).alias("block"))
        .agg(F.sum(F.greatest(tokens, F.lit(1))).alias("tokens"))
    )
    sums = write_and_reread(sums, "mixing-blocks")
    shares = sums.groupBy("source").agg(F.sum("tokens").cast("double").alias("share"))
    plan = write_and_reread(block_passes(sums, mixing_exponent(shares, max_repeats, entropy)), "mixing-passes")
    plan = plan.select(F.col("source").alias(of), F.col("block").alias(of_block), F.col("passes").alias(passes))
    dealt = docs.withColumn(block, block_of(id, text)).join(
        plan, F.col(source).eqNullSafe(F.col(of)) & (F.col(block) == F.col(of_block))
    )
    return dealt.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col(passes) - 1))).select(
        *docs.columns, "pass", place_in_pass(source, block, document_key(id, text)).alias("place")
    )


def place_in_pass(source: str, block: str, document: Column) -> Column:
    """Orders a pass by block, and each block by document; both orders differ from pass to pass."""
    of_block = F.shiftleft(F.xxhash64("pass", source, block), 32)
    return of_block.bitwiseOR(F.xxhash64("pass", document).bitwiseAND(F.lit((1 << 32) - 1)))


def in_order(mixed_docs: DataFrame) -> DataFrame:
    """The rows of :func:`mixed` in training order, block by block."""
    return mixed_docs.orderBy("pass", "place")


def mixed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """The training order of all documents, small sources repeated up to ``max_repeats`` times."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    count, shared = token_counter(spark, tokenizer_file)
    order = mixed(docs, count("text"), max_repeats).drop("text")
    shared.destroy()
    return order
