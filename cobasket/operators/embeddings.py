"""Product vectors learned from order co-occurrence, for similarity search."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.metrics import directed_pairs
from cobasket.session import write_and_reread

#: A task of the factorisation holds about so many ratings at once.
RATINGS_PER_BLOCK = 4_000_000


def rating_blocks(n_ratings: int) -> int:
    """Blocks to cut the ratings into: Spark's usual ten, or more for large inputs."""
    return max(10, -(-n_ratings // RATINGS_PER_BLOCK))


def product_embeddings(counts: DataFrame, rank: int = 16, iterations: int = 10, reg: float = 0.05,
                       alpha: float = 1.0, seed: int = 7) -> DataFrame:
    """Factorise the symmetric co-occurrence matrix with implicit-feedback ALS.

    Every pair contributes both directions with confidence
    ``1 + alpha * log1p(count)``; ALS learns a ``rank``-dimensional vector per
    product such that products bought together score high against each
    other.  Spark's ALS distributes the factor blocks and checkpoints them
    under the shared checkpoint folder.  Its number of blocks grows with the
    pairs and blocks wait on disk, so memory holds only those in work.  Product ids must fit 32-bit
    integers (an ALS requirement).

    Returns ``product_id BIGINT, embedding ARRAY<FLOAT>``; compare vectors
    with the cosine for similarity search.
    """
    d = directed_pairs(counts).select(
        F.col("product_id").cast("int").alias("u"),
        F.col("partner_id").cast("int").alias("i"),
        F.log1p(F.col("count").cast("double")).alias("r"),
    )
    d = write_and_reread(d, "pair-ratings")
    blocks = rating_blocks(d.count())
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, implicitPrefs=True, alpha=alpha, userCol="u",
              itemCol="i", ratingCol="r", seed=seed, coldStartStrategy="drop", checkpointInterval=5,
              numUserBlocks=blocks, numItemBlocks=blocks, intermediateStorageLevel="DISK_ONLY")
    model = als.fit(d)
    return model.itemFactors.select(F.col("id").cast("bigint").alias("product_id"), F.col("features").alias("embedding"))


def embedding_cosine(embeddings: DataFrame, pairs: DataFrame, a: str = "item1", b: str = "item2") -> DataFrame:
    """Cosine of the two products' vectors for each row of ``pairs``."""
    ea = embeddings.select(F.col("product_id").alias(a), F.col("embedding").alias("_ea"))
    eb = embeddings.select(F.col("product_id").alias(b), F.col("embedding").alias("_eb"))
    j = pairs.join(ea, a).join(eb, b)
    dot = F.aggregate(F.zip_with("_ea", "_eb", lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate("_ea", F.lit(0.0), lambda acc, v: acc + v * v))
    nb = F.sqrt(F.aggregate("_eb", F.lit(0.0), lambda acc, v: acc + v * v))
    return j.withColumn("cosine", dot / (na * nb)).drop("_ea", "_eb")
