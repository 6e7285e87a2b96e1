"""Will a shopper's next order hold a product they bought before?

Each shopper's orders are numbered back from the newest, which is held out.
Features of a (shopper, product) pair come from the orders before a cut:

* training: the last order before the held-out one is what was to come, and
  older orders are the history;
* prediction: all orders but the held-out one are the history.

So a model learns from earlier orders only, on examples made just as those it
is asked about.  It is a logistic regression; its chances are calibrated.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.session import write_and_reread

FEATURES = ["bought", "since", "basket", "popular", "orders"]
#: Chances stay this far from 0 and 1.
MARGIN = 1e-4


def numbered_purchases(purchases: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct purchases with ``shopper_id``, ``back`` (1: the shopper's newest order) and ``n_orders``.

    Orders of guests or without a header have none of these.
    """
    # Lines move once: an order's lines are together for all that follows.
    bought = purchases.repartition("order_id").dropDuplicates(["order_id", "product_id"])
    known = headers.where("shopper_id IS NOT NULL").join(bought.select("order_id").distinct(), "order_id", "left_semi")
    shopper = Window.partitionBy("shopper_id")
    newest = shopper.orderBy(F.desc("placed_at"), F.desc("order_id"))
    numbered = known.select(
        "order_id", "shopper_id", F.row_number().over(newest).alias("back"), F.count("*").over(shopper).alias("n_orders")
    )
    return bought.join(numbered, "order_id", "left")


def examples(numbered: DataFrame, popular: DataFrame, next_order: int) -> DataFrame:
    """Features of each product a shopper bought before order ``next_order``, and whether that one holds it."""
    earlier = F.col("back") > next_order
    seen = numbered.where((F.col("back") >= next_order) & (F.col("n_orders") > next_order))
    pairs = seen.repartition("shopper_id").groupBy("shopper_id", "product_id").agg(
        F.count_if(earlier).alias("times"),
        (F.min(F.when(earlier, F.col("back"))) - next_order).alias("gap"),
        (F.min("back") == next_order).alias("reordered"),
        (F.first("n_orders") - next_order).alias("orders"),
    )
    pairs = pairs.withColumn("lines", F.sum("times").over(Window.partitionBy("shopper_id")))
    return pairs.where("times > 0").join(popular, "product_id", "left").select(
        "shopper_id",
        "product_id",
        "reordered",
        F.log((F.col("times") + 0.5) / (F.col("orders") + 1)).alias("bought"),
        F.log("gap").alias("since"),
        F.log(F.col("lines") / F.col("orders")).alias("basket"),
        F.log(F.coalesce("share", F.lit(0.0)) + 1e-6).alias("popular"),
        F.log("orders").alias("orders"),
    )


def reorder_chances(purchases: DataFrame, headers: DataFrame) -> DataFrame:
    """``shopper_id, product_id, reordered, probability`` for all products that shoppers bought before their last order.

    No purchase of any shopper's last order has an influence on a probability.
    """
    numbered = write_and_reread(numbered_purchases(purchases, headers), "numbered-purchases")
    # Orders that some example takes for a next order say nothing about how popular products are.
    history = numbered.where("back IS NULL OR back > 2 OR (back = 2 AND n_orders = 2)")
    n_orders = history.select("order_id").distinct().count()
    popular = history.groupBy("product_id").agg((F.count("*") / F.lit(float(max(1, n_orders)))).alias("share"))
    popular = write_and_reread(popular, "popular-products")
    training = write_and_reread(examples(numbered, popular, next_order=2), "reorder-examples")
    asked = examples(numbered, popular, next_order=1)
    return asked.select("shopper_id", "product_id", "reordered", *FEATURES).transform(
        lambda rows: with_probability(rows, training)
    ).select("shopper_id", "product_id", "reordered", "probability")


def with_probability(rows: DataFrame, training: DataFrame) -> DataFrame:
    """``rows`` with the ``probability`` learned from ``training``.

    If all training rows have the same outcome, or there are none, every row has the same chance.
    """
    n, happened = training.agg(F.count("*"), F.count_if("reordered")).first()
    if happened in (0, n):
        return rows.withColumn("probability", F.lit((happened + 1) / (n + 2)))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled = assembler.transform(training.withColumn("label", F.col("reordered").cast("double")))
    model = LogisticRegression(maxIter=50).fit(labelled.select("features", "label"))
    return model.transform(assembler.transform(rows)).withColumn("probability", _inside(vector_to_array("probability")[1]))


def _inside(chance: Column) -> Column:
    return F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN))
