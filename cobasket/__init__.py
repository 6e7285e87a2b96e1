"""Co-purchase analytics on Spark.

Given a table of orders and the products in them, the library counts how many
orders contain each pair of products and builds rankings, association
metrics, validation reports, batch jobs and streaming jobs on top of that
count.  Every step is a lazy ``DataFrame -> DataFrame`` function made of
built-in Spark expressions, so the same code runs on a laptop and on a
cluster.
"""

from cobasket.operators.purchases import distinct_purchases, purchases
from cobasket.operators.baskets import baskets, basket_sizes
from cobasket.operators.pairs import basket_pairs, canonical_pairs
from cobasket.operators.counting import pair_counts

__all__ = [
    "basket_pairs",
    "basket_sizes",
    "baskets",
    "canonical_pairs",
    "distinct_purchases",
    "pair_counts",
    "purchases",
]
