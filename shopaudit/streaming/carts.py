"""Abandoned carts kept current from the event stream.

Each micro-batch stores its new events that concern carts, dealt into buckets by session and
customer, and works out again the carts of the sessions that it names.  A late purchase
so withdraws a cart, and a late cart or product view corrects it.  Carts are kept with a flag
instead of being deleted; every batch's changes are rows of their own, and the latest row of a
cart counts.  A replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopaudit.operators.web import PURCHASE, carts
from shopaudit.streaming.common import read_stored, values_in, write_partitions
from shopaudit.streaming.events import EventStream

BUCKETS = 64
CART_EVENTS = ("id long, session_id string, user_id long, created_at timestamp_ntz, sequence_number int, "
               "event_type string, uri string, bucket int, batch_id int")
CARTS = ("session_id string, user_id long, cart_at timestamp_ntz, product_id long, views long, "
         "abandoned boolean, batch_id int")


class CartStream(EventStream):
    """The event stream with carts in place of the site monitors."""

    def _maintain(self, new: DataFrame, received: DataFrame, batch_id: int) -> None:
        pair = ["session_id", "user_id"]
        found = (new.where(F.col("event_type").isin("product", "cart", PURCHASE)).dropna(subset=pair)
                 .select("id", *pair, "created_at", "sequence_number", "event_type", "uri",
                         F.pmod(F.xxhash64(*pair), F.lit(BUCKETS)).cast("int").alias("bucket"), "batch_id"))
        write_partitions(found, self.path("cart_events"), "bucket", "batch_id")
        known = (read_stored(self.spark, self.path("cart_events"), CART_EVENTS)
                 .where(F.col("bucket").isin(values_in(found, F.col("bucket"))) & (F.col("batch_id") <= batch_id))
                 .join(found.select(*pair).distinct(), pair, "left_semi"))
        write_partitions(carts(known).withColumn("batch_id", F.lit(batch_id)), self.path("carts"), "batch_id")

    def abandoned_carts(self) -> DataFrame:
        columns = ("cart_at", "product_id", "views", "abandoned")
        latest = (read_stored(self.spark, self.path("carts"), CARTS).groupBy("session_id", "user_id")
                  .agg(F.max_by(F.struct(*columns), "batch_id").alias("cart")))
        return latest.where("cart.abandoned").select("session_id", "user_id", "cart.cart_at", "cart.product_id", "cart.views")
