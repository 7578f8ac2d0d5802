"""January buyers who came by email against customers who were as likely to."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import elapsed_days
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.session import storage_root
from shopaudit.sources.tables import Shop

FEATURES = ("age", "days_since_sign_up", "items", "mean_price")
STRATUM = 0.02          # customers are matched whose chances lie in one step of this width


def january_customers(shop: Shop, scope: AuditScope, month: int = 1) -> DataFrame:
    """Customers with settled items delivered in that month of any year, and what is known of them."""
    base = settled_items(shop, scope.with_category(None)).where(F.month("delivered_at") == month)
    bought = base.groupBy("user_id").agg(
        M.items(), M.returned(), F.coalesce(F.avg("price"), F.lit(0)).cast("double").alias("mean_price"),
        F.min("order_created_at").alias("first_order"))
    users = shop.users.select(F.col("id").alias("user_id"), F.coalesce("age", F.lit(0)).cast("double").alias("age"),
                              F.coalesce("country", F.lit("unknown")).alias("country"),
                              F.coalesce("gender", F.lit("unknown")).alias("gender"), "traffic_source", "created_at")
    return bought.join(users, "user_id").select(
        "user_id", "country", "gender", "age", elapsed_days("created_at", "first_order").cast("double").alias("days_since_sign_up"),
        F.col("items").cast("double").alias("items"), "mean_price", "returned",
        F.coalesce(F.col("traffic_source") == "Email", F.lit(False)).cast("double").alias("by_email"))


def with_chances(customers: DataFrame) -> DataFrame:
    """Add the chance, learned from all of them, that a customer came by email."""
    words = ["country", "gender"]
    model = Pipeline(stages=[
        StringIndexer(inputCols=words, outputCols=[f"{c}_ix" for c in words]),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in words], outputCols=[f"{c}_oh" for c in words], dropLast=False),
        VectorAssembler(inputCols=[*FEATURES, *[f"{c}_oh" for c in words]], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="by_email", regParam=0.01)]).fit(customers)
    return model.transform(customers).withColumn("chance", vector_to_array("probability")[1]).select(*customers.columns, "chance")


def matched_pairs(customers: DataFrame) -> DataFrame:
    """Email customers and as many others, paired within steps of nearly equal chances.

    In each step both groups are numbered by their chance and equal numbers form a pair; who has
    no partner is left out.
    """
    step = F.floor(F.col("chance") / STRATUM)
    rank = Window.partitionBy("step", "by_email").orderBy("chance", "user_id")
    numbered = customers.withColumn("step", step).withColumn("pair", F.row_number().over(rank))
    sizes = (numbered.groupBy("step").agg(F.count_if(F.col("by_email") == 1).alias("email"), F.count_if(F.col("by_email") == 0).alias("other"))
             .select("step", F.least("email", "other").alias("pairs")))
    return numbered.join(F.broadcast(sizes), "step").where("pair <= pairs").drop("pairs")       # at most 50 steps


def january_email_matched_returns(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Do customers who come by email return less, or are they customers who return less anyway?

    One row per measure, with its mean over email customers and over others, first of all of them
    and then of matched pairs.  Where the features agree after matching, the gap that remains in
    ``return_rate_pct`` is not due to them.
    """
    storage_root(spark)
    customers = with_chances(january_customers(Shop.load(spark, base_dir), scope).checkpoint()).checkpoint()
    measures = {"customers": F.count("*").cast("double"), **{c: F.avg(c) for c in ("chance", *FEATURES)},
                "return_rate_pct": 100 * F.sum("returned") / F.sum("items")}

    def means(rows: DataFrame, prefix: str) -> DataFrame:
        sides = rows.groupBy("by_email").agg(F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(name).alias("measure"), value.alias("value")) for i, (name, value) in enumerate(measures.items())]).alias("m"))
        return (sides.select("by_email", F.inline("m")).groupBy("i", "measure").agg(
            F.max(F.when(F.col("by_email") == 1, F.col("value"))).alias(f"{prefix}_email"),
            F.max(F.when(F.col("by_email") == 0, F.col("value"))).alias(f"{prefix}_others")))

    both = reduce(lambda a, b: a.join(b, ["i", "measure"], "left"), [means(customers, "all"), means(matched_pairs(customers), "matched")])
    return both.orderBy("i").drop("i")
