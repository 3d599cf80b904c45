"""Market-basket mining over orders: frequent sets, rules and co-purchase rank."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir

MIN_SUPPORT = 0.0005
MIN_CONFIDENCE = 0.1


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order: the set of its distinct product_id."""
    named = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    return named.groupBy("order_id").agg(F.collect_list("product_id").alias("items"))


def _model(basket_rows: DataFrame, min_support: float, min_confidence: float = MIN_CONFIDENCE):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(basket_rows)


def frequent_product_sets(lines: DataFrame, min_support: float = MIN_SUPPORT, max_size: int = 3) -> DataFrame:
    """Item sets of size 1 to ``max_size`` contained in at least ``min_support`` of baskets.

    Parallel FP-growth (Spark MLlib) mines the sets without enumerating
    product pairs per order.
    """
    b = baskets(lines)
    n = b.count()
    sets = _model(b, min_support).freqItemsets
    sized = sets.withColumn("size", F.size("items")).filter(F.col("size") <= max_size)
    return sized.select(
        F.sort_array("items").alias("items"),
        F.col("size").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / F.lit(n)).cast("double").alias("support"),
    )


def product_association_rules(
    lines: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules A => b with A a frequent set of one or two products and A plus b frequent."""
    rules = _model(baskets(lines), min_support, min_confidence).associationRules
    short = rules.filter((F.size("antecedent") <= 2) & (F.size("consequent") == 1))
    return short.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
        F.col("support").cast("double").alias("support"),
    )


def _memberships(lines: DataFrame) -> DataFrame:
    """Each order's distinct products, one row for each."""
    return lines.select("order_id", "product_id").filter("order_id is not null and product_id is not null").distinct()


def product_pair_counts(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Pairs are formed order by order and counted. Mining frequent sets would
    find the same pairs, but also every larger set: a few equal orders of n
    products hold 2^n of them.
    """
    member = _memberships(lines)
    first, second = (member.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = first.join(second, "order_id").filter("product_a < product_b")
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counts.filter(F.col("orders") >= min_orders)


#: Rank steps computed in one job, between two checkpoints.
STEPS_AT_ONCE = 4


def copurchase_rank(
    lines: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 200
) -> DataFrame:
    """Weighted PageRank of products on the co-purchase graph, without building its edges.

    Edge weight w(p, q) is the number of orders holding both products, so
    sum_q r(q) w(p, q) / W(q) = sum over orders o holding p of
    (S_o - r(p) / W(p)), where S_o sums r(q) / W(q) over o's products and
    W(q) = sum over q's orders of (order size - 1). Each step is a window
    and an aggregation over (order, product) memberships -- linear in the
    lines, however large an order is. The memberships stay placed by product.

    Products with no co-purchase spread their rank evenly. Nothing else flows
    into them, so they all have the same rank, which is a plain number. Steps
    go on until the L1 change of one of them is below ``tolerance``; the ranks
    are checkpointed every few steps to cut the lineage.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    member = _memberships(lines).checkpoint(eager=True)
    sizes = member.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
    sized = member.join(sizes, "order_id")
    weights = sized.groupBy("product_id").agg(F.sum(F.col("_k") - 1).alias("_w")).checkpoint(eager=True)
    n, alone = weights.agg(F.count(F.lit(1)), F.count_if(F.col("_w") == 0)).first()
    if n == 0:
        return spark.createDataFrame([], "product_id string, rank double")
    together = sized.filter("_k > 1").join(weights, "product_id").select("product_id", "order_id", "_w")
    together = together.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "product_id").persist()
    in_order = Window.partitionBy("order_id")
    share = F.col("rank") / F.col("_w")
    ranks = weights.filter("_w > 0").select("product_id", F.lit(1.0 / n).alias("rank"))
    lone_rank = 1.0 / n
    for done in range(0, max_iterations, STEPS_AT_ONCE):
        for _ in range(min(STEPS_AT_ONCE, max_iterations - done)):
            before, lone_rank = lone_rank, (1 - damping) / n + damping * alone * lone_rank / n
            flows = together.join(ranks.select("product_id", "rank"), "product_id").select(
                "product_id", "rank", (F.sum(share).over(in_order) - share).alias("_in")
            )
            ranks = flows.groupBy("product_id").agg(
                F.first("rank").alias("_old"), (F.lit(lone_rank) + F.lit(damping) * F.sum("_in")).alias("rank")
            )
        ranks = ranks.checkpoint(eager=True)
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0] or 0.0
        if change + alone * abs(lone_rank - before) < tolerance:
            break
    together.unpersist()
    lone = weights.filter("_w = 0").select("product_id", F.lit(lone_rank).alias("rank"))
    return ranks.select("product_id", "rank").unionByName(lone)
