"""Predictive views over the warehouse, built with Spark MLlib.

Training and scoring run on executors; only model coefficients live on the
driver. Train and held-out rows are split by a hash of the business key, so
the split is repeatable and a key never lands on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import convert as C
from salesmart.session import checkpoint_dir

SEED = 7
HELD_OUT_BUCKETS = 5  # one bucket of five is held out


def held_out(key) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(HELD_OUT_BUCKETS)) == 0


# Regularisation strengths tried on a validation split of the training rows;
# the strongest keeps little more than the base rate when features carry no signal.
REG_GRID = [0.0001, 0.01, 1.0, 100.0]


def majority_baseline(train: DataFrame, test: DataFrame) -> float:
    """Held-out accuracy of always predicting the training majority class."""
    share = train.agg(F.avg("label")).first()[0] or 0.0
    guess = 1.0 if share >= 0.5 else 0.0
    hit = test.agg(F.avg((F.col("label") == F.lit(guess)).cast("double"))).first()[0]
    return float(hit) if hit is not None else float("nan")


def tuned_logistic(stages: list) -> TrainValidationSplit:
    """A logistic pipeline whose regularisation is chosen by validation accuracy."""
    lr = LogisticRegression(maxIter=50)
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_GRID).build()
    return TrainValidationSplit(
        estimator=Pipeline(stages=[*stages, lr]),
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        trainRatio=0.75,
        seed=SEED,
    )


def customer_segments(rfm: DataFrame, k: int = 4) -> DataFrame:
    """k-means segments on log-scaled, standardised recency, frequency and money."""
    features = rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=SEED),
        ]
    )
    scored = pipeline.fit(features).transform(features)
    return scored.select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )


def monthly_sales_forecast(lines: DataFrame, products_dim: DataFrame, horizon: int = 6) -> DataFrame:
    """Next ``horizon`` months of sales per category from a least-squares trend.

    Each category's monthly totals are fitted with sales = a + b * t (t the
    month index) from five sums -- n, sum t, sum y, sum t*y, sum t*t -- so
    the fit is one aggregation with no data on the driver.
    """
    joined = lines.filter(F.col("purchase_date").isNotNull()).join(
        products_dim.select("product_id", "category"), "product_id"
    )
    monthly = joined.groupBy("category", C.month_start("purchase_date").alias("month")).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("y")
    )
    t = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")
    monthly = monthly.withColumn("t", t)
    fit = monthly.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.max("month").alias("last_month"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = fit.select("category", "a", "b", "last_month", "n", steps)
    month = F.add_months("last_month", F.col("step"))
    value = F.col("a") + F.col("b") * F.months_between(month, F.lit("2000-01-01").cast("date"))
    return ahead.select(
        "category",
        month.alias("forecast_month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.greatest(value, F.lit(0.0)).cast("decimal(20,2)").alias("forecast_sales"),
        F.col("n").alias("history_months"),
    )


def _customer_features(lines: DataFrame, cutoff) -> DataFrame:
    past = lines.filter(
        F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull() & (F.col("purchase_date") < cutoff)
    )
    return past.groupBy("customer_id").agg(
        F.datediff(F.to_date(cutoff), F.to_date(F.max("purchase_date"))).cast("double").alias("recency"),
        F.datediff(F.to_date(cutoff), F.to_date(F.min("purchase_date"))).cast("double").alias("tenure"),
        F.countDistinct("order_id").cast("double").alias("orders"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.log1p(F.greatest(F.coalesce(F.sum("sales"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_spend"),
    )


CHURN_FEATURES = ["recency", "tenure", "orders", "lines", "log_spend"]


def churn_scores(lines: DataFrame, months: int = 6) -> tuple[DataFrame, float, float]:
    """(risk per customer of not buying in the next ``months``, held-out
    accuracy, held-out accuracy of the training majority class).

    Training uses the state ``months`` before the last purchase in the data:
    features from lines before that cutoff, label whether the customer bought
    in the following ``months``. The fitted logistic model then scores every
    customer on features as of the last purchase. The lines' needed columns
    and the training table are stored once, as fitting reads them many times.
    """
    checkpoint_dir(lines.sparkSession)
    lines = lines.select("customer_id", "order_id", "purchase_date", "sales").filter("purchase_date is not null").checkpoint()
    last = lines.agg(F.max("purchase_date")).first()[0]
    end = F.lit(last).cast("timestamp_ntz")
    cutoff = F.add_months(end, -months).cast("timestamp_ntz")
    features = _customer_features(lines, cutoff)
    future = lines.filter(
        F.col("customer_id").isNotNull() & (F.col("purchase_date") >= cutoff) & (F.col("purchase_date") <= end)
    ).select("customer_id").distinct().withColumn("_bought", F.lit(1.0))
    labelled = features.join(future, "customer_id", "left").withColumn(
        "label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)
    ).checkpoint()
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = tuned_logistic([assembler, scaler])
    train = labelled.filter(~held_out(F.col("customer_id")))
    test = labelled.filter(held_out(F.col("customer_id")))
    fitted = model.fit(train)
    checked = fitted.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    current = _customer_features(lines, (end + F.expr("INTERVAL 1 SECOND")).cast("timestamp_ntz"))
    scored = fitted.transform(current).select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_risk"),
        F.col("recency").cast("int").alias("recency_days"),
        F.col("orders").cast("bigint").alias("orders"),
    )
    baseline = majority_baseline(train, test)
    return scored, float(checked) if checked is not None else float("nan"), baseline


LATE_HOURS = 168.0


def late_delivery_predictions(
    lines: DataFrame, products_dim: DataFrame, customers_dim: DataFrame
) -> tuple[DataFrame, float, float]:
    """(held-out predictions of a delivery taking over seven days, held-out
    accuracy, held-out accuracy of the training majority class).

    Features: normalised ship mode, product category, customer region, and
    the purchase hour, weekday and month, one-hot encoded for a logistic
    model whose regularisation is picked on a validation split. Train and
    held-out lines are split by order.
    """
    timed = lines.filter(F.col("purchase_date").isNotNull() & F.col("delivered_date").isNotNull())
    hours = F.expr("timestampdiff(MICROSECOND, purchase_date, delivered_date)") / 3.6e9
    data = (
        timed.join(products_dim.select("product_id", "category"), "product_id", "left")
        .join(customers_dim.select("customer_id", "region"), "customer_id", "left")
        .select(
            "order_id",
            "product_id",
            F.coalesce(F.lower(F.trim("ship_mode")), F.lit("?")).alias("mode"),
            F.coalesce(F.col("category"), F.lit("?")).alias("cat"),
            F.coalesce(F.upper(F.trim("region")), F.lit("?")).alias("reg"),
            F.hour("purchase_date").cast("double").alias("hour"),
            F.dayofweek("purchase_date").cast("double").alias("weekday"),
            F.month("purchase_date").cast("double").alias("month"),
            F.when(hours > LATE_HOURS, 1.0).otherwise(0.0).alias("label"),
        )
    )
    # Fitting, scoring and the baseline read these rows over ten times, so they are stored once.
    checkpoint_dir(data.sparkSession)
    data = data.checkpoint()
    cats = ["mode", "cat", "reg", "hour", "weekday", "month"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep") for c in cats[:3]]
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_i" for c in cats[:3]] + cats[3:],
        outputCols=[f"_{c}_v" for c in cats],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"_{c}_v" for c in cats], outputCol="features")
    model = tuned_logistic([*indexers, encoder, assembler])
    train = data.filter(~held_out(F.col("order_id")))
    test = data.filter(held_out(F.col("order_id")))
    scored = model.fit(train).transform(test)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    out = scored.select(
        "order_id",
        "product_id",
        F.col("label").cast("int").alias("late"),
        vector_to_array("probability")[1].alias("late_probability"),
        F.col("prediction").cast("int").alias("predicted_late"),
    )
    baseline = majority_baseline(train, test)
    return out, float(accuracy) if accuracy is not None else float("nan"), baseline


def segment_recommendations(lines: DataFrame, segments: DataFrame, k: int = 10) -> DataFrame:
    """Ten products per customer that most buyers of the customer's segment bought.

    Collaborative filtering through segments: products are ranked per
    segment by how many of its customers bought them (a table bounded by the
    catalogue per segment). A customer who bought b distinct products can
    lose at most b of the segment's top products to "already bought", so the
    exact top ``k`` lies within the segment's first b + k. Each customer
    therefore gets rank slots 1 .. b + k, joined to the ranking on (segment,
    rank), which keeps the work linear in the lines without any
    customer-by-product product.
    """
    bought = (
        lines.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )
    member = segments.select("customer_id", "segment")
    popularity = bought.join(member, "customer_id").groupBy("segment", "product_id").agg(
        F.count(F.lit(1)).alias("buyers")
    )
    sizes = member.groupBy("segment").agg(F.count(F.lit(1)).alias("_size"))
    # One row per product a segment bought: bounded by the catalogue.
    order = Window.partitionBy("segment").orderBy(F.col("buyers").desc(), "product_id")
    ranked = popularity.withColumn("rank", F.row_number().over(order)).join(sizes, "segment")
    counts = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_b"))
    slots = member.join(counts, "customer_id", "left").select(
        "customer_id",
        "segment",
        F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_b"), F.lit(0)).cast("int") + F.lit(k))).alias("rank"),
    )
    candidates = slots.join(ranked, ["segment", "rank"]).join(bought, ["customer_id", "product_id"], "left_anti")
    mine = Window.partitionBy("customer_id").orderBy("rank")
    top = candidates.withColumn("position", F.row_number().over(mine)).filter(F.col("position") <= k)
    return top.select(
        "customer_id",
        F.col("position").cast("int").alias("rank"),
        "product_id",
        (F.col("buyers") / F.col("_size")).cast("double").alias("score"),
        F.col("segment").cast("int").alias("segment"),
    )
