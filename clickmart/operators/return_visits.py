"""How likely visitors are to come back: a logistic regression on their active dates.

The model learns from the past of the past. At a few earlier cutoffs it is known who came back in
the weeks that followed, and features are computed from the dates before each of them, exactly as
they are computed at the cutoff to be scored. No later date is ever used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Older dates count as this many days ago; device clocks can be far off.
OLDEST_DAYS = 90
#: How often a visitor came, how recently and for how long, as SQL over ``ago``, the days between
#: their active dates and the cutoff.
FEATURES = {
    "days_since_last": "array_min(ago)",
    "log_days_since_last": "ln(array_min(ago))",
    "log_days_since_first": "ln(array_max(ago))",
    "log_active_days": "ln(size(ago))",
    "log_active_last_two_weeks": "ln(1 + size(filter(ago, d -> d <= 14)))",
}


def _came_back(cutoff: str, days: int) -> str:
    return f"exists(dates, d -> datediff(d, {cutoff}) >= 0 AND datediff(d, {cutoff}) < {days})"


def visitor_features(users: DataFrame, cutoff: str) -> DataFrame:
    """The features at the date ``cutoff`` (SQL) of ``users`` (with their active ``dates``) who had
    been there before it."""
    ago = f"transform(filter(dates, d -> d < {cutoff}), d -> least(datediff({cutoff}, d), {OLDEST_DAYS}))"
    seen = users.withColumn("ago", F.expr(ago)).where("size(ago) > 0")
    return seen.selectExpr("*", *[f"cast({sql} AS double) AS {name}" for name, sql in FEATURES.items()])


def learn_returns(users: DataFrame, cutoff: str, days: int = 28, steps: Sequence[int] = (0, 7, 14)) -> DataFrame:
    """The model (feature, weight) of coming back within ``days``, learned from dates before
    ``cutoff`` (YYYY-MM-DD). It is fitted to as many earlier cutoffs as ``steps``, the last one
    ``days`` before. With nobody to learn from all weights are 0, so that every score is 0.5.
    """
    spark: SparkSession = users.sparkSession
    earlier = F.array(*[F.date_sub(F.lit(cutoff).cast("date"), days + step) for step in steps])
    past = visitor_features(users.select("dates", F.explode(earlier).alias("earlier")), "earlier")
    past = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        past.withColumn("label", F.expr(_came_back("earlier", days)).cast("double"))).select("features", "label")
    weights = [0.0] * (len(FEATURES) + 1)
    if not past.isEmpty():
        model = LogisticRegression(regParam=1e-4).fit(past)
        weights = [*map(float, model.coefficients), float(model.intercept)]
    return spark.createDataFrame(list(zip([*FEATURES, "intercept"], weights)), "feature string, weight double")


def score_returns(users: DataFrame, model: DataFrame, cutoff: str, days: int = 28) -> DataFrame:
    """The score from 0 to 1 of every user seen before ``cutoff``, and whether they ``returned``
    within ``days``, as far as their dates tell."""
    weights = {r.feature: r.weight for r in model.collect()}  # one row per feature
    terms: list[Column] = [F.col(name) * F.lit(weights[name]) for name in FEATURES]
    logit = sum(terms, F.lit(weights["intercept"]))
    date = f"DATE '{cutoff}'"
    return visitor_features(users, date).select("analysis_id", (1 / (1 + F.exp(-logit))).alias("score"),
                                                F.expr(_came_back(date, days)).cast("int").alias("returned"))
