"""The chance that a shown ad is clicked, learned from past days of the log.

A logistic regression on what is known when an ad is chosen: the slot, the device, the app and
the ad. Each value has a weight of its own, in one of a fixed number of hashed places, and a
penalty that counts like a few events keeps rare values near the average. Equal
events are counted before the regression reads them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.daily_log import UNKNOWN_DAY, day_sql
from adlens.operators.measures import MEASURE_CONDITIONS
from adlens.sources.working import materialize

FEATURES = ["adspacetype", "client", "networkmannername", "appid", "advertisersid", "adplatformproviderid",
            "devicetype", "provincename"]
PLACES = 1 << 18
# The weight of the assumption that a value makes no difference: 1 / variance of its log odds.
PENALTY = 10.0


def shown_ads(log: DataFrame) -> DataFrame:
    """Impressions and clicks as ``(sessionid, day, clicked, ...)`` with the :data:`FEATURES` as
    text; NULL is a value of its own. Repeats are kept."""
    shown, clicked = MEASURE_CONDITIONS["showNumber"], MEASURE_CONDITIONS["clickNumber"]
    texts = [f"coalesce(concat('=', {c}), 'none') AS {c}" for c in FEATURES]
    return log.where(f"({shown}) OR ({clicked})").selectExpr(
        "sessionid", f"{day_sql('requestdate')} AS day", f"CAST(coalesce({clicked}, false) AS BIGINT) AS clicked", *texts)


def learn_clicks(ads: DataFrame) -> PipelineModel | None:
    """A model of :func:`shown_ads`; None if there are none. If all of them or none were clicked,
    the model expects the same of every ad."""
    counts = materialize(ads.groupBy(*FEATURES, "clicked").agg(F.count("*").cast("double").alias("events")), "ad_counts")
    events = counts.agg(F.sum("events")).first()[0]
    if not events:
        return None
    return Pipeline(stages=[
        FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=PLACES),
        LogisticRegression(labelCol="clicked", weightCol="events", regParam=PENALTY / events, standardization=False),
    ]).fit(counts)


def score_clicks(ads: DataFrame, model: PipelineModel) -> DataFrame:
    """``(sessionid, clicked, score)``: the estimated chance, 0 to 1, that each ad is clicked."""
    return model.transform(ads).select("sessionid", "clicked", vector_to_array("probability")[1].alias("score"))


def latest_day(ads: DataFrame) -> str | None:
    """The last calendar day with impressions or clicks."""
    return ads.where(F.col("day") != UNKNOWN_DAY).agg(F.max("day")).first()[0]
