"""How likely free users are to subscribe soon, learnt from how others behaved before they did.

Time is cut at weekly moments, counted back from the newest event. A user's features at a moment come from the
weeks before it, and the label from the week after it. The model learns from all past moments, whose following week is
known, and scores the users of the newest moment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.common import listen_events
from starload.sources.tables import read_table

WEEK = 7 * 86_400_000
UPGRADED = "Submit Upgrade"
#: Pages whose visits are counted, in the last week and in all weeks looked at.
SIGNALS = (
    "NextSong", "Roll Advert", "Upgrade", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Error", "Settings", "Help",
    "Home", "Submit Downgrade",
)


def free_users_by_week(events: DataFrame, end: int, user: str = "user_id", weeks: int = 4) -> DataFrame:
    """``user``, ``moment``, ``features`` and ``upgraded`` for each user on the free level at each weekly moment before ``end``.

    ``moment`` n lies n weeks before ``end``. A user counts if an event of the ``weeks`` before the moment tells their level. ``upgraded`` is
    1 if an upgrade was submitted in the week after it; at moment 0 that week is unknown, and the label 0. Only sums for each user and
    moment are shuffled, so one very active user takes no longer.
    """
    week = F.floor((F.lit(end - 1) - F.col("ts")) / WEEK).cast("int")
    rows = events.where(F.col(user).isNotNull() & (F.col("ts") < end)).select(user, "ts", "page", "level", week.alias("week"))
    # An event belongs to the past of the moments up to its own week, and to the future of the next older one.
    seen = rows.withColumn("moment", F.explode(F.sequence(F.greatest(F.lit(0), F.col("week") - weeks + 1), F.col("week") + 1)))
    past, latest = F.col("moment") <= F.col("week"), F.col("moment") == F.col("week")

    def visits(page: str) -> list[Column]:
        return [F.log1p(F.count_if(when & F.col("page").eqNullSafe(page))) for when in (past, latest)]

    days = F.size(F.collect_set(F.when(past, F.floor(F.col("ts") / (WEEK // 7)))))
    idle = F.coalesce((F.lit(end) - F.max(F.when(past, F.col("ts")))) / WEEK - F.col("moment"), F.lit(0.0))
    counted = seen.groupBy(user, "moment").agg(
        F.array(*(count for page in SIGNALS for count in visits(page)), days.cast("double"), idle).alias("features"),
        F.max(F.when(past & F.col("level").isNotNull(), F.struct("ts", "level")))["level"].alias("level"),
        F.max((~past & F.col("page").eqNullSafe(UPGRADED)).cast("int")).alias("upgraded"),
    )
    return counted.where("level = 'free'").select(user, "moment", array_to_vector("features").alias("features"), "upgraded")


@dataclass(frozen=True)
class Propensity:
    """A fitted model, or a constant where the past shows only one outcome."""

    model: LogisticRegressionModel | None
    share: float

    def scores(self, rows: DataFrame) -> DataFrame:
        """The rows with a ``score`` from 0 to 1."""
        if self.model is None:
            return rows.withColumn("score", F.lit(self.share))
        found = self.model.transform(rows).withColumn("score", F.round(vector_to_array("probability")[1], 6))
        return found.select(*rows.columns, "score")


def fit_propensity(rows: DataFrame) -> Propensity:
    """Learn ``upgraded`` from ``features`` by logistic regression."""
    count, upgrades = rows.agg(F.count("*"), F.coalesce(F.sum("upgraded"), F.lit(0))).first()
    if upgrades in (0, count):
        return Propensity(None, upgrades / count if count else 0.0)
    learner = LogisticRegression(featuresCol="features", labelCol="upgraded", regParam=0.01, maxIter=50)
    return Propensity(learner.fit(rows), upgrades / count)


def upgrade_propensity_of(events: DataFrame, user: str = "user_id", end: int | None = None) -> DataFrame:
    """``user``, ``as_of`` and the ``score`` of a submitted upgrade within seven days, for each free user of the last four weeks.

    ``as_of`` is ``end``, or else the millisecond after the newest event. Later events are not used.
    """
    if end is None:
        end = (events.agg(F.max("ts")).first()[0] or 0) + 1
    rows = free_users_by_week(events, end, user)
    fitted = fit_propensity(rows.where("moment > 0"))
    return fitted.scores(rows.where("moment = 0")).select(user, F.lit(end).cast("long").alias("as_of"), "score")


def upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of each free listener to submit an upgrade within the next seven days."""
    return upgrade_propensity_of(listen_events(spark, folder))


def member_upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """The same for the accounts of ``member_events``."""
    return upgrade_propensity_of(read_table(spark, folder, "member_events"), "member_id")
