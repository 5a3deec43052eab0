"""How likely the next incident is to be a recordable one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast import config
from eventcast.functions.windows import by_unit, trailing_sum
from eventcast.operators import likelihood, linear
from eventcast.operators.cleaning import one_hot_name
from eventcast.operators.panel import count_values
from eventcast.plans import flow
from eventcast.sources.storage import materialize

EVENTS = [one_hot_name(config.EVENT, v) for v in config.EVENT_VALUES]
RECORDABLE = one_hot_name(config.CLASSIFICATION, "Recordable")
TIERS = [RECORDABLE, config.INCIDENT, one_hot_name(config.EVENT, "Near Miss")]


def severity_panel(reports: DataFrame) -> DataFrame:
    """Per unit and day: reports by event, recordable reports, and ``Recordable`` incidents."""
    recordable = (F.col(config.EVENT) == "Incident") & (F.col(config.CLASSIFICATION) == "Recordable")
    return reports.groupBy(config.UNIT, config.DAY).agg(
        *count_values(config.EVENT, config.EVENT_VALUES), *count_values(config.CLASSIFICATION, ["Recordable"]), F.count_if(recordable).alias("Recordable")
    )


def recordable_chances(panel: DataFrame, cutoff: date, rows: int = config.HORIZON) -> DataFrame:
    """Chance that an incident is recordable, for the panel rows after ``cutoff``.

    One logistic regression for all units, fitted on the incidents up to the cutoff. Its predictors
    are the shares of recordable reports, incidents and near misses among the reports of the
    unit's last ``rows`` panel rows. Without a unique finite maximum there are no rows.
    """
    w = by_unit(config.UNIT, config.DAY)
    sums = panel.withColumns({f"_{c}": trailing_sum(c, w, rows) for c in {*EVENTS, *TIERS}})
    total = sum((F.col(f"_{c}") for c in EVENTS), F.lit(0))
    shares = F.array(*[F.col(f"_{c}") / F.col("_total") for c in TIERS])
    ready = materialize(sums.withColumn("_total", total).where("_total > 0").withColumns({"features": shares, "model": F.lit(1)}))
    known = ready.where(F.col(config.DAY) <= F.lit(cutoff))
    coefs = likelihood.fit(known, ["model"], len(TIERS), "logistic", label="Recordable", trials=config.INCIDENT)
    later = ready.where(F.col(config.DAY) > F.lit(cutoff)).join(coefs, "model")
    chance = 1 / (1 + F.exp(-linear.predict("features", "coef")))
    return later.select(config.UNIT, config.DAY, config.INCIDENT, "Recordable", chance.alias("Probability"))


def recordable_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of a recordable incident per unit and day after the usual cutoff."""
    return recordable_chances(severity_panel(flow.kept(spark, base_dir, extra_columns=[config.CLASSIFICATION])), config.BACKTEST_CUTOFF)
