"""Predict the probability of a price break without using the position's reported price.

A logistic regression combines two groups of features: recent break rates by fund, instrument and
holding, and data quality flags on the month's quote. It is trained on the most recent months, using
break history from earlier months only, to match what is available at inference time.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnull,
    lag,
    lit,
    log,
    max_by,
    struct,
    when,
    xxhash64,
)

from fundtally.functions.columns import all_not_null
from fundtally.functions.dates import month_index, month_start
from fundtally.operators import reconciliation
from fundtally.operators.prices import INSTRUMENT_KEYS, is_quote
from fundtally.operators.skew import join_lookup
from fundtally.sources.file_system import Folder
from fundtally.workspace import checkpoint

# Grouping keys for each level at which historical break rates are computed.
_LEVELS = {
    "fund": ["fund"],
    "instrument": INSTRUMENT_KEYS,
    "holding": ["fund", *INSTRUMENT_KEYS],
}
# Exponential decay factor: each month's weight relative to the following month.
_MONTHLY_DECAY = 0.6
# Pseudo-count and prior rate used to smooth break rates.
_PRIOR_ROWS, _PRIOR_RATE = 0.3, 0.1


@dataclass(frozen=True)
class BreakModel:
    """A fitted logistic regression and the break history of each holding."""

    regression: LogisticRegressionModel
    record: DataFrame

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``probability`` to ``build_examples`` rows without using their prices or labels."""
        features = _with_break_rates(examples, self.record).withColumn(
            "features", _to_vector(_features())
        )
        scored = self.regression.transform(features)
        return scored.select(
            *examples.columns, vector_to_array("probability")[1].alias("probability")
        )

    def save(self, folder: Folder) -> None:
        self.record.write.parquet(f"{folder.path}/record")
        self.regression.save(f"{folder.path}/regression")

    @classmethod
    def load(cls, folder: Folder) -> "BreakModel":
        break_history = folder.spark.read.parquet(f"{folder.path}/record")
        return cls(
            LogisticRegressionModel.load(f"{folder.path}/regression"), break_history
        )


def build_examples(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ``label`` and quote quality flags for matched positions with a known outcome."""
    matched = reconciliation.join_month_prices(
        reconciliation.filter_reconcilable(positions), _flag_quotes(feed)
    )
    return matched.filter(all_not_null("price_diff")).select(
        "position_id",
        *_LEVELS["holding"],
        "datetime",
        (col("price_diff") != 0).cast("int").alias("label"),
        (col("ref_date") > col("datetime")).alias("quoted_later"),
        "corrected",
        "implausible",
        "unmoved",
    )


def train(examples: DataFrame, cutoff: date, fit_months: int = 3) -> BreakModel:
    """Train on the ``build_examples`` rows dated before ``cutoff``.

    The regression is fitted on the last ``fit_months`` months with data, capped at half of the
    available months, using break history from the preceding months. A single month is split in half
    by ID hash. The returned model's break history covers all examples before the cutoff.
    """
    past_examples = examples.filter(col("datetime") < cutoff)
    month = month_index("datetime")
    months = sorted(past_examples.agg(collect_set(month)).first()[0]) or [0]
    if num_fit_months := min(fit_months, len(months) // 2):
        is_train = month >= months[-num_fit_months]
    else:
        is_train = xxhash64("position_id") < 0
    prior_history = checkpoint(
        _build_break_history(
            past_examples.filter(~is_train), months[-num_fit_months - 1]
        )
    )
    train_df = _with_break_rates(past_examples.filter(is_train), prior_history)
    # Collapse identical examples into weighted rows so each training iteration scans less data.
    weighted_df = train_df.groupBy(
        "label", array(*_features()).alias("features")
    ).count()
    weighted_df = checkpoint(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    # Add an all-zero row per class so the fit is defined even if one or both classes are missing.
    zero_vector = _to_vector([lit(0.0) for _ in _features()])
    dummy_df = examples.sparkSession.range(0, 2, 1, 1).select("id", zero_vector, lit(1))
    lr = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4, maxIter=30)
    return BreakModel(
        lr.fit(weighted_df.union(dummy_df)),
        _build_break_history(past_examples, months[-1]),
    )


def _flag_quotes(feed: DataFrame) -> DataFrame:
    """Return month-end prices, flagging same-day conflicts and implausible or stale values."""
    price = col("ref_price")
    month_prices = (
        feed.filter(is_quote())
        .groupBy(*INSTRUMENT_KEYS, month_start("ref_date").alias("month_start"))
        .agg(
            F.max(struct("ref_date", price)).alias("last"),
            max_by(price, struct("ref_date", -price)).alias("lowest"),
        )
        .select(*INSTRUMENT_KEYS, "month_start", "last.*", "lowest")
    )
    prev_price = lag(price).over(
        Window.partitionBy(*INSTRUMENT_KEYS).orderBy("month_start")
    )
    flags = {
        "corrected": col("lowest") < price,
        "implausible": (price <= 0) | (log(price) - log(prev_price) > 1),
        "unmoved": price == prev_price,
    }
    return month_prices.withColumns(flags)


def _build_break_history(examples: DataFrame, last_month: int) -> DataFrame:
    """Compute exponentially decayed row and break counts per holding, as of ``last_month``."""
    weight = F.pow(lit(_MONTHLY_DECAY), last_month - month_index("datetime"))
    return examples.groupBy(_LEVELS["holding"]).agg(
        F.sum(weight).alias("rows"), F.sum(weight * col("label")).alias("breaks")
    )


def _with_break_rates(examples: DataFrame, break_history: DataFrame) -> DataFrame:
    rate = (F.sum("breaks") + _PRIOR_ROWS * _PRIOR_RATE) / (F.sum("rows") + _PRIOR_ROWS)
    for level, keys in _LEVELS.items():
        rates = break_history.groupBy(keys).agg(rate.alias(f"{level}_rate"))
        examples = join_lookup(examples, rates, keys, "left")
    return examples


def _features() -> list[Column]:
    def log_odds(*rate_cols: str) -> Column:
        rate = coalesce(*rate_cols, lit(_PRIOR_RATE))
        return log(rate / (1 - rate))

    flags = map(col, ["quoted_later", "corrected", "implausible", "unmoved"])
    return [
        log_odds("fund_rate"),
        log_odds("instrument_rate"),
        log_odds("holding_rate", "fund_rate"),
        *[when(flag, 1.0).otherwise(0.0) for flag in (isnull("holding_rate"), *flags)],
    ]


def _to_vector(values: list[Column]) -> Column:
    return array_to_vector(array(*values))
