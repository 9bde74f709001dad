"""Fault models: repair duration regression, type classification and count forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.calendar import MICROS_PER_HOUR, to_micros
from hydrostar.functions.text import normalize_text
from hydrostar.learning.evaluation import DEFAULT_CUTOFF, report_quality
from hydrostar.operators.joins import SaltSpec, lookup, union_all
from hydrostar.plans.transform import FAULT_DAY
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Store, Target, open_store

# Prior pseudo-count per feature: an effect estimated from this many faults is shrunk by half.
EFFECT_PRIOR_FAULTS = {"kind": 1, "place": 20}
REPAIR_MODEL = TableSpec(
    "repair_hours_model", {"trait": "string", "value": "string", "effect": "double"}
)
# Jelinek-Mercer smoothing: weight of the per-class word distribution versus the corpus-wide one.
TYPE_SHARE = 0.9
# Weights are quantized to integer multiples of this, so their sum is independent of row order.
WEIGHT_UNIT = 1e-6
# The citywide rate uses all past faults, with weights that decay with this half-life.
RATE_HALF_LIFE_DAYS = 730


def predict_repair_hours(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the duration of each fault on or after the cutoff from its type and district.

    The model is trained on faults repaired before the cutoff. The stored metrics compare its
    median absolute error against a baseline that always predicts the median training duration.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    hours = (to_micros("ended_at") - to_micros("started_at")) / MICROS_PER_HOUR
    faults = lookup(
        tables["fault"], tables["neighborhood"], "neighborhood_id", "left"
    ).withColumns(
        {
            "actual_hours": hours,
            "kind": normalize_text("coalesce(fault_type, '')"),
            "place": F.expr("coalesce(district, '')"),
        }
    )
    train_df = faults.filter("ended_at > started_at").filter(
        F.expr("date(ended_at)") < cutoff
    )
    median_hours = _fit_repair_hours(train_df, store)
    scored = _score_repair_hours(faults.filter(F.expr(FAULT_DAY) >= cutoff), store)
    metrics = scored.filter("actual_hours > 0").selectExpr(
        "count(*) as scored_rows",
        "percentile_approx(abs(predicted_hours - actual_hours), 0.5) as model",
        f"percentile_approx(abs({median_hours}d - actual_hours), 0.5) as baseline",
    )
    report_quality(store, "repair_hours", "approximate median absolute error", metrics)
    return scored.select("fault_id", "actual_hours", "predicted_hours")


def _add_feature_effect(faults: DataFrame, effects: DataFrame, trait: str) -> DataFrame:
    """Add a feature's effect to ``log_hours``. Values unseen in training contribute 0."""
    coefs = effects.filter(f"trait = '{trait}'").selectExpr(
        f"value as {trait}", "effect"
    )
    joined = lookup(faults, coefs, trait, "left", salt=SaltSpec(faults, "fault_id"))
    return joined.withColumn(
        "log_hours", F.expr("log_hours + coalesce(effect, 0)")
    ).drop("effect")


def _fit_repair_hours(train_df: DataFrame, store: Store) -> float:
    """Fit and store a stagewise additive model of log duration. Return the median duration."""
    intercept, median = train_df.selectExpr(
        "coalesce(avg(ln(actual_hours)), 0)",
        "coalesce(percentile_approx(actual_hours, 0.5), 1)",
    ).first()
    terms = [
        store.spark.sql(f"select 'base' as trait, '' as value, {intercept}d as effect")
    ]
    fitted = train_df.withColumn("log_hours", F.lit(intercept))
    with scratch_scope(store.spark):
        for feature, prior in EFFECT_PRIOR_FAULTS.items():
            effect = F.expr(
                f"sum(ln(actual_hours) - log_hours) / (count(*) + {prior}) as effect"
            )
            grouped = fitted.groupBy(
                F.lit(feature).alias("trait"), F.col(feature).alias("value")
            )
            terms.append(materialize(grouped.agg(effect)))
            fitted = _add_feature_effect(fitted, terms[-1], feature)
        store[REPAIR_MODEL].replace(union_all(terms))
    return median


def _score_repair_hours(faults: DataFrame, store: Store) -> DataFrame:
    effects = store[REPAIR_MODEL].read()
    intercept = effects.filter("trait = 'base'").select("effect").scalar()
    scored = faults.withColumn("log_hours", intercept)
    for feature in EFFECT_PRIOR_FAULTS:
        scored = _add_feature_effect(scored, effects, feature)
    return scored.withColumn("predicted_hours", F.exp("log_hours"))


def classify_fault_type(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Classify unlabeled faults and those on or after the cutoff from their full descriptions.

    Trains Naive Bayes on labeled faults before the cutoff. Labels that differ only in case, spaces
    or accents form one class, which is predicted using its most frequent spelling. The model is
    stored as two tables, so it scales to any number of classes and words. The stored metrics
    compare its accuracy against a majority-class baseline.
    """
    fault = open_inputs(spark, source)["fault"]
    store = open_store(spark, target)
    words = F.regexp_extract_all(
        normalize_text("coalesce(description, '')"), F.lit(r"\p{L}+"), 0
    )
    faults = fault.withColumns({"words": words, "kind": normalize_text("fault_type")})
    is_training = F.isnotnull("fault_type") & (F.expr(FAULT_DAY) < cutoff)
    train_df = faults.filter(is_training)
    inference_df = faults.filter(~is_training)
    classes = store.publish("fault_type_class", _compute_class_priors(train_df))
    weights = store.publish("fault_type_word", _word_weights(train_df, classes))
    # A class with no matching words scores only its prior, so it cannot beat the majority class.
    majority_class = classes.selectExpr(
        "max(struct(prior as score, predicted_type))"
    ).scalar()
    tokens = inference_df.select("fault_id", F.explode("words").alias("word"))
    predictions = (
        lookup(tokens, weights, "word", salt=SaltSpec(tokens, "fault_id"))
        .groupBy("fault_id", "predicted_type", "prior")
        .agg(F.expr("sum(weight) + prior as score"))
        .groupBy("fault_id")
        .agg(F.expr("max(struct(score, predicted_type)) as guess"))
    )
    top_class = F.greatest("guess", majority_class)["predicted_type"].alias(
        "predicted_type"
    )
    scored = inference_df.join(predictions, "fault_id", "left").select(
        "fault_id", "fault_type", top_class
    )
    published = store.publish("fault_type", scored)
    accuracy = published.withColumn("commonest", majority_class).selectExpr(
        "count(fault_type) as scored_rows",
        "avg(int(predicted_type = fault_type)) as model",
        "avg(int(commonest.predicted_type = fault_type)) as baseline",
    )
    report_quality(
        store, "fault_type", "accuracy", accuracy, f"{store.path}/fault_type_word"
    )
    return published


def _compute_class_priors(train_df: DataFrame) -> DataFrame:
    """Compute each class's most frequent spelling, fault count and unnormalized log prior."""
    return (
        train_df.groupBy("kind", "fault_type")
        .count()
        .groupBy("kind")
        .agg(
            F.expr("max(struct(count, fault_type)).fault_type as predicted_type"),
            F.expr("sum(count) as training_faults"),
            F.expr(f"bigint(ln(sum(count)) / {WEIGHT_UNIT}d) as prior"),
        )
    )


def _word_weights(train_df: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood ratio for a class containing it versus one without it."""
    tokens = train_df.select("kind", F.explode("words").alias("word"))
    term_counts = materialize(tokens.groupBy("kind", "word").count())
    word_totals = materialize(
        term_counts.groupBy("word").agg(F.sum("count").alias("of_word"))
    )
    class_totals = term_counts.groupBy("kind").agg(F.sum("count").alias("of_kind"))
    class_stats = materialize(class_totals.join(classes, "kind"))
    joined = lookup(
        term_counts, word_totals, "word", salt=SaltSpec(term_counts, "kind")
    )
    joined = lookup(joined, class_stats, "kind", salt=SaltSpec(term_counts, "word"))
    lift = f"{TYPE_SHARE / (1 - TYPE_SHARE)}d * (count / of_kind) / (of_word / of_all)"
    return joined.withColumn(
        "of_all", class_stats.selectExpr("sum(of_kind)").scalar()
    ).selectExpr(
        "word",
        "predicted_type",
        "prior",
        f"bigint(log1p({lift}) / {WEIGHT_UNIT}d) as weight",
    )


def forecast_neighborhood_faults(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = DEFAULT_CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Forecast each neighborhood's fault count for the months starting at the cutoff.

    A Poisson-gamma model shrinks each neighborhood's historical count towards a prior based on its
    subscriber count, with less shrinkage when overdispersion is high. The stored metrics compare
    squared error against a baseline that predicts the same count for every neighborhood.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    start = f"date'{cutoff.isoformat()}'"
    end = f"add_months({start}, {months})"
    decay = 0.5 ** (1 / RATE_HALF_LIFE_DAYS)
    weight = f"if(day < {start}, pow({decay}d, datediff({start}, day) - 1), 0)"
    faults = tables["fault"].selectExpr("neighborhood_id", f"{FAULT_DAY} as day")
    subscribers = tables["subscriber"].select("neighborhood_id", "subscribed_on")
    counts = (
        union_all([tables["neighborhood"], faults, subscribers])
        .groupBy("neighborhood_id")
        .agg(
            F.expr("count(district) > 0 as is_known"),
            F.expr(f"count_if(subscribed_on < {start}) as size"),
            F.expr(f"count_if(day < {start}) as past_faults"),
            F.expr(f"sum({weight}) as weighted_faults"),
            F.expr(f"min(day) filter (where day < {start}) as first_day"),
            F.expr(f"count_if(day >= {start} and day < {end}) as actual_faults"),
        )
        .filter("is_known")
    )
    weighted_days = (
        f"(1 - pow({decay}d, datediff({start}, min(first_day)))) / {1 - decay}d"
    )
    total_sql = f"sum(weighted_faults) * datediff({end}, {start}) / ({weighted_days})"
    with scratch_scope(spark):
        published = store.publish(
            "fault_forecast", _allocate_fault_forecast(materialize(counts), total_sql)
        )
    metrics = published.selectExpr(
        "count(*) as scored_rows",
        "sum(pow(expected_faults - actual_faults, 2)) as model",
        "var_pop(actual_faults) * count(*) as baseline",
    )
    report_quality(store, "fault_forecast", "summed squared error", metrics)
    return published


def _allocate_fault_forecast(counts: DataFrame, total_sql: str) -> DataFrame:
    """Allocate the citywide forecast, given by the aggregate ``total_sql``, to neighborhoods."""
    stats = counts.selectExpr(
        f"try_divide({total_sql}, sum(past_faults)) as coming_per_past",
        "avg(past_faults) as mean",
        "var_pop(past_faults) as variance",
        "avg(size) as mean_size",
        "var_pop(size) as size_variance",
        "regr_slope(past_faults, size) as slope",
    )
    city = stats.fillna(0).first()
    # The prior is a line through the citywide mean, with non-negative slope and intercept.
    slope = min(max(city.slope, 0), city.mean / city.mean_size) if city.mean_size else 0
    prior = f"greatest({city.mean}d + {slope}d * (size - {city.mean_size}d), 0)"
    # Estimate overdispersion from the variance not explained by subscriber count or Poisson noise.
    explained_var = slope**2 * city.size_variance
    excess_var = max(city.variance - explained_var - city.mean, 0)
    dispersion = excess_var / (city.mean**2 + explained_var) if excess_var else 0
    posterior = (
        f"{prior} * (1 + {dispersion}d * past_faults) / (1 + {dispersion}d * {prior})"
    )
    expected = f"{city.coming_per_past}d * {posterior} as expected_faults"
    return counts.selectExpr(
        "neighborhood_id", "past_faults", "actual_faults", expected
    )
