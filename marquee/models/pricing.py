"""Price elasticity of ticket demand."""

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    var_pop,
    weekday,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import safe_divide
from marquee.models.demand import run_week
from marquee.models.fitting import FeatureColumns, as_categories
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.sales import get_sold_tickets
from marquee.storage.scratch import materialize

CONTROLS = ("movie", "room", "weekday", "hour", "run_week")
# Minimal ridge penalty that keeps the regression solvable with collinear one-hot columns.
RIDGE = 1e-8
# Treat a log price variance this small as zero: it is an artefact of the penalty and rounding.
VARIANCE_EPSILON = 1e-8
# Half-width of a 95% interval, in standard errors.
Z_SCORE_95 = 1.96


def ticket_price_elasticity(
    spark: SparkSession, source: SourceLike, spread_between_cinemas: float = 0.3
) -> DataFrame:
    """Estimate each cinema's percentage change in attendance for a 1% price increase.

    Each show's log price and log attendance are residualized on fixed effects for movie, room,
    weekday, hour and week of the run. The residual slope is noisy for a single cinema, so
    ``elasticity`` shrinks it toward ``chain_elasticity``, with ``spread_between_cinemas`` as the
    prior standard deviation between cinemas. ``low`` and ``high`` bound its 95% interval.

    ``status`` is "significant" if the interval excludes 0, otherwise "inconclusive". Estimates are
    null only if the chain-wide slope cannot be estimated: "too_few_shows" to fit the controls,
    "no_price_variation" after controlling for them, or "only_fare_mix".

    A show's price is the geometric mean over its paid seats. Unlike the median, it does not depend
    on the number sold, which would create a spurious slope. Random fare mix still adds measurement
    error, so slopes are corrected for attenuation by dividing by ``price_reliability``, the share
    of price variance that is not noise. The estimates are not causal: shows with no sales have no
    price and are excluded, and sell-outs censor demand, both of which bias the estimates toward 0.
    """
    shows = materialize(
        _aggregate_show_sales(open_source(spark, source)), "priced-shows"
    )
    shows, dof_fraction = _residualize(shows)
    cinema_stats = materialize(_sums_of_squares(shows), "price-moments")

    failure_reason = col("chain.obstacle")
    reliability = when(failure_reason.isNull(), col("chain.reliability"))
    cinema_slope = safe_divide("xy", "xx") / reliability
    chain_slope = col("chain.slope") / reliability
    cinema_variance, chain_variance = (
        safe_divide("chain.noise", xx) / reliability**2 for xx in ("xx", "chain.xx")
    )
    prior_variance = lit(spread_between_cinemas**2)
    shrinkage = coalesce(
        safe_divide(cinema_variance, cinema_variance + prior_variance), lit(1.0)
    )
    elasticity = shrinkage * chain_slope + (1 - shrinkage) * coalesce(
        cinema_slope, chain_slope
    )
    margin = Z_SCORE_95 * sqrt(
        shrinkage * prior_variance + shrinkage**2 * chain_variance
    )
    significance = when(F.abs(elasticity) > margin, "significant").otherwise(
        "inconclusive"
    )
    return cinema_stats.withColumn(
        "chain", _fit_pooled_model(cinema_stats, dof_fraction)
    ).select(
        "cinema_id",
        elasticity.alias("elasticity"),
        (elasticity - margin).alias("low"),
        (elasticity + margin).alias("high"),
        coalesce(failure_reason, significance).alias("status"),
        "showtime_count",
        "ticket_count",
        "mean_price",
        chain_slope.alias("chain_elasticity"),
        sqrt(chain_variance).alias("chain_standard_error"),
        reliability.alias("price_reliability"),
    )


def _aggregate_show_sales(source: Source) -> DataFrame:
    controls = [
        col("movie_id"),
        col("room_id"),
        weekday("start_time"),
        hour("start_time"),
        run_week(),
    ]
    return (
        get_sold_tickets(source, "seat", "start_time", "release_date")
        .where(all_not_null("seat") & (col("price") > 0))
        .groupBy(
            "showtime_id",
            "cinema_id",
            "movie_id",
            "room_id",
            "start_time",
            "release_date",
        )
        .agg(
            count("*").alias("tickets"),
            log(count("*")).alias("log_tickets"),
            F.sum("price").alias("revenue"),
            avg(log("price")).alias("log_price"),
            (var_pop(log("price")) * count("*")).alias("fare_scatter"),
        )
        .withColumns(as_categories(dict(zip(CONTROLS, controls, strict=True))))
    )


def _residualize(shows: DataFrame) -> tuple[DataFrame, float]:
    """Return shows with residualized log columns, and the residual degrees of freedom per show."""
    show_count = shows.count()
    if show_count == 0:
        return shows, 0.0
    targets = ("log_price", "log_tickets")
    regressions = [
        LinearRegression(labelCol=name, predictionCol=f"usual_{name}", regParam=RIDGE)
        for name in targets
    ]
    model = Pipeline(stages=[*FeatureColumns(CONTROLS).encoders(), *regressions]).fit(
        shows
    )
    num_params = model.stages[-1].numFeatures - len(CONTROLS) + 1
    residuals = {name: col(name) - col(f"usual_{name}") for name in targets}
    return model.transform(shows).withColumns(residuals), max(
        0.0, 1 - num_params / show_count
    )


def _sums_of_squares(shows: DataFrame) -> DataFrame:
    x, y = col("log_price"), col("log_tickets")
    has_variance = var_pop(x) > VARIANCE_EPSILON
    fare_variance = safe_divide(F.sum("fare_scatter"), F.sum("tickets") - count("*"))
    return shows.groupBy("cinema_id").agg(
        count("*").alias("showtime_count"),
        F.sum("tickets").alias("ticket_count"),
        safe_divide(F.sum("revenue"), F.sum("tickets")).alias("mean_price"),
        when(has_variance, regr_sxx(y, x)).alias("xx"),
        when(has_variance, regr_sxy(y, x)).alias("xy"),
        regr_syy(y, x).alias("yy"),
        when(has_variance, fare_variance * F.sum(1 / col("tickets"))).alias(
            "xx_by_chance"
        ),
    )


def _fit_pooled_model(cinema_stats: DataFrame, dof_fraction: float) -> Column:
    """Return the chain-wide regression as a struct-valued scalar subquery.

    Its fields are the uncorrected ``slope``, the residual variance (``noise``), the price
    ``reliability`` and the failure reason, if any (``obstacle``).
    """
    attenuated_slope = safe_divide(F.sum("xy"), F.sum("xx"))
    fare_mix_ss = coalesce(F.sum("xx_by_chance"), lit(0.0)) * dof_fraction
    reliability = 1 - safe_divide(fare_mix_ss, F.sum("xx"))
    residual_ss = greatest(F.sum("yy") - attenuated_slope * F.sum("xy"), lit(0.0))
    residual_dof = F.sum("showtime_count") * dof_fraction - 1
    failure_reason = (
        when(residual_dof <= 0, "too_few_shows")
        .when(reliability.isNull(), "no_price_variation")
        .when(reliability <= 0, "only_fare_mix")
    )
    pooled_fit = struct(
        failure_reason.alias("obstacle"),
        attenuated_slope.alias("slope"),
        when(residual_dof > 0, residual_ss / residual_dof).alias("noise"),
        reliability.alias("reliability"),
        F.sum("xx").alias("xx"),
    )
    return cinema_stats.agg(pooled_fit).scalar()
