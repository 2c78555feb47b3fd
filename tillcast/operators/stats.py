"""Statistical summaries: two-sample effect tests, correlations, box-plot figures, exact and
approximate quantiles, the gap-filled network series and its weekly decomposition, and the
per store-article seasonality test.

Group statistics are computed from partial aggregates (counts, sums, variances, value
counts), never by gathering a group's rows: a hot group is reduced map-side like any other.
Exact quantiles use Spark's ``percentile``, whose buffer holds one count per distinct value,
so memory is bounded by the number of distinct (integer) measures, not by rows.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import holiday_flag
from tillcast.functions.stats import chi_square_upper_udf, t_two_sided_udf


def two_sample_test(df: DataFrame, group_a: Column, value: str = "sales") -> DataFrame:
    """Welch two-sample test of ``value`` between rows where ``group_a`` holds and the rest.

    Returns mean_a, mean_b, pct_diff, t_statistic, p_value (two-sided, Welch–Satterthwaite
    degrees of freedom), cohens_d (pooled sample variance) and significant (p < 0.05).
    """
    a = F.when(group_a, F.col(value))
    b = F.when(~group_a, F.col(value))
    agg = df.agg(
        F.count(a).alias("na"), F.avg(a).alias("ma"), F.var_samp(a).alias("va"),
        F.count(b).alias("nb"), F.avg(b).alias("mb"), F.var_samp(b).alias("vb"),
    )
    ok = (F.col("na") >= 2) & (F.col("nb") >= 2)
    se2 = F.col("va") / F.col("na") + F.col("vb") / F.col("nb")
    t = F.when(ok, F.try_divide(F.col("ma") - F.col("mb"), F.sqrt(se2)))
    dof = F.when(
        ok,
        F.try_divide(
            se2 * se2,
            F.pow(F.col("va") / F.col("na"), 2) / (F.col("na") - 1) + F.pow(F.col("vb") / F.col("nb"), 2) / (F.col("nb") - 1),
        ),
    )
    pooled = F.sqrt(((F.col("na") - 1) * F.col("va") + (F.col("nb") - 1) * F.col("vb")) / (F.col("na") + F.col("nb") - 2))
    d = F.when(ok, F.try_divide(F.col("ma") - F.col("mb"), pooled))
    pct = F.try_divide(F.col("ma") - F.col("mb"), F.col("mb")) * 100
    out = agg.select(
        F.col("ma").alias("mean_a"), F.col("mb").alias("mean_b"), pct.alias("pct_diff"),
        t.alias("t_statistic"), dof.alias("dof"), d.alias("cohens_d"),
    )
    p = t_two_sided_udf(F.col("t_statistic"), F.col("dof"))
    return out.select("mean_a", "mean_b", "pct_diff", "t_statistic", p.alias("p_value"), "cohens_d").withColumn(
        "significant", F.coalesce(F.col("p_value") < 0.05, F.lit(False))
    )


def label_codes(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Per column, the 0-based position of the row's value among the sorted distinct non-null
    values of that column in ``df`` (-1 for null). All sorted value lists come from one scalar
    subquery (a single small aggregate, bounded by the number of distinct labels)."""
    lists = df.select(F.struct(*[F.array_sort(F.collect_set(c)).alias(c) for c in columns])).scalar()
    return {
        c: F.when(F.col(c).isNull(), F.lit(-1)).otherwise(F.array_position(lists[c], F.col(c)) - 1).cast("int")
        for c in columns
    }


def correlation_matrix(df: DataFrame, measures: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``measures`` over pairwise-complete rows."""
    pairs = [(x, y) for i, x in enumerate(measures) for y in measures[i:]]
    agg = df.agg(*[F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"{x}|{y}") for x, y in pairs])
    entries = []
    for x, y in pairs:
        c = F.col(f"`{x}|{y}`")
        value = F.when(~F.isnan(c), c)
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), value.alias("corr")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), value.alias("corr")))
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.x", "e.y", "e.corr")


def box_summary(df: DataFrame, group: str, value: str = "sales") -> DataFrame:
    """Quartiles (linear interpolation) and whiskers at the most extreme values within 1.5 IQR."""
    q = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    ).select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fences = q.select(
        group, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    joined = df.select(group, value).join(F.broadcast(fences), group)
    whiskers = joined.groupBy(group).agg(
        F.min(F.when(F.col(value) >= F.col("lo"), F.col(value))).alias("whisker_low"),
        F.max(F.when(F.col(value) <= F.col("hi"), F.col(value))).alias("whisker_high"),
    )
    return fences.join(whiskers, group).select(group, "n", "q1", "median", "q3", "whisker_low", "whisker_high")


def approx_quantiles(df: DataFrame, group: str, value: str, probs: list[float], names: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error at most n / accuracy) and the exact count."""
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"),
    )
    return agg.select(group, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def gap_filled_series(daily: DataFrame, day: str = "sale_date", value: str = "total_sales") -> DataFrame:
    """Dense daily series from the first to the last day, gaps filled by straight lines.

    The input is already one row per day (an aggregate), so the ordered window runs over
    at most one row per calendar day.
    """
    bounds = daily.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    known = daily.select(F.col(day).alias("day"), F.col(value).cast("double").alias("v"))
    g = grid.join(known, "day", "left").withColumn("pos", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w = Window.orderBy("pos")
    known_pos = F.when(F.col("v").isNotNull(), F.col("pos"))
    prev_v = F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    prev_p = F.last(known_pos, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    next_v = F.first("v", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    next_p = F.first(known_pos, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    filled = F.when(
        F.col("v").isNotNull(), F.col("v")
    ).otherwise(prev_v + (next_v - prev_v) * (F.col("pos") - prev_p) / (next_p - prev_p))
    return g.select("day", filled.alias("total_sales"), F.col("v").isNull().alias("is_filled"))


def weekly_decomposition(series: DataFrame, period: int = 7) -> DataFrame:
    """Additive decomposition of a dense daily series (day, observed) with a centred moving
    average trend, period means of the detrended values as the seasonal part, and residuals."""
    half = period // 2
    w = Window.orderBy("day")
    base = series.select(
        "day",
        F.col("observed"),
        F.when(F.count("observed").over(w.rowsBetween(-half, half)) == period, F.avg("observed").over(w.rowsBetween(-half, half))).alias("trend"),
        (F.datediff("day", F.min("day").over(Window.partitionBy())) % period).alias("p"),
    )
    per_position = base.where(F.col("trend").isNotNull()).groupBy("p").agg(F.avg(F.col("observed") - F.col("trend")).alias("s"))
    centred = per_position.select("p", (F.col("s") - F.avg("s").over(Window.partitionBy())).alias("seasonal"))
    out = base.join(F.broadcast(centred), "p", "left")
    return out.select(
        "day", "observed", "trend", "seasonal", (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("residual")
    )


def kruskal_by_month(rows: DataFrame, keys: list[str], value: str = "units") -> DataFrame:
    """Kruskal–Wallis H across calendar months for every series identified by ``keys``.

    Ranks are average ranks with ties: midway between the first and the last place of equal values.
    Rows without a value or key don't count. One sort per series serves all ranks, and everything
    after it is summed per month, so rows already clustered by ``keys`` aren't shuffled again.
    """
    by_value = Window.partitionBy(*keys).orderBy("v")
    first, last = F.rank().over(by_value), F.count(F.lit(1)).over(by_value)
    ranks = rows.na.drop(subset=[*keys, value]).select(*keys, F.month("sale_date").alias("month"), F.col(value).alias("v")).select(
        "*", ((first + last) / 2.0).alias("rank"), (last - first + 1).cast("double").alias("t")
    )
    # The t rows of a value add t * t - 1 each: the tie correction's sum of t ** 3 - t over all values.
    per_month = ranks.groupBy(*keys, "month").agg(
        F.sum("rank").alias("r"), F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"),
        F.sum(F.col("t") * F.col("t") - 1).alias("tie_sum"), F.min("v").alias("least"), F.max("v").alias("most"),
    )
    per_series = per_month.groupBy(*keys).agg(
        F.sum("n").alias("N"),
        F.sum("tie_sum").alias("tie_sum"),
        (F.min("least") < F.max("most")).alias("differs"),
        F.sum(F.col("r") * F.col("r") / F.col("n")).alias("s"),
        F.count(F.lit(1)).alias("groups"),
        F.max_by("month", F.struct(F.col("total") / F.col("n"), -F.col("month"))).alias("peak_month"),
        F.min_by("month", F.struct(F.col("total") / F.col("n"), F.col("month"))).alias("trough_month"),
        F.max(F.col("total") / F.col("n")).alias("hi"),
        F.min(F.col("total") / F.col("n")).alias("lo"),
        F.avg(F.col("total") / F.col("n")).alias("mean_of_means"),
    )
    n = F.col("N").cast("double")
    h = (12.0 / (n * (n + 1)) * F.col("s") - 3 * (n + 1)) / (1 - F.col("tie_sum") / (n * n * n - n))
    valid = (F.col("groups") >= 2) & F.col("differs")
    stat = F.when(valid, h)
    out = per_series.select(
        *keys, stat.alias("kruskal_stat"), F.when(valid, F.col("groups") - 1).alias("dof"),
        F.col("peak_month").cast("int").alias("peak_month"), F.col("trough_month").cast("int").alias("trough_month"),
        (F.try_divide(F.col("hi") - F.col("lo"), F.col("mean_of_means")) * 100).alias("seasonal_swing_pct"),
    )
    p = chi_square_upper_udf(F.col("kruskal_stat"), F.col("dof").cast("double"))
    return out.select(
        *keys, "kruskal_stat", p.alias("p_value"), "peak_month", "trough_month", "seasonal_swing_pct"
    ).select(
        *keys, "kruskal_stat", "p_value", F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("is_seasonal"),
        "peak_month", "trough_month", "seasonal_swing_pct",
    )


def monthly_profile(rows: DataFrame, keys: list[str], value: str = "units") -> DataFrame:
    """Mean of non-null values per calendar month for every series, all twelve months listed."""
    per_month = rows.groupBy(*keys, F.month("sale_date").alias("month")).agg(
        F.avg(value).alias("avg_units"), F.count(value).alias("rows")
    )
    series = rows.select(*keys).distinct().select(*keys, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return series.join(per_month, [*keys, "month"], "left").select(
        *keys, F.col("month").cast("int").alias("month"), "avg_units", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def _order_statistic(values: DataFrame, rank: int, n: int, limit: int) -> float:
    """The value at ``rank`` (from 0) among the ``n`` rows of ``v``.

    Approximate percentiles narrow the range around it until ``limit`` rows are left to sort."""
    v = F.col("v")
    while n > limit:
        around = [F.lit(min(1.0, max(0.0, rank / n + d))) for d in (-2.0 / limit, 2.0 / limit)]
        low, high = values.agg(F.percentile_approx("v", F.array(*around), limit).alias("q")).first()["q"]
        below, to_low, below_high, to_high = values.agg(*[F.count_if(c) for c in (v < low, v <= low, v < high, v <= high)]).first()
        if below <= rank < to_low:
            return low
        if below_high <= rank < to_high:
            return high
        if rank < below:
            values, n = values.where(v < low), below
        elif rank < below_high:
            values, rank, n = values.where((v > low) & (v < high)), rank - to_low, below_high - to_low
        else:
            values, rank, n = values.where(v > high), rank - to_high, n - to_high
    return sorted(row["v"] for row in values.collect())[rank]


def exact_quantiles(df: DataFrame, column: str, probs: list[float], limit: int = 10_000) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics, computed exactly.

    At most ``limit`` values are gathered at a time, however many rows there are. Null and NaN
    are ignored; without other values every quantile is None."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return [None for _ in probs]
    places = [p * (n - 1) for p in probs]
    ranks = {r for k in places for r in (math.floor(k), math.ceil(k))}
    at = {r: _order_statistic(values, r, n, limit) for r in sorted(ranks)}
    return [at[math.floor(k)] + (at[math.ceil(k)] - at[math.floor(k)]) * (k - math.floor(k)) for k in places]


def seasonality_verdict(tests: DataFrame) -> DataFrame:
    """A sentence per series from the seasonality test: seasonal with its swing between the
    peak and trough months, or not clearly seasonal."""
    def month_name(c: Column) -> Column:
        return F.date_format(F.make_date(F.lit(2000), c, F.lit(1)), "MMM")

    def p_value(pattern: str) -> Column:
        return F.concat(F.lit(" (p = "), F.format_string(pattern, F.col("p_value")), F.lit(")"))

    swing = F.format_string("%.0f", F.bround("seasonal_swing_pct", 0))
    seasonal = F.concat(
        F.lit("Sales depend on the month"), p_value("%.2g"), F.lit(": highest in "), month_name(F.col("peak_month")),
        F.lit(", lowest in "), month_name(F.col("trough_month")), F.lit(", "), swing, F.lit("% apart."),
    )
    flat = F.when(F.col("p_value").isNull(), F.lit("Too few sales to tell whether they depend on the month.")).otherwise(
        F.concat(F.lit("No dependence of sales on the month found"), p_value("%.3f"), F.lit("."))
    )
    return tests.select("store_id", "item_id", "is_seasonal", F.when(F.col("is_seasonal"), seasonal).otherwise(flat).alias("verdict"))
