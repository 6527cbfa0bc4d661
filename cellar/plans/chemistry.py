"""Measurement profiles: per-feature statistics, correlation, outliers, drift.

Statistics over the 11 measurements are computed as one wide aggregate
(one pass, partial aggregation) and unpivoted only after aggregation; see
:mod:`cellar.operators.reshape`. Baseline statistics that later rows are
compared against (means and deviations, 22 numbers) are fetched to the
driver and applied as literals, like the parameters of a fitted scaler.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.grades import is_complete
from cellar.functions.time import utc_month
from cellar.operators.colors import with_color_group
from cellar.operators.dedup import distinct_samples, graded_samples
from cellar.operators.reshape import unpivot_features, valid_value, wide_agg
from cellar.schema import MEASUREMENTS, QUALITY
from cellar.sources import tables

# Per-feature aggregates of the profile. The mean is the sum over the valid
# count (samples - nulls - nans), which keeps the buffers of all 12 columns
# under Spark's field limit for generated aggregation code.
_PROFILE_STATS = {
    "nulls": lambda c: F.count_if(c.isNull()),
    "nans": lambda c: F.count_if(F.isnan(c)),
    "min": lambda c: F.min(valid_value(c)),
    "max": lambda c: F.max(valid_value(c)),
    "total": lambda c: F.sum(valid_value(c)),
    "std": lambda c: F.stddev_samp(valid_value(c)),
}


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and measurement (and quality): counts, NaN, range, mean, deviation."""
    feats = MEASUREMENTS + [QUALITY]
    s = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", "dataset", *feats])
    wide = wide_agg(s, ["dataset"], feats, _PROFILE_STATS,
                    extra=[F.count(F.lit(1)).alias("samples")])
    long = unpivot_features(wide, ["dataset", "samples"], feats, list(_PROFILE_STATS))
    valid = F.col("samples") - F.col("nulls") - F.col("nans")
    return long.select("dataset", "feature", "samples", "nulls", "nans", "min", "max",
                       F.when(valid > 0, F.col("total") / valid).alias("mean"), "std")


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measurements and the label (66 pairs).

    A pair with a constant variable has no correlation (null), and neither has
    any pair of an empty table.

    Two passes: the 12 means (returned to the driver), then one aggregate of
    the centred sums of squares and cross products. Centring first keeps the
    sums numerically stable (density has a mean near 1 and a tiny spread),
    and the 79 sums stay within whole-stage code generation, which 66
    separate ``corr`` aggregates (six buffers each) would not.
    """
    rows = graded_samples(
        tables.wine_samples(spark, tables_dir).where(is_complete(MEASUREMENTS)), MEASUREMENTS)
    variables = MEASUREMENTS + ["label"]
    x = {v: F.col(v).cast("double") for v in variables}
    first = rows.agg(*[F.avg(x[v]).alias(v) for v in variables],
                     *[(F.min(x[v]) < F.max(x[v])).alias(f"{v}_varies") for v in variables]).first()
    d = {v: x[v] - F.lit(first[v] or 0.0) for v in variables}
    pairs = list(combinations(variables, 2))
    sums = [F.count(F.lit(1)).alias("n")]
    sums += [F.sum(d[v] * d[v]).alias(f"ss_{i}") for i, v in enumerate(variables)]
    sums += [F.sum(d[a] * d[b]).alias(f"sp_{k}") for k, (a, b) in enumerate(pairs)]
    wide = rows.agg(*sums)
    idx = {v: i for i, v in enumerate(variables)}
    items = []
    for k, (a, b) in enumerate(pairs):
        ssa, ssb = F.col(f"ss_{idx[a]}"), F.col(f"ss_{idx[b]}")
        r = F.when(F.lit(bool(first[f"{a}_varies"] and first[f"{b}_varies"]))
                   & (ssa > 0) & (ssb > 0), F.col(f"sp_{k}") / F.sqrt(ssa * ssb))
        items.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("correlation")))
    return (wide.select("n", F.explode(F.array(*items)).alias("_p"))
            .select("_p.a", "_p.b", "n", "_p.correlation"))


def class_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measurement per grade label, over valid values."""
    g = graded_samples(tables.wine_samples(spark, tables_dir), MEASUREMENTS)
    stats = {"n": lambda c: F.count(valid_value(c)), "mean": lambda c: F.avg(valid_value(c))}
    wide = wide_agg(g, ["label"], MEASUREMENTS, stats)
    return unpivot_features(wide, ["label"], MEASUREMENTS, ["n", "mean"])


def measurement_stats(samples: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample deviation of each measurement over valid values.

    Returns 11 (mean, std) pairs to the driver: model-sized statistics.
    """
    aggs = []
    for m in MEASUREMENTS:
        aggs += [F.avg(valid_value(F.col(m))).alias(f"{m}__mean"),
                 F.stddev_samp(valid_value(F.col(m))).alias(f"{m}__std")]
    row = samples.agg(*aggs).first()
    return {m: (row[f"{m}__mean"], row[f"{m}__std"]) for m in MEASUREMENTS}


def outlier_samples(spark: SparkSession, tables_dir: str, limit_z: float = 5.0) -> DataFrame:
    """Measurements more than five deviations from their mean over all samples."""
    s = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", *MEASUREMENTS])
    stats = measurement_stats(s)
    items = []
    for m in MEASUREMENTS:
        mean, std = stats[m]
        if mean is None or std is None or std == 0:
            continue
        z = (valid_value(F.col(m)) - F.lit(mean)) / F.lit(std)
        items.append(F.when(F.abs(z) > limit_z, F.struct(
            F.lit(m).alias("feature"), F.col(m).alias("value"), z.alias("z"))))
    if not items:
        return spark.createDataFrame([], "sample_id bigint, feature string, value double, z double")
    flagged = s.select("sample_id", F.filter(F.array(*items), lambda x: x.isNotNull()).alias("f"))
    return (flagged.where(F.size("f") > 0)
            .select("sample_id", F.explode("f").alias("o")).select("sample_id", "o.*"))


def feature_drift_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean of each measurement against the training distribution."""
    s = distinct_samples(tables.wine_samples(spark, tables_dir),
                         ["sample_id", "dataset", "measured_at", *MEASUREMENTS])
    ref = measurement_stats(s.where(F.col("dataset") == "train"))
    stats = {"n": lambda c: F.count(valid_value(c)), "mean": lambda c: F.avg(valid_value(c))}
    wide = wide_agg(s.withColumn("month", utc_month("measured_at")), ["month"], MEASUREMENTS, stats)
    long = unpivot_features(wide, ["month"], MEASUREMENTS, ["n", "mean"])
    mean_of = F.create_map(*[x for m in MEASUREMENTS for x in (F.lit(m), F.lit(ref[m][0]))])
    std_of = F.create_map(*[x for m in MEASUREMENTS for x in (F.lit(m), F.lit(ref[m][1]))])
    tmean, tstd = mean_of[F.col("feature")], std_of[F.col("feature")]
    shift = F.when((F.col("n") > 0) & (tstd != 0), (F.col("mean") - tmean) / tstd)
    return long.select("month", "feature", "n", "mean", shift.alias("shift"))


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_feature_quantiles(spark: SparkSession, tables_dir: str,
                             quantiles: list[float] | None = None,
                             accuracy: int = 1_000) -> DataFrame:
    """Approximate percentiles of every measurement per colour group.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error 1/accuracy), so the work is one partial aggregate whatever the
    group sizes; ``n`` is an exact count.
    """
    qs = quantiles or QUANTILES
    samples = tables.wine_samples(spark, tables_dir)
    s = distinct_samples(samples, ["sample_id", "color", *MEASUREMENTS])
    s = with_color_group(s, "color", vocabulary=samples.select("color"))
    stats = {"n": lambda c: F.count(valid_value(c)),
             "qv": lambda c: F.percentile_approx(valid_value(c), qs, accuracy)}
    wide = wide_agg(s, ["color_group"], MEASUREMENTS, stats)
    long = unpivot_features(wide, ["color_group"], MEASUREMENTS, ["n", "qv"])
    # A group without a valid value has no list of percentiles, and keeps its rows.
    places = F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("place", "q")
    return long.select("color_group", "feature", "n", "qv", places).select(
        "color_group", "feature", "q", "n", F.get("qv", F.col("place")).alias("value"))


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
_DISTINCT = "WITH s AS (SELECT DISTINCT * FROM wine_samples)\n"


def _valid(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


FEATURE_PROFILE_SQL = _DISTINCT + "\n UNION ALL \n".join(
    f"""SELECT dataset, '{f}' AS feature, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan({f})) AS BIGINT) AS nans,
       min({_valid(f)}) AS min, max({_valid(f)}) AS max, avg({_valid(f)}) AS mean,
       stddev_samp({_valid(f)}) AS std
FROM s GROUP BY dataset""" for f in MEASUREMENTS + [QUALITY])

_COMPLETE = " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASUREMENTS)

FEATURE_CORRELATION_SQL = _DISTINCT + f"""
, r AS (
  SELECT *, CAST(trunc(quality) AS INTEGER) AS label FROM s
  WHERE isfinite(quality) AND quality >= 0 AND {_COMPLETE}
)
""" + "\n UNION ALL \n".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL
            ELSE corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS correlation FROM r"""
    for a, b in combinations(MEASUREMENTS + ["label"], 2))

CLASS_FEATURE_MEANS_SQL = _DISTINCT + """
, g AS (SELECT *, CAST(trunc(quality) AS INTEGER) AS label FROM s
        WHERE isfinite(quality) AND quality >= 0)
""" + "\n UNION ALL \n".join(
    f"""SELECT label, '{m}' AS feature, CAST(count({_valid(m)}) AS BIGINT) AS n,
       avg({_valid(m)}) AS mean FROM g GROUP BY label""" for m in MEASUREMENTS)

OUTLIER_SAMPLES_SQL = _DISTINCT + ", st AS (SELECT " + ", ".join(
    f"avg({_valid(m)}) AS {m}_mean, stddev_samp({_valid(m)}) AS {m}_std" for m in MEASUREMENTS
) + " FROM s)\n" + "\n UNION ALL \n".join(
    f"""SELECT sample_id, '{m}' AS feature, {m} AS value,
       ({_valid(m)} - st.{m}_mean) / st.{m}_std AS z
FROM s, st WHERE st.{m}_std > 0 AND abs(({_valid(m)} - st.{m}_mean) / st.{m}_std) > 5"""
    for m in MEASUREMENTS)

FEATURE_DRIFT_MONTHLY_SQL = _DISTINCT + ", ref AS (SELECT " + ", ".join(
    f"avg({_valid(m)}) AS {m}_mean, stddev_samp({_valid(m)}) AS {m}_std" for m in MEASUREMENTS
) + " FROM s WHERE dataset = 'train')\n" + \
    ", mo AS (SELECT *, CAST(date_trunc('month', measured_at AT TIME ZONE 'UTC') AS DATE) AS month FROM s)\n" + \
    "\n UNION ALL \n".join(
    f"""SELECT month, '{m}' AS feature, CAST(count({_valid(m)}) AS BIGINT) AS n,
       avg({_valid(m)}) AS mean,
       CASE WHEN count({_valid(m)}) > 0 AND any_value(ref.{m}_std) <> 0
            THEN (avg({_valid(m)}) - any_value(ref.{m}_mean)) / any_value(ref.{m}_std) END AS shift
FROM mo, ref GROUP BY month""" for m in MEASUREMENTS)
