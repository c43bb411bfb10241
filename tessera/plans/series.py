"""Seasonal series: yearly daily series per station, their profile and tail statistics.

Of the copies of a station row the first in the files stays: only station names and row
positions are grouped for that, and the yearly series are neither sorted nor, for a usual
number of stations, moved.  Repeated items and
TMAX/TMIN pairs are found within the station's row, whose size is bounded (a few
measurements times the years recorded).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.scan import ordered_cumsum
from tessera.sources.tables import read_table

DAYS = 365
HIGH, LOW = "TMAX", "TMIN"
MID, SPREAD = "TAVG", "TRANGE"
# Histogram bin width, in the measurement's unit.
BIN_WIDTH = 5.0
# Tail cut-offs: column name and quantile.
TAILS = (("low1000", 0.001), ("low100", 0.01), ("high100", 0.99), ("high1000", 0.999))
# Accuracy of the one-pass quantile sketch: rank error at most n / accuracy.
SKETCH_ACCURACY = 100_000
# Row positions that are sent to every task; each takes some hundred bytes.
LISTED_STATIONS = 200_000


def _missing_as_null(values: Column) -> Column:
    return F.transform(values, lambda v: F.nanvl(v, F.lit(None).cast("double")))


def distinct_stations(history: DataFrame) -> DataFrame:
    """``history`` with one row per station.

    Rows read from files are chosen by their position there.  The list of positions goes to
    every task if there are at most ``LISTED_STATIONS`` rows, and is hash-joined otherwise.
    Other tables have no positions; theirs are de-duplicated as whole rows.
    """
    try:
        rows = history.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return history.dropDuplicates(["station"])
    first = rows.groupBy("station").agg(F.min(F.struct("_file", "_row")).alias("first")).select("first.*")
    hint = "broadcast" if history.count() <= LISTED_STATIONS else "shuffle_hash"
    return rows.join(first.hint(hint), ["_file", "_row"], "left_semi").select(history.columns)


def _station_items(history: DataFrame, days: int = DAYS) -> DataFrame:
    """(station, items): each station's distinct series, found within its own row."""
    name = lambda x: F.struct(x["measurement"].alias("measurement"), x["year"].alias("year"))

    def firsts(names: Column) -> Column:
        return F.filter("obs", lambda x, i: (F.size(x["values"]) == days) & (F.array_position(names, name(x)) == i + 1))

    # The names are wrapped in an array of one, so that they are listed once a station, not once an item.
    items = F.element_at(F.transform(F.array(F.transform("obs", name)), firsts), 1)
    clean = lambda x: F.struct(x["measurement"].alias("measurement"), x["year"].alias("year"), _missing_as_null(x["values"]).alias("values"))
    return distinct_stations(history).select("station", F.transform(items, clean).alias("items"))


def flatten(history: DataFrame, days: int = DAYS) -> DataFrame:
    """One row (station, measurement, year, values) per distinct series.

    Copies of a station row collapse; within a row the first item of a repeated
    (measurement, year) wins; items without exactly ``days`` values are dropped;
    NaN becomes null.
    """
    return _station_items(history, days).select("station", F.inline("items")).select("station", "measurement", "year", "values")


def select_measurements(series: DataFrame, names) -> DataFrame:
    """Keep the series of the named measurement types."""
    return series.filter(F.col("measurement").isin(*names))


def derive_mid_range(series: DataFrame, high: str = HIGH, low: str = LOW) -> DataFrame:
    """TAVG = (high + low) / 2 and TRANGE = high - low per station-year with both series."""
    pairs = (
        series.filter(F.col("measurement").isin(high, low))
        .groupBy("station", "year")
        .agg(
            F.first(F.when(F.col("measurement") == high, F.col("values")), ignorenulls=True).alias("hi"),
            F.first(F.when(F.col("measurement") == low, F.col("values")), ignorenulls=True).alias("lo"),
        )
        .filter(F.col("hi").isNotNull() & F.col("lo").isNotNull())
    )
    mid = pairs.select("station", F.lit(MID).alias("measurement"), "year", F.zip_with("hi", "lo", lambda a, b: (a + b) / 2).alias("values"))
    spread = pairs.select("station", F.lit(SPREAD).alias("measurement"), "year", F.zip_with("hi", "lo", lambda a, b: a - b).alias("values"))
    return mid.unionByName(spread)


def all_series(history: DataFrame) -> DataFrame:
    """Raw series plus the derived TAVG and TRANGE series, from one pass over the history.

    Each station row pairs its own TMAX and TMIN series by year, so nothing is grouped
    or sorted after copies of stations are dropped.
    """
    def low_of(hi: Column) -> Column:
        same = F.filter("items", lambda lo: (lo["measurement"] == LOW) & lo["year"].eqNullSafe(hi["year"]))
        return F.get(same, 0)["values"]

    highs = F.filter("items", lambda x: x["measurement"] == HIGH)
    pairs = F.transform(highs, lambda hi: F.struct(hi["year"].alias("year"), hi["values"].alias("hi"), low_of(hi).alias("lo")))
    stations = _station_items(history).withColumn("pairs", F.filter(pairs, lambda p: p["lo"].isNotNull()))

    def derived(name: str, combine) -> Column:
        return F.transform("pairs", lambda p: F.struct(F.lit(name).alias("measurement"), p["year"].alias("year"), F.zip_with(p["hi"], p["lo"], combine).alias("values")))

    every = F.concat("items", derived(MID, lambda a, b: (a + b) / 2), derived(SPREAD, lambda a, b: a - b))
    return stations.select("station", F.inline(every)).select("station", "measurement", "year", "values")


def long_form(series: DataFrame, keep_missing: bool = False) -> DataFrame:
    """One row (station, measurement, year, slot, value) per day; slots count from 1."""
    out = series.select("station", "measurement", "year", F.posexplode("values").alias("pos", "value")).select(
        "station", "measurement", "year", (F.col("pos") + 1).cast("int").alias("slot"), "value"
    )
    return out if keep_missing else out.filter(F.col("value").isNotNull())


def complete(series: DataFrame) -> DataFrame:
    return series.filter(F.forall("values", lambda v: v.isNotNull()))


def value_summary(long: DataFrame) -> DataFrame:
    return long.groupBy("measurement").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )


def tail_bounds(long: DataFrame, tails=TAILS) -> DataFrame:
    """Exact tail quantiles: the smallest value whose cumulative share reaches q.

    Values are first counted per (measurement, value) with map-side partial
    aggregation; the cumulative counts then come from a range-partitioned prefix
    sum, so no task holds all distinct values of a measurement.
    """
    return tail_bounds_of_counts(long.groupBy("measurement", "value").agg(F.count(F.lit(1)).alias("c")), tails)


def tail_bounds_of_counts(counts: DataFrame, tails=TAILS) -> DataFrame:
    """Exact tail quantiles of values given by how often (``c``) each occurs."""
    cum = ordered_cumsum(counts, "measurement", "value", "c")
    aggs = []
    for name, q in tails:
        share = Fraction(str(q))
        reached = F.col("cum") * F.lit(share.denominator) >= F.col("total") * F.lit(share.numerator)
        aggs.append(F.min(F.when(reached, F.col("value"))).alias(name))
    return cum.groupBy("measurement").agg(*aggs)


def approx_tail_bounds(long: DataFrame, tails=TAILS, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Tail quantiles from Spark's mergeable quantile summary: one pass, bounded memory."""
    qs = [q for _, q in tails]
    est = long.groupBy("measurement").agg(F.percentile_approx("value", qs, accuracy).alias("q"))
    return est.select("measurement", *[F.col("q")[i].alias(name) for i, (name, _) in enumerate(tails)])


def histogram(long: DataFrame, bounds: DataFrame, width: float = BIN_WIDTH) -> DataFrame:
    """Counts in fixed-width bins between low100 and high100, both included, empty bins kept."""
    b = bounds.select("measurement", "low100", "high100")
    last = F.floor((F.col("high100") - F.col("low100")) / F.lit(width)).cast("int")
    inside = long.join(F.broadcast(b), "measurement").filter(F.col("value").between(F.col("low100"), F.col("high100")))
    counted = inside.groupBy("measurement", F.least(F.floor((F.col("value") - F.col("low100")) / F.lit(width)).cast("int"), last).alias("bin")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    bins = b.filter(F.col("low100").isNotNull()).select("measurement", "low100", F.explode(F.sequence(F.lit(0), last)).alias("bin"))
    return bins.join(counted, ["measurement", "bin"], "left").select(
        "measurement",
        F.col("bin").cast("int").alias("bin"),
        (F.col("low100") + F.col("bin") * F.lit(width)).alias("lower"),
        F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"),
    )


def profile(series: DataFrame) -> DataFrame:
    """Per (measurement, slot): n, mean, population variance and mean -/+ one deviation."""
    days = long_form(series, keep_missing=True)
    return (
        days.groupBy("measurement", "slot")
        .agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("var"))
        .select(
            "measurement",
            "slot",
            "n",
            "mean",
            "var",
            (F.col("mean") - F.sqrt("var")).alias("lo"),
            (F.col("mean") + F.sqrt("var")).alias("hi"),
        )
    )


def profile_arrays(prof: DataFrame) -> DataFrame:
    """The profile as one row per measurement with 365-item arrays, in slot order."""
    rows = prof.groupBy("measurement").agg(F.array_sort(F.collect_list(F.struct("slot", "mean", "var", "n"))).alias("p"))
    return rows.select(
        "measurement",
        F.transform("p", lambda x: x["mean"]).alias("slot_mean"),
        F.transform("p", lambda x: x["var"]).alias("slot_var"),
        F.transform("p", lambda x: x["n"]).alias("slot_count"),
    )


def center(series: DataFrame, slot_means: DataFrame) -> DataFrame:
    """Subtract each day's mean; the per-measurement mean vectors are broadcast."""
    mu = slot_means.select("measurement", "slot_mean")
    return series.join(F.broadcast(mu), "measurement").select(
        "station", "measurement", "year", "values", F.zip_with("values", "slot_mean", lambda x, m: x - m).alias("centered"), "slot_mean"
    )


def trends(series: DataFrame) -> DataFrame:
    """Change per decade of each station's measurements against the season, with its standard error.

    A series' anomaly is the mean of its present days less their seasonal means; the
    anomalies' least-squares line over the years gives the trend.  It needs two years, the
    error three.
    """
    present = F.filter("centered", lambda v: v.isNotNull())
    anomaly = F.aggregate(present, F.lit(0.0), lambda a, v: a + v) / F.nullif(F.size(present), F.lit(0))
    yearly = center(series, profile_arrays(profile(series))).select("station", "measurement", "year", anomaly.alias("anomaly")).filter("anomaly is not null")
    n, year, y = F.col("years"), F.col("year"), F.col("anomaly")
    fits = yearly.groupBy("station", "measurement").agg(
        F.count(F.lit(1)).cast("int").alias("years"), (F.var_pop(year) * F.count(F.lit(1))).alias("q"), (F.var_pop(y) * F.count(F.lit(1))).alias("total"), F.covar_pop(year, y).alias("cov")
    )
    slope = F.when((n > 1) & (F.col("q") > 0), F.col("cov") * n / F.col("q"))
    residual = F.greatest(F.col("total") - slope * slope * F.col("q"), F.lit(0.0))
    return fits.select("station", "measurement", "years", (10 * slope).alias("trend"), F.when(n > 2, 10 * F.sqrt(residual / (n - 2) / F.col("q"))).alias("std_error"))


# Queries over a folder of tables ----------------------------------------------------

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_history")


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(_history(spark, data_dir))


def derive_tavg_trange(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_mid_range(flatten(_history(spark, data_dir)))


def series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_form(flatten(_history(spark, data_dir)))


def complete_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = all_series(_history(spark, data_dir))
    return s.groupBy("measurement").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum(F.when(F.forall("values", lambda v: v.isNotNull()), 1).otherwise(0)).cast("long").alias("complete"),
    )


def series_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_summary(long_form(all_series(_history(spark, data_dir))))


def series_tail_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tail_bounds(long_form(all_series(_history(spark, data_dir))))


def approx_series_tail_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_tail_bounds(long_form(all_series(_history(spark, data_dir))))


def restricted_histogram(spark: SparkSession, data_dir: str, width: float = BIN_WIDTH) -> DataFrame:
    long = long_form(all_series(_history(spark, data_dir)))
    return histogram(long, tail_bounds(long), width)


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends(all_series(_history(spark, data_dir)))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(all_series(_history(spark, data_dir)))


def center_series(spark: SparkSession, data_dir: str) -> DataFrame:
    s = all_series(_history(spark, data_dir))
    return center(s, profile_arrays(profile(s))).select("station", "measurement", "year", "centered")


# The same results as DuckDB SQL over station_history --------------------------------------------

_FLAT_CTE = """
stations_once AS (SELECT station, any_value(obs) AS obs FROM station_history GROUP BY station),
items AS (SELECT station, unnest(obs) AS item, unnest(range(1, len(obs) + 1)) AS pos FROM stations_once),
firsts AS (
  SELECT station, item.measurement AS measurement, item.year AS year, arg_min(item."values", pos) AS vals
  FROM items GROUP BY ALL
),
flat AS (
  SELECT station, measurement, year, list_transform(vals, lambda v: CASE WHEN isnan(v) THEN NULL ELSE v END) AS "values"
  FROM firsts WHERE len(vals) = 365
),
pairs AS (
  SELECT station, year, max(CASE WHEN measurement = 'TMAX' THEN "values" END) AS hi, max(CASE WHEN measurement = 'TMIN' THEN "values" END) AS lo
  FROM flat WHERE measurement IN ('TMAX', 'TMIN') GROUP BY station, year
),
derived AS (
  SELECT station, 'TAVG' AS measurement, year, list_transform(range(1, 366), lambda i: (hi[i] + lo[i]) / 2) AS "values" FROM pairs WHERE hi IS NOT NULL AND lo IS NOT NULL
  UNION ALL
  SELECT station, 'TRANGE' AS measurement, year, list_transform(range(1, 366), lambda i: hi[i] - lo[i]) AS "values" FROM pairs WHERE hi IS NOT NULL AND lo IS NOT NULL
),
series AS (SELECT * FROM flat UNION ALL SELECT * FROM derived),
days AS (SELECT station, measurement, year, unnest(range(1, 366)) AS slot, "values" FROM series),
day_values AS (SELECT station, measurement, year, CAST(slot AS INTEGER) AS slot, "values"[slot] AS value FROM days),
present AS (SELECT * FROM day_values WHERE value IS NOT NULL),
counts AS (SELECT measurement, value, COUNT(*) AS c FROM present GROUP BY ALL),
cum AS (
  SELECT measurement, value, SUM(c) OVER (PARTITION BY measurement ORDER BY value) AS cum, SUM(c) OVER (PARTITION BY measurement) AS total
  FROM counts
),
bounds AS (
  SELECT measurement,
         min(CASE WHEN cum * 1000 >= total * 1 THEN value END) AS low1000,
         min(CASE WHEN cum * 100 >= total * 1 THEN value END) AS low100,
         min(CASE WHEN cum * 100 >= total * 99 THEN value END) AS high100,
         min(CASE WHEN cum * 1000 >= total * 999 THEN value END) AS high1000
  FROM cum GROUP BY measurement
),
profile AS (
  SELECT measurement, slot, COUNT(value) AS n, avg(value) AS mean, var_pop(value) AS var FROM day_values GROUP BY measurement, slot
)"""


def _series_sql(body: str) -> str:
    return "WITH " + _FLAT_CTE + "\n" + body


FLATTEN_SERIES_SQL = _series_sql('SELECT station, measurement, year, "values" FROM flat')
DERIVE_TAVG_TRANGE_SQL = _series_sql('SELECT station, measurement, year, "values" FROM derived')
SERIES_LONG_SQL = _series_sql(
    "SELECT station, measurement, year, slot, value FROM (SELECT station, measurement, year, CAST(unnest(range(1, 366)) AS INTEGER) AS slot, \"values\" FROM flat) s, "
    "LATERAL (SELECT s.\"values\"[s.slot] AS value) v WHERE value IS NOT NULL"
)
COMPLETE_SERIES_COUNTS_SQL = _series_sql(
    'SELECT measurement, COUNT(*) AS series, CAST(SUM(CASE WHEN list_count("values") = 365 THEN 1 ELSE 0 END) AS BIGINT) AS complete FROM series GROUP BY measurement'
)
SERIES_VALUE_SUMMARY_SQL = _series_sql("SELECT measurement, COUNT(*) AS n, avg(value) AS mean, stddev_pop(value) AS std FROM present GROUP BY measurement")
SERIES_TAIL_BOUNDS_SQL = _series_sql("SELECT measurement, low1000, low100, high100, high1000 FROM bounds")
RESTRICTED_HISTOGRAM_SQL = _series_sql("""SELECT b.measurement, CAST(g.bin AS INTEGER) AS bin, b.low100 + 5 * g.bin AS lower, COALESCE(c.cnt, 0) AS cnt
FROM bounds b, LATERAL (SELECT unnest(range(0, CAST(floor((b.high100 - b.low100) / 5) AS BIGINT) + 1)) AS bin) g
LEFT JOIN (
  SELECT p.measurement, CAST(least(floor((p.value - b.low100) / 5), floor((b.high100 - b.low100) / 5)) AS BIGINT) AS bin, COUNT(*) AS cnt
  FROM present p JOIN bounds b USING (measurement) WHERE p.value BETWEEN b.low100 AND b.high100 GROUP BY ALL
) c ON c.measurement = b.measurement AND c.bin = g.bin""")
SEASONAL_PROFILE_SQL = _series_sql(
    "SELECT measurement, slot, n, mean, var, mean - sqrt(var) AS lo, mean + sqrt(var) AS hi FROM profile"
)
CENTER_SERIES_SQL = _series_sql("""SELECT s.station, s.measurement, s.year,
  list_transform(range(1, 366), lambda i: s."values"[i] - m.mu[i]) AS centered
FROM series s JOIN (SELECT measurement, list(mean ORDER BY slot) AS mu FROM profile GROUP BY measurement) m USING (measurement)""")
