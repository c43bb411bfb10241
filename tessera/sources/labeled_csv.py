"""Headerless numeric CSV lines to labelled examples, with malformed lines set aside.

A line is valid when, after removing one trailing carriage return, it has exactly
the declared number of comma-separated fields, each a decimal number once its
surrounding blanks are removed, and its label field holds an allowed value.
Valid lines are parsed with ``from_csv`` and the declared schema; the rest go to a
quarantine table with their row_id and the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
BLANKS = "[ \t]*"
FIELD_BODY = f"{BLANKS}{NUMBER}{BLANKS}"
# Anchored with \A and \z: Java's $ would also match before a final line break.
FIELD = rf"\A{FIELD_BODY}\z"
# One carriage return at the very end of a line.
TRAILING_CR = r"\r\z"


@dataclass(frozen=True)
class CsvLayout:
    """Field names in file order, which field is the label, and the allowed label values."""

    names: tuple[str, ...]
    label_index: int
    labels: tuple[float, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, T.DoubleType()) for n in self.names])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{n}` DOUBLE" for n in self.names)

    @property
    def feature_names(self) -> list[str]:
        return [n for i, n in enumerate(self.names) if i != self.label_index]


# Forest cover cells: ten terrain values, four wilderness-area flags, forty soil-type
# flags, then the cover type 1 to 7.
COVER = CsvLayout(
    names=(
        "elevation", "aspect", "slope", "horizontal_distance_to_hydrology", "vertical_distance_to_hydrology",
        "horizontal_distance_to_roadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm",
        "horizontal_distance_to_fire_points",
        *[f"wilderness_area_{i}" for i in range(1, 5)],
        *[f"soil_type_{i}" for i in range(1, 41)],
        "cover_type",
    ),
    label_index=54,
    labels=(1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0),
)

# Particle collisions: the class label (1 signal, 0 background), then 21 measured and
# 7 derived kinematic features.
COLLISION = CsvLayout(
    names=("label", *[f"measured_{i}" for i in range(1, 22)], *[f"derived_{i}" for i in range(1, 8)]),
    label_index=0,
    labels=(0.0, 1.0),
)


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, TRAILING_CR, ""), ",", -1)


def reject_reason(line: Column, layout: CsvLayout) -> Column:
    fields = _fields(line)
    label = F.trim(F.get(fields, layout.label_index)).try_cast("double")
    return (
        F.when(F.size(fields) != len(layout.names), F.lit("field count"))
        .when(~F.forall(fields, lambda f: f.rlike(FIELD)), F.lit("not a number"))
        .when(~label.isin(*layout.labels), F.lit("label"))
    )


def parse(lines: DataFrame, layout: CsvLayout) -> tuple[DataFrame, DataFrame]:
    """(examples, quarantine) from (row_id, line) rows.

    examples: row_id, label, features (the other fields in order, as doubles).
    quarantine: row_id, line, reason.
    """
    checked = lines.select("row_id", "line", reject_reason(F.col("line"), layout).alias("reason"))
    good = checked.filter(F.col("reason").isNull()).select(
        "row_id",
        F.from_csv(
            F.regexp_replace(F.col("line"), TRAILING_CR, ""),
            layout.ddl,
            {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true", "mode": "FAILFAST"},
        ).alias("r"),
    )
    examples = good.select(
        "row_id",
        F.col(f"r.{layout.names[layout.label_index]}").alias("label"),
        F.array(*[F.col(f"r.{n}") for n in layout.feature_names]).alias("features"),
    )
    quarantine = checked.filter(F.col("reason").isNotNull())
    return examples, quarantine


def read_labeled_csv(spark, path: str, layout: CsvLayout) -> tuple[DataFrame, DataFrame]:
    """(examples, quarantine) from headerless CSV text files at ``path``.

    row_id numbers lines by input split and position within it.
    """
    raw = spark.read.text(path).select(F.col("value").alias("line"))
    return parse(raw.select(F.monotonically_increasing_id().alias("row_id"), "line"), layout)
