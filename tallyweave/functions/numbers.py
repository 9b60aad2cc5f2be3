"""Number tests and conversions on text fields, with Java-like strictness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("byte", "short", "int", "long", "float", "double")
INTEGER_TYPES = {"byte": "tinyint", "short": "smallint", "int": "int", "long": "bigint"}
FLOAT_TYPES = {"float": "float", "double": "double"}
SUPPORTED_TYPES = ("string", "byte", "short", "int", "long", "float", "double", "boolean")

# Spark type name of each layout type name.
SPARK_TYPE_NAMES = {
    "string": "string", "byte": "tinyint", "short": "smallint", "int": "int",
    "long": "bigint", "float": "float", "double": "double", "boolean": "boolean",
}

# A decimal number with an optional exponent, and "some digit 1-9 before any exponent":
# together they say "a finite decimal number strictly above zero", at any size or precision.
DECIMAL_SHAPE = r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NONZERO_MANTISSA = r"^[^eE]*[1-9]"

INTEGER_SHAPE = r"^[+-]?[0-9]+$"
FLOAT_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_positive_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number strictly above zero; false for null."""
    return F.coalesce(text.rlike(DECIMAL_SHAPE) & text.rlike(NONZERO_MANTISSA), F.lit(False))


def parse_integer(text: Column, spark_type: str) -> Column:
    """Integer value of ``text`` (optional sign, ASCII digits, within range), else null."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast(spark_type))


def parse_float(text: Column, spark_type: str) -> Column:
    """Floating value of a decimal or exponent number, else null."""
    return F.when(text.rlike(FLOAT_SHAPE), text.try_cast(spark_type))


def parse_boolean(text: Column) -> Column:
    """True exactly when the text lower-cased is 'true'; anything else, absent included, is false."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))
