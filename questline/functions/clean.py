"""Clean-up expressions: defaults for missing values, attribution labels,
platform inference, carriers, header names and VIP tiers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline import config

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """NULL text becomes ''; other types are untouched."""
    names = set(string_columns(df) if columns is None else columns)
    return df.select(
        [F.coalesce(F.col(c), F.lit("")).alias(c) if c in names else F.col(c) for c in df.columns]
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Numbers: NULL or NaN become 0. Text: NULL becomes ''. Other types stay."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            out.append(F.when(c.isNull() | F.isnan(c), F.lit(0).cast(field.dataType)).otherwise(c).alias(field.name))
        elif isinstance(field.dataType, NUMERIC_TYPES):
            out.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit("")).alias(field.name))
        else:
            out.append(c)
    return df.select(out)


def is_blank(c: Column, blanks: Iterable[str] = ("",)) -> Column:
    """NULL or one of the given placeholder texts."""
    return c.isNull() | c.isin(list(blanks))


def blank_to(c: Column, value: str, blanks: Iterable[str] = ("",)) -> Column:
    return F.when(is_blank(c, blanks), F.lit(value)).otherwise(c)


def has_text(c: Column) -> Column:
    """Neither NULL nor ''."""
    return c.isNotNull() & (c != F.lit(""))


def campaign_type(traffic: Column) -> Column:
    """'non-organic' when the traffic text says so, else 'organic'."""
    return F.when(traffic.contains("non-organic"), F.lit("non-organic")).otherwise(F.lit("organic"))


def normalize_attribution(df: DataFrame, traffic: str = "traffic") -> DataFrame:
    """Traffic type, organic labels, unknown paid sources and first-touch priority.

    Organic rows get source, campaign and ad set 'organic'. A paid source that is
    'unknown', '' or 'null' becomes 'unknown'; NULL is kept. Priority 2 marks an
    unknown source, 1 everything else, so known touches rank first.
    """
    ctype = campaign_type(F.col(traffic))
    organic = ctype == F.lit("organic")
    source = (
        F.when(organic, F.lit("organic"))
        .when(F.col("media_source").isin(list(config.UNKNOWN_SOURCE_VALUES)), F.lit("unknown"))
        .otherwise(F.col("media_source"))
    )
    return (
        df.withColumn("campaign_type", ctype)
        .withColumns(
            {
                "media_source": source,
                "campaign": F.when(organic, F.lit("organic")).otherwise(F.col("campaign")),
                "adset": F.when(organic, F.lit("organic")).otherwise(F.col("adset")),
            }
        )
        .withColumn("priority", first_touch_priority(F.col("media_source")))
    )


def first_touch_priority(media_source: Column) -> Column:
    return F.when(media_source == F.lit("unknown"), F.lit(2)).otherwise(F.lit(1))


def platform_from_ids(advertising_id: Column, idfa: Column, idfv: Column) -> Column:
    """android with an advertising id, else ios with an IDFA or IDFV, else other.

    An all-zero IDFA still counts as set.
    """
    return (
        F.when(has_text(advertising_id), F.lit("android"))
        .when(has_text(idfa) | has_text(idfv), F.lit("ios"))
        .otherwise(F.lit("other"))
    )


def platform_from_os_type(os_type: Column) -> Column:
    expr = None
    for code, name in config.OS_TYPE_PLATFORMS.items():
        expr = F.when(os_type == code, F.lit(name)) if expr is None else expr.when(os_type == code, F.lit(name))
    return expr.otherwise(F.lit("other"))


def normalize_carrier(carrier: Column) -> Column:
    """Strip 'VN ' from the listed carriers, name a missing one 'null', lower-case all."""
    stripped = (
        F.when(carrier.isin(list(config.CARRIERS_WITH_COUNTRY_PREFIX)), F.substring(carrier, 4, 1 << 20))
        .when(carrier.isNull(), F.lit("null"))
        .otherwise(carrier)
    )
    return F.lower(stripped)


def vip_level(total_revenue: Column, thresholds: Column) -> Column:
    """Number of ladder thresholds at or below the total; 0 without a ladder."""
    return F.coalesce(F.size(F.filter(thresholds, lambda t: t <= total_revenue)), F.lit(0)).cast("int")


def standard_column_name(name: str, overrides: dict[str, str] | None = None) -> str:
    """Report header → column name: lower case, spaces to '_', then overrides."""
    standard = name.lower().replace(" ", "_")
    return (overrides or {}).get(standard, standard)


def standardize_columns(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to its standard name in one projection."""
    return df.toDF(*[standard_column_name(c, overrides) for c in df.columns])


def seconds_text_to_timestamp(text: Column) -> Column:
    """The first 19 characters of a time text (yyyy-MM-dd HH:mm:ss) as timestamp_ntz."""
    head = F.substring(text, 1, 19)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), head.try_cast("timestamp_ntz")
    )


def truncate_to_seconds(ts: Column) -> Column:
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def typed_cell(text: Column, data_type: str) -> Column:
    """Type a delivered text cell the way a CSV reader does: the whole cell must
    parse, otherwise NULL (e.g. 'N/A', '' or '1,234')."""
    if data_type == "string":
        return text
    if data_type == "int":
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    if data_type == "double":
        numeric = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$") | text.isin(
            "NaN", "Infinity", "-Infinity", "+Infinity"
        )
        return F.when(numeric, text.try_cast("double"))
    if data_type == "date":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    raise ValueError(data_type)
