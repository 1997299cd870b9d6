"""State, country and continent clean-up against the place lookup.

The lookup (``places``: kind, country_code, code, name) is a small table; each
clean-up is a left join against a size-checked broadcast of one kind of place,
so the large event side is never shuffled.

Rules (matching is exact and case-sensitive, lengths count characters):

* state: NULL stays NULL; a name longer than 3 characters gets the spelling
  fixes of ``config.STATE_NAME_REPLACEMENTS``; a shorter code is looked up by
  (raw country code, code), else 'unknown'.
* country: NULL stays NULL; 'Vietnam' becomes 'Viet Nam'; longer than 2 is kept;
  a code is looked up among countries, else 'unknown'.
* region: NULL stays NULL; longer than 2 is kept; a code is looked up among
  continents, else 'unknown'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline import config
from questline.operators.lookup import broadcast_if, is_bounded


def _names(places: DataFrame, kind: str, with_country: bool) -> DataFrame:
    keys = ["country_code", "code"] if with_country else ["code"]
    return places.filter(F.col("kind") == kind).select(*keys, "name").dropDuplicates(keys)


def fixed_state_name(state: Column) -> Column:
    fixed = state
    for old, new in config.STATE_NAME_REPLACEMENTS:
        fixed = F.replace(fixed, F.lit(old), F.lit(new))
    return fixed


def clean_geo(
    df: DataFrame,
    places: DataFrame,
    state: str | None = "state",
    country: str | None = "country_code",
    region: str | None = None,
) -> DataFrame:
    """Replace the named raw columns by their cleaned values.

    The state lookup uses the raw country code, so it runs before the country
    column is overwritten with a name. The place table is size-checked once;
    each kind of place is a subset of it.
    """
    small = is_bounded(places)
    out = df
    if state is not None:
        states = broadcast_if(_names(places, "state", True), small).select(
            F.col("country_code").alias("_st_country"), F.col("code").alias("_st_code"), F.col("name").alias("_st_name")
        )
        out = out.join(
            states,
            (F.col(country) == F.col("_st_country")) & (F.col(state) == F.col("_st_code")),
            "left",
        )
        raw = F.col(state)
        cleaned = (
            F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(F.char_length(raw) > 3, fixed_state_name(raw))
            .otherwise(F.coalesce(F.col("_st_name"), F.lit("unknown")))
        )
        out = out.withColumn(state, cleaned).drop("_st_country", "_st_code", "_st_name")
    if country is not None:
        countries = broadcast_if(_names(places, "country", False), small).select(
            F.col("code").alias("_co_code"), F.col("name").alias("_co_name")
        )
        out = out.join(countries, F.col(country) == F.col("_co_code"), "left")
        raw = F.col(country)
        cleaned = F.when(raw.isNull(), F.lit(None).cast("string"))
        for old, new in config.COUNTRY_NAME_FIXES.items():
            cleaned = cleaned.when(raw == F.lit(old), F.lit(new))
        cleaned = cleaned.when(F.char_length(raw) > 2, raw).otherwise(F.coalesce(F.col("_co_name"), F.lit("unknown")))
        out = out.withColumn(country, cleaned).drop("_co_code", "_co_name")
    if region is not None:
        continents = broadcast_if(_names(places, "continent", False), small).select(
            F.col("code").alias("_re_code"), F.col("name").alias("_re_name")
        )
        out = out.join(continents, F.col(region) == F.col("_re_code"), "left")
        raw = F.col(region)
        cleaned = (
            F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(F.char_length(raw) > 2, raw)
            .otherwise(F.coalesce(F.col("_re_name"), F.lit("unknown")))
        )
        out = out.withColumn(region, cleaned).drop("_re_code", "_re_name")
    return out
