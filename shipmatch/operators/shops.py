"""Parse the settings of enabled shops and assign orders to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    left,
    like,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from shipmatch.functions.text import fold_case, to_like_pattern
from shipmatch.operators.joins import lookup

# The comma-separated fields of a shop's settings, in order.
SETTINGS_FIELDS = ("client_id", "client_secret", "shop_pattern", "winkel_letter")
MAX_INLINED_PATTERNS = 200


def _parse_shop_keys(shop_list: DataFrame) -> DataFrame:
    entries = shop_list.select(explode(split(lower("winkels"), ",")).alias("entry"))
    return entries.select(trim("entry").alias("shop_key")).filter(col("shop_key") != "")


def _parse_shop_settings(
    shop_list: DataFrame, shops: DataFrame, *field_names: str
) -> DataFrame:
    fields = split("settings", ",")
    valid_shops = shops.filter(size(fields) == len(SETTINGS_FIELDS)).join(
        _parse_shop_keys(shop_list), "shop_key", "left_semi"
    )
    return valid_shops.select(
        "shop_key",
        *(
            trim(get(fields, SETTINGS_FIELDS.index(name))).alias(name)
            for name in field_names
        )
    )


def enabled(shop_list: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the listed shops that have well-formed settings, excluding their credentials."""
    return _parse_shop_settings(shop_list, shops, "shop_pattern", "winkel_letter")


def get_credentials(shop_list: DataFrame, shops: DataFrame) -> DataFrame:
    """Return each enabled shop's client id and secret. Use only for authentication; never persist these rows."""
    return _parse_shop_settings(shop_list, shops, "client_id", "client_secret")


def find_invalid_settings(shop_list: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the listed shops with missing or malformed settings, with a ``reason`` that exposes no setting values."""
    is_malformed = size(split("settings", ",")) != len(SETTINGS_FIELDS)
    reason = when(col("settings").isNull(), "missing_settings").when(
        is_malformed, "malformed_settings"
    )
    listed_shops = (
        _parse_shop_keys(shop_list).distinct().join(shops, "shop_key", "left")
    )
    return listed_shops.select("shop_key", reason.alias("reason")).dropna()


class ShopPatternMatcher:
    """Assigns rows to every enabled shop whose pattern matches the storefront name ``winkel``, ignoring case.

    Up to ``max_inlined_patterns`` patterns are inlined as expressions, which avoids a join or shuffle. Above
    that limit, the distinct storefronts are matched first and the result is joined back.
    """

    def __init__(
        self, shops: DataFrame, max_inlined_patterns: int = MAX_INLINED_PATTERNS
    ):
        self._patterns = shops.select(
            "shop_key", to_like_pattern("shop_pattern").alias("pattern")
        )
        pattern_rows = self._patterns.take(max_inlined_patterns + 1)
        self._inlined = (
            pattern_rows if len(pattern_rows) <= max_inlined_patterns else None
        )

    def with_shop_keys(self, df: DataFrame) -> DataFrame:
        """Add ``shop_keys``, a sorted and possibly empty array of the shops that match each row."""
        prepared_df, shop_keys = self._fit(df)
        return prepared_df.select(*df.columns, shop_keys.alias("shop_keys"))

    def assign(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per matching shop, adding its ``shop_key``."""
        prepared_df, shop_keys = self._fit(df)
        return prepared_df.select(explode(shop_keys).alias("shop_key"), *df.columns)

    def _fit(self, df: DataFrame) -> tuple[DataFrame, Column]:
        if self._inlined is None:
            return lookup(df, self._shops_by_storefront(df), ["winkel"]), coalesce(
                "shop_keys", array()
            )
        folded_name = col("_folded")
        match_exprs = [
            when(folded_name.like(pattern), shop_key).otherwise("")
            for shop_key, pattern in sorted(self._inlined)
        ]
        return df.withColumn("_folded", fold_case("winkel")), array_remove(
            array(*match_exprs, lit("")), ""
        )

    def _shops_by_storefront(self, df: DataFrame) -> DataFrame:
        """Return each storefront's ``shop_keys``, joining on the patterns' literal prefixes to avoid a cross join."""
        folded_name = col("folded")
        prefixes = transform(
            sequence(lit(0), F.length(folded_name)),
            lambda length: left(folded_name, length),
        )
        storefronts = (
            df.select("winkel").distinct().withColumn("folded", fold_case("winkel"))
        )
        patterns = self._patterns.withColumn(
            "start", regexp_extract("pattern", r"\A[^%_\\]*", 0)
        )
        candidates = storefronts.withColumn("start", explode(prefixes)).join(
            patterns, "start"
        )
        matches = candidates.filter(like(folded_name, col("pattern")))
        return matches.groupBy("winkel").agg(
            sort_array(collect_list("shop_key")).alias("shop_keys")
        )
