"""Match city names from feeds to the configured city names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def match_city_spellings(cities: DataFrame, service_cities: DataFrame) -> DataFrame:
    """Map each distinct `city` with no exact configured match to its `new_city`, or to null.

    Matching ignores leading and trailing whitespace, case and Unicode normalization form, but is
    accent-sensitive. If several names match, the first in code point order is used.
    """

    # Spark has no built-in Unicode normalization. The UDF only runs on distinct cities.
    @pandas_udf("string")
    def normalize_name(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name.strip(" \t\r\n").lower())
        )

    configured_cities = service_cities.select("city").dropna()
    by_normalized_name = configured_cities.withColumn(
        "form", normalize_name("city")
    ).groupBy("form")
    return (
        cities.select("city")
        .dropna()
        .distinct()
        .join(configured_cities, "city", "left_anti")
        .withColumn("form", normalize_name("city"))
        .join(by_normalized_name.agg(F.min("city").alias("new_city")), "form", "left")
        .select("city", "new_city")
    )
