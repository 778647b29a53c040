"""Basic data profiling for provider tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and missing value count in a single scan.

    Null and NaN count as missing. Empty strings, invalid strings and infinity do not.
    """

    def profile_column(name: str, data_type: str) -> Column:
        value = col(f"`{name}`")
        is_missing = value.isNull()
        if data_type in ("float", "double"):
            is_missing |= isnan(value)
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(is_missing).alias("missing_count"),
        )

    profiles = array(
        *(profile_column(name, data_type) for name, data_type in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))
