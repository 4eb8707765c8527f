"""Derive model features from customer profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import CATEGORY_INPUTS, CUSTOMER, PROFILE_INPUTS, VALIDITY_FLAGS
from encore.functions.codes import UNKNOWN, income_band
from encore.functions.values import flag


def profile_features(profiles: DataFrame) -> DataFrame:
    """Encode flags as 0 or 1, bucket income and fill null categories with 'Unknown'. Numeric nulls are preserved."""
    derived_cols = {
        name: F.col(name).cast("int") for name in (*VALIDITY_FLAGS, "is_parent")
    }
    derived_cols["has_dob"] = flag(F.col("birth_date").isNotNull())
    derived_cols["income_level"] = income_band(F.col("household_income"))
    features = profiles.withColumns(derived_cols).select(
        *CUSTOMER, *PROFILE_INPUTS, *CATEGORY_INPUTS
    )
    return features.fillna(UNKNOWN, CATEGORY_INPUTS)


def with_profiles(season_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join the profile features. Customers without a profile get 'Unknown' categories and null numeric values."""
    return season_rows.join(profile_features(profiles), list(CUSTOMER), "left").fillna(
        UNKNOWN, CATEGORY_INPUTS
    )
