"""Age bands used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, youngest first.
BAND_18_24, BAND_25_35, BAND_36_50, BAND_OVER_50 = "18-24", "25-35", "36-50", "+50"


def age_band_strict(age: Column) -> Column:
    """'18-24', '25-35', '36-50' or '+50'; NULL for a NULL age or one under 18."""
    return (F.when(age.between(18, 24), BAND_18_24)
            .when(age.between(25, 35), BAND_25_35)
            .when(age.between(36, 50), BAND_36_50)
            .when(age > 50, BAND_OVER_50))


def age_band_catch_all(age: Column) -> Column:
    """Every row gets a band: under 18 joins '18-24', a NULL age joins '+50'."""
    return (F.when(age <= 24, BAND_18_24)
            .when(age.between(25, 35), BAND_25_35)
            .when(age.between(36, 50), BAND_36_50)
            .otherwise(BAND_OVER_50))
