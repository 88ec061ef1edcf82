"""Static lookups for event classes and boroughs."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct, when

VEHICLE_ACCIDENT = "VEHICLE ACCIDENT"

# Keywords for event classes 0, 1 and 2, in order of precedence.
CLASS_KEYWORDS = ("AMBULANCE", VEHICLE_ACCIDENT, "FIRE")
POLICE_CLASS = len(CLASS_KEYWORDS)
EVENT_CLASSES = tuple(range(POLICE_CLASS + 1))


class Borough(NamedTuple):
    """A borough's bounding box and mean household income."""

    name: str
    south: float
    north: float
    west: float
    east: float
    mean_income: int


# Bounding boxes in degrees and mean incomes in dollars. The boxes overlap; the first match wins.
BOROUGHS = (
    Borough("Bronx", 40.7850, 40.9153, -73.9330, -73.7654, 69157),
    Borough("Brooklyn", 40.5704, 40.7395, -74.0421, -73.8330, 114302),
    Borough("Manhattan", 40.6804, 40.8820, -74.0479, -73.9070, 184058),
    Borough("Queens", 40.4895, 40.8012, -73.9626, -73.7004, 109287),
    Borough("Staten Island", 40.4774, 40.6512, -74.2590, -74.0346, 122431),
)


def classify_event(description: Column) -> Column:
    """Classify by case-sensitive keyword: 0 ambulance, 1 vehicle accident, 2 fire, 3 police.

    Descriptions that are null or match no keyword default to the police class.
    """
    matches = (
        when(description.contains(keyword), label)
        for label, keyword in enumerate(CLASS_KEYWORDS)
    )
    return coalesce(*matches, lit(POLICE_CLASS))


def lookup_borough(lat: Column, lon: Column) -> Column:
    """Return a point's (`borough`, `mean_income`) struct, or ('Unknown', 0) if no box matches."""

    def make_struct(name: str, income: int) -> Column:
        return struct(lit(name).alias("borough"), lit(income).alias("mean_income"))

    matches = (
        when(
            lat.between(borough.south, borough.north)
            & lon.between(borough.west, borough.east),
            make_struct(borough.name, borough.mean_income),
        )
        for borough in BOROUGHS
    )
    return coalesce(*matches, make_struct("Unknown", 0))
