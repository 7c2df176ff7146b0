"""Schemas and keys of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
COUNT = LongType()
RATE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()

# Key columns of a ranking row, an advertiser's daily list and an advertiser's product.
KEY = ("date", "advertiser_id", "product_id")
LIST_KEY = ("date", "advertiser_id")
PRODUCT_KEY = ("advertiser_id", "product_id")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ADVERTISERS_SCHEMA = build_schema(advertiser_id=TEXT)

# The logs store the event date as a string, which may be malformed.
ADS_VIEWS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=TEXT, received_at=TIMESTAMP_NTZ
)
PRODUCT_VIEWS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, date=TEXT, received_at=TIMESTAMP_NTZ
)

# Required columns for each feed's input files.
FEED_COLUMNS = {
    "ads_views": ("advertiser_id", "product_id", "type", "date"),
    "product_views": ("advertiser_id", "product_id", "date"),
    "advertisers": ("advertiser_id",),
}

CTR_RANKING_SCHEMA = build_schema(
    date=DATE,
    advertiser_id=TEXT,
    product_id=TEXT,
    click=COUNT,
    impression=COUNT,
    ctr=RATE,
)
VIEW_RANKING_SCHEMA = build_schema(
    date=DATE, advertiser_id=TEXT, product_id=TEXT, views=COUNT
)

API_REQUESTS_SCHEMA = build_schema(
    request_id=COUNT,
    requested_at=TIMESTAMP_NTZ,
    route=TEXT,
    advertiser_id=TEXT,
    model=TEXT,
)

CSV_UPLOADS_SCHEMA = build_schema(file_id=COUNT, feed=TEXT, body=TEXT)
