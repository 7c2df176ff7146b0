"""Definitions of the two recommendation models."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adrank import schemas

LIST_SIZE = 20

# Sentinel product id for an empty recommendation list. In event logs it is an ordinary id.
PLACEHOLDER = "-"


@dataclass(frozen=True)
class Model:
    """Configuration of a model that ranks an advertiser's products."""

    name: str
    table: str
    score: str
    log: str
    schema: StructType = field(compare=False, repr=False)
    log_schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def metrics(self) -> list[str]:
        return [name for name in self.columns if name not in schemas.KEY]

    @property
    def placeholder(self) -> dict[str, str | int]:
        """Column values of the placeholder row for an empty list."""
        return {"product_id": PLACEHOLDER, **dict.fromkeys(self.metrics, 0)}

    @property
    def line_schema(self) -> StructType:
        """Schema of a snapshot file line: ``snapshot_id``, ``line_id`` and the ranking columns."""
        id_schema = schemas.build_schema(
            snapshot_id=schemas.COUNT, line_id=schemas.COUNT
        )
        return StructType(id_schema.fields + self.schema.fields)


TOP_CTR = Model(
    name="TOP_CTR",
    table="top_ctr",
    score="ctr",
    log="ads_views",
    schema=schemas.CTR_RANKING_SCHEMA,
    log_schema=schemas.ADS_VIEWS_SCHEMA,
)
TOP_PRODUCT = Model(
    name="TOP_PRODUCT",
    table="top_product",
    score="views",
    log="product_views",
    schema=schemas.VIEW_RANKING_SCHEMA,
    log_schema=schemas.PRODUCT_VIEWS_SCHEMA,
)
MODELS = (TOP_CTR, TOP_PRODUCT)

Rankings = Mapping[Model, DataFrame]


def model_named(name: str) -> Model:
    """Look up a model by exact name, raising ``ValueError`` if there is no match."""
    for model in MODELS:
        if model.name == name:
            return model
    raise ValueError(
        f"unknown model {name!r}; choose from {[model.name for model in MODELS]}"
    )
