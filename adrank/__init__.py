"""Daily product recommendations for advertisers, computed with Spark.

``functions`` provides column expressions and ``operators`` builds DataFrame transformations from
them. ``sources`` reads and writes files and databases. ``plans`` and ``streaming`` compose these
into restartable jobs; ``analytics`` and ``learning`` analyze and extend the two rankings.
``queries`` exposes all of these as named queries over a directory of Parquet tables.
"""

from adrank.models import MODELS, TOP_CTR, TOP_PRODUCT, Model, model_named
from adrank.session import build_session

__all__ = ["MODELS", "TOP_CTR", "TOP_PRODUCT", "Model", "build_session", "model_named"]
