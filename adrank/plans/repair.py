"""Repair the result tables after reruns, which upsert rows but never delete them."""

from pyspark.sql.functions import col

from adrank.models import LIST_SIZE, MODELS, Model, Rankings
from adrank.operators.stored_lists import list_audit_aggregates, trim_lists
from adrank.schemas import LIST_KEY
from adrank.session import run_concurrently
from adrank.sources.partitioned_table import collect_partition_values
from adrank.sources.store import Store


def trim_stored_lists(store: Store, k: int = LIST_SIZE) -> Rankings:
    """Delete placeholders from lists that have products and trim each list to ``k`` rows.

    Only date partitions with rows to delete are rewritten. Returns both result tables.
    """

    def trim_table(model: Model) -> None:
        table = store.table(model)
        list_stats = table.read().groupBy(*LIST_KEY).agg(*list_audit_aggregates(k))
        days = collect_partition_values(
            list_stats.filter(col("over_limit") | col("mixed"))
        )
        table.rewrite(days, lambda stored: trim_lists(stored, model, k))

    run_concurrently(store.spark, trim_table, MODELS)
    return store.rankings()
