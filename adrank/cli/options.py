"""Shared CLI options and output helpers."""

import argparse
import json
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from adrank.models import LIST_SIZE, MODELS
from adrank.operators.lookups import HISTORY_DAYS
from adrank.session import build_session
from adrank.sources.database import ID_WIDTH, Database
from adrank.streaming.cells import DEFAULT_NUM_BUCKETS

Arguments = argparse.Namespace


def json_file(path: str) -> dict[str, str]:
    """Load settings from a JSON file, which keeps passwords off the command line."""
    try:
        return {
            name: str(value)
            for name, value in json.loads(Path(path).read_text()).items()
        }
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


OPTIONS = {
    "--ads-views": dict(required=True, help="file or folder with the ad events"),
    "--product-views": dict(
        required=True, help="file or folder with the product views"
    ),
    "--advertisers": dict(
        required=True, help="CSV file or folder with the active advertisers"
    ),
    "--parquet-logs": dict(
        action="store_true", help="the logs are Parquet, as 'stage' writes it"
    ),
    "--date-format": dict(
        help="Spark datetime pattern of the CSV logs' dates, if not ISO"
    ),
    "--single-line": dict(
        action="store_true", help="no field has a line break: split large files"
    ),
    "--read-whole": dict(
        action="store_true", help="parse all CSV files anew; file none by day"
    ),
    "--store": dict(
        required=True, help="folder of the staged logs, snapshots and result tables"
    ),
    "--results": dict(
        required=True, help="a store's folder, or the JDBC URL of a database"
    ),
    "--url": dict(required=True, help="JDBC URL of the database"),
    "--publish-to": dict(
        help="JDBC URL of a database that is to get the day's rankings"
    ),
    "--id-width": dict(
        type=int, default=2000, help="the most characters that an id may have"
    ),
    "--properties": dict(
        type=json_file, default={}, help="JSON file with connection settings"
    ),
    "--tables": dict(
        nargs=2, default=(), help="the database's TOP_CTR and TOP_PRODUCT tables"
    ),
    "--replace-days": dict(
        action="store_true", help="delete rows that a stored day no longer has"
    ),
    "--date": dict(type=date.fromisoformat, help="the day, today by default"),
    "--first": dict(type=date.fromisoformat, required=True, help="the first day"),
    "--last": dict(type=date.fromisoformat, required=True, help="the last day"),
    "--days": dict(type=int, default=HISTORY_DAYS, help="how many days to look back"),
    "--list-size": dict(
        type=int, default=LIST_SIZE, help="products per advertiser and day"
    ),
    "--source": dict(required=True, help="folder in which the files arrive"),
    "--skip-resent": dict(
        action="store_true", help="take only one of each set of equal files"
    ),
    "--csv": dict(
        action="store_true", help="the arriving files are headed CSV, not Parquet"
    ),
    "--output": dict(required=True, help="folder to write to"),
    "--every": dict(
        default="1 minute", help="time between batches, such as '10 minutes'"
    ),
    "--forget-after": dict(
        help="how long a row waits for its partner, such as '30 days'"
    ),
    "--buckets": dict(
        type=int,
        default=DEFAULT_NUM_BUCKETS,
        help="parts of a day that are rewritten apart",
    ),
    "--drain": dict(
        action="store_true", help="stop once the files present are processed"
    ),
    "advertiser": dict(help="an advertiser id"),
    "model": dict(choices=[model.name for model in MODELS]),
    "log": dict(choices=[model.log for model in MODELS]),
}


def build_database(url: str, args: Arguments, id_width: int = ID_WIDTH) -> Database:
    """Build a ``Database`` for ``url`` from the ``--properties`` and ``--tables`` options."""
    tables = dict(zip(MODELS, args.tables))
    return Database(build_session(), url, args.properties, tables, id_width=id_width)


def print_json(df: DataFrame) -> None:
    """Collect a small DataFrame, such as a lookup or rejection report, and print JSON lines."""
    json_df = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (json_line,) in json_df.collect():
        print(json_line)
