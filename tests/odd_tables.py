"""Small synthetic test tables with a high density of edge-case values."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adrank import schemas
from adrank.models import TOP_CTR, TOP_PRODUCT
from adrank.queries.defaults import ADVERTISER, FIRST_DAY, RUN_DATE

SCHEMAS = {
    "ads_views": schemas.ADS_VIEWS_SCHEMA,
    "product_views": schemas.PRODUCT_VIEWS_SCHEMA,
    "advertisers": schemas.ADVERTISERS_SCHEMA,
    "stored_top_ctr": TOP_CTR.schema,
    "stored_top_product": TOP_PRODUCT.schema,
    "published_top_ctr": TOP_CTR.schema,
    "published_top_product": TOP_PRODUCT.schema,
    "ctr_snapshots": TOP_CTR.line_schema,
    "product_snapshots": TOP_PRODUCT.line_schema,
    "api_requests": schemas.API_REQUESTS_SCHEMA,
    "csv_uploads": schemas.CSV_UPLOADS_SCHEMA,
}

# The last two IDs sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    *(
        "007",
        "7",
        "NA",
        "null",
        "-",
        " ",
        "#a",
        "a",
        "A",
        "a ",
        " a",
        "a\\",
        'x"y,z',
        '""',
    ),
    *("two\nlines", "two\r\nlines", "caf\u00e9", "cafe\u0301", "\uff41", "\U0001f9e6"),
]
INVALID_DATES = [
    *(
        None,
        "",
        "junk",
        "2024-11",
        "20/11/2024",
        "2024-11-31",
        "0000-00-00",
        "2024-11-2",
    ),
    *(
        " 2024-11-20",
        "2024-11-20 ",
        "2024-11-20\n",
        "2024-11-20T00:00:00Z",
        "2024-11-20 00:00",
    ),
    *("2024-11-20 10:30:00", "2024-11-20 24:00:00", "2024-11-20T23:59:60"),
]

ACTIVE_ADVERTISERS = [
    ADVERTISER,
    "007",
    "NA",
    "a",
    "a ",
    'x"y,z',
    "\uff41",
    "\U0001f9e6",
    "rare",
    "silent",
]
LOGGED_ADVERTISERS = [
    *[ADVERTISER] * 6,
    *ACTIVE_ADVERTISERS[:-2],
    "7",
    "A",
    " A ",
    "former",
    "",
    None,
]
PRODUCTS = [*EDGE_CASE_IDS, *(f"p{i:02}" for i in range(25))]


def write_rows(path: Path, schema: StructType, rows: list[tuple]) -> None:
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write every table as Parquet, filling omitted trailing columns with nulls."""
    for name, schema in SCHEMAS.items():
        write_rows(output_dir / f"{name}.parquet", schema, rows.get(name, []))
    return str(output_dir)


def _generate_events(
    rng: random.Random, count: int, products: list[str]
) -> list[tuple]:
    choice = rng.choice
    days = [FIRST_DAY + timedelta(days=offset) for offset in range(-3, 23)]
    days += [*[RUN_DATE] * 8, date(1970, 1, 1), date(2031, 1, 1)]
    rows = []
    for _ in range(count):
        day = choice(days)
        date_str = choice(
            [
                *[f"{day}"] * 9,
                f"{day} 00:00:00",
                f"{day}T00:00:00",
                choice(INVALID_DATES),
            ]
        )
        # Align arrivals to three-hour intervals so many gaps are exactly six hours or just over.
        delay = timedelta(
            hours=3 * rng.randint(-1, 12), microseconds=choice([0, 0, 0, 1])
        )
        arrival_time = choice(
            [*[datetime(day.year, day.month, day.day) + delay] * 15, None]
        )
        rows.append(
            (
                choice(LOGGED_ADVERTISERS),
                choice([*products, "", None]),
                date_str,
                arrival_time,
            )
        )
    return rows + rows[: count // 20]


def _generate_stored_keys(rng: random.Random, outage_offsets: set[int]) -> list[tuple]:
    keys = [(date.min, "former", "p01"), (date.max, "former", "p01")]
    for advertiser in dict.fromkeys(filter(None, LOGGED_ADVERTISERS)):
        products = ["-"]
        for days_ago in sorted(set(range(-1, 14)) - outage_offsets):
            if rng.random() < 0.6:
                size = (
                    rng.randint(18, 26)
                    if advertiser == ADVERTISER
                    else rng.randint(1, 3)
                )
                advertiser_products = [
                    "-",
                    *(f"{advertiser.strip()}{i}" for i in range(4)),
                ]
                products = rng.sample(
                    advertiser_products if len(advertiser) < 3 else PRODUCTS, size
                )
            if advertiser == ADVERTISER or rng.random() < 0.75:
                keys += [
                    (RUN_DATE - timedelta(days=days_ago), advertiser, product)
                    for product in products
                ]
    return keys


def _generate_snapshot_lines(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    day_offsets = {1: [2], 2: [3], 3: [2, 5], 4: [1], 5: [2], 6: [6], 7: [40]}
    lines = [
        (
            file_id,
            RUN_DATE - timedelta(days=choice(day_offsets[file_id])),
            choice(ACTIVE_ADVERTISERS[:5]),
            choice(EDGE_CASE_IDS),
        )
        for file_id in rng.choices(list(day_offsets), k=500)
    ]
    lines += [
        (4, None, "a", "a"),
        (5, RUN_DATE, "a", ""),
        (6, RUN_DATE, "a", "x" * 256),
    ]
    lines += [(7, RUN_DATE, "a", "\U0001f9e6" * 255)]
    line_numbers = rng.sample(range(len(lines)), len(lines))
    return [
        (file_id, line_number, *key)
        for line_number, (file_id, *key) in zip(line_numbers, lines)
    ]
