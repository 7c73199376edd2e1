"""A small synthetic forum dataset with edge-case values that its table schemas allow."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from rowferry.jobs import forum

TEXTS = [
    "",
    " ",
    "NULL",
    '"',
    ",",
    "a\r\nb",
    "\r",
    "\n",
    "\\",
    "\ufeffx",
    "e\u0301",
    "\U0001f600",
]
TEXTS += ["plain", "Plain", "x" * 31, "x" * 32, '<p a="b">,\r\n' * 300]
NAMES = ["Id", "id", "a b", "a.b", 'q"q', "[b]]", "Größe", "é" * 32, "%s", " id"]
VALUES = {
    pa.string(): TEXTS,
    pa.bool_(): [True, False],
    pa.int16(): [0, 255],
    pa.int32(): [-(2**31), -1, 0, 7, 7, 40_000, 2**31 - 1],
    pa.float64(): [0.0, -0.0, 1e7, 5e-324, 1.7976931348623157e308, 0.1],
    pa.decimal128(18, 10): [
        Decimal(0),
        Decimal("-0.0000000001"),
        Decimal("99999999.9999999999"),
    ],
    pa.date32(): [date.min, date(1582, 10, 10), date.max],
    pa.binary(): [b"", b"\x00", b'\xff",\r\n' * 20],
}
IDS = [-(2**62), -101, -20, -1, *range(41), 100, 2**31, 2**53 + 1, 2**53 + 2, 2**62]
NON_NULL_COLUMNS = {
    **{name: ("id", *forum.SPECS[name].required) for name in forum.LARGE_TABLES},
    forum.REPLICA: ("id", "post_type_id", "score", "view_count", "created_at"),
    forum.USER_CHANGES: ("change_seq", "op", "user_id", "committed_at", "captured_at"),
}


def _generate_random_rows(
    rng: random.Random, table_name: str, schema: pa.Schema, count: int
) -> list[dict]:
    def generate_value(field: pa.Field):
        if field.name not in NON_NULL_COLUMNS[table_name] and rng.random() < 0.3:
            return None
        if field.type == pa.int64():
            return rng.choice([20, rng.choice(IDS), rng.choice(IDS)])
        if pa.types.is_timestamp(field.type):
            days = rng.choice([0, rng.randrange(900)])
            microsecond = rng.choice([0, 1, 999_999])
            return datetime(2024, 3, 10, 2, 30, 59, microsecond) - timedelta(days)
        return rng.choice(VALUES[field.type])

    keys = rng.sample(IDS, count)
    return [
        {**{f.name: generate_value(f) for f in schema}, schema.names[0]: key}
        for key in keys
    ]


def _generate_corrupt_copies(rng: random.Random, posts: list[dict]) -> list[dict]:
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.replace(microsecond=0)
        return None if value == "" else value

    normalized_posts = [
        {name: normalize_value(value) for name, value in post.items()} for post in posts
    ]
    return rng.choices(normalized_posts + normalized_posts + posts, k=len(posts))


def _generate_corrupt_files(
    rng: random.Random, files: list[dict], count: int
) -> list[dict]:
    def maybe_corrupt(content: str) -> str:
        offset = rng.randrange(len(content) + 1)
        with_insertion = (
            content[:offset]
            + rng.choice(['"', ",", "\r\n", "\n", "-", "9"])
            + content[offset:]
        )
        return rng.choice([content, content, content[:offset], with_insertion])

    file_names = [
        "t.csv",
        "t_part000.csv",
        "t_part001.csv",
        "t_part0001.csv",
        "t_part003.csv",
    ]
    return [
        {
            "file_id": file_id,
            "export_id": rng.choice([-1, 5, 5]),
            "file_name": rng.choice(file_names),
            "landed_at": datetime(2025, 1, 1),
            "content": maybe_corrupt(rng.choice(files)["content"]),
        }
        for file_id in rng.sample(IDS, count)
    ]
