"""Small synthetic shop datasets, written as Parquet data directories."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from intentcast.config import SAVED_CUTOFFS
from intentcast.functions.encoding import AGE_BANDS
from intentcast.sources.schemas import TABLES


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(TABLES[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_shop(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_event(
    user, sku, time: str | datetime, kind: int, cate=8, brand=1, late=0
) -> tuple:
    """Build an `actions` row ingested `late` days after its event time."""
    event_time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return (
        user,
        sku,
        event_time,
        None,
        kind,
        cate,
        brand,
        event_time.date() + timedelta(late),
    )


def make_line_rows(file_name: str, *lines: str | bytes) -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def tiny_shop() -> dict[str, list[tuple]]:
    """Return a dataset of three users and two products, small enough to verify by hand."""
    first_cutoff = SAVED_CUTOFFS[0]
    return {
        "actions": [
            make_event(1, 11, "2016-03-20 12:00", kind=4),
            make_event(1, 11, "2016-04-02 00:00", kind=1, brand=None),
            make_event(3, 10, "2016-04-05 12:00", kind=1),
            make_event(1, 10, "2016-04-08 00:00", kind=2),
            make_event(1, 10, "2016-04-08 10:00", kind=1),
            make_event(1, 10, "2016-04-08 10:00", kind=1, late=30),
            make_event(2, 10, "2016-04-08 20:00", kind=9, brand=2),
            make_event(None, 10, "2016-04-10 08:00", kind=3),
            make_event(1, 11, "2016-04-10 09:00", kind=1),
            make_event(1, 10, "2016-04-10 12:00", kind=4),
            make_event(3, 10, "2016-04-14 00:00", kind=4),
        ],
        "users": [
            (1, "26-35岁", 0, 5, date(2016, 3, 30)),
            (2, None, None, 0, date(2016, 4, 9)),
            (3, "-1", 1, 1, date(2016, 4, 10)),
        ],
        "products": [(10, 1, 1, 1, 8, 1), (11, 4, None, None, 8, 1)],
        "sku_comments": [
            (date(2016, 4, 1), 10, 2, 1, 0.5),
            (date(2016, 4, 10), 10, 3, None, None),
            (date(2016, 4, 11), 10, None, 0, None),
            (date(2016, 4, 11), 11, None, None, None),
        ],
        "model_scores": [
            (first_cutoff, 1, 11, 0.9),
            *(
                (cutoff, *score)
                for cutoff in SAVED_CUTOFFS
                for score in [(1, 10, 0.9), (1, 11, 0.5), (2, 10, 0.6), (3, 10, 0.0)]
            ),
        ],
    }


def edge_case_shop() -> dict[str, list[tuple]]:
    """Generate a dataset of edge cases.

    Covers ties, midnight boundaries, nulls, duplicates, unknown action types, extreme IDs,
    and key skew from one hot user and one hot product.
    """
    rng = random.Random(7)
    users = [-5, 0, *range(1, 30), 2**62]
    skus = [-1, *range(100, 118), 2**61]
    time_offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(hours=12),
        timedelta(1, 0, -1),
    ]

    actions = []
    for _ in range(2500):
        days = rng.randrange(-2, 81) if rng.random() < 0.3 else rng.randrange(55, 81)
        row = make_event(
            1 if rng.random() < 0.3 else rng.choice([*users, None]),
            100 if rng.random() < 0.3 else rng.choice(skus),
            datetime(2016, 2, 1) + timedelta(days) + rng.choice(time_offsets),
            kind=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 6, 0, 7, -3]),
            cate=rng.choice([8, 8, 8, 5, None]),
            brand=rng.choice([1, 1, 2, 2**40, None]),
            late=rng.choice([0] * 8 + [2, 40]),
        )
        if not (row[0] == 1 and row[4] == 4):
            actions.append(row)
    actions += [
        (*row[:-1], row[-1] + timedelta(rng.choice([0, 35]))) for row in actions[::9]
    ]
    actions += [
        make_event(50, 100, "2016-04-10 08:00", kind=9),
        make_event(51, 101, "2016-04-10 08:00", kind=1, brand=None),
        make_event(None, 300, "2016-04-10 08:00", kind=1),
        make_event(52, 102, "2016-03-16 00:00", kind=2),
    ]

    tenures = [-1, 0, 9, 10, 29, 30, 59, 60, 119, 120, 359, 360, None]
    age_labels = [*AGE_BANDS, None, "", " 26-35岁", "２６-３５岁"]
    user_rows = [
        (
            user,
            age_labels[index % len(age_labels)],
            rng.choice([0, 1, 2, 7, None]),
            rng.choice([0, 1, 2, 3, 4, 5, None]),
            (
                None
                if (days := tenures[index % 13]) is None
                else date(2016, 4, 9) - timedelta(days)
            ),
        )
        for index, user in enumerate(users[3:] + [999])
    ]
    attribute_codes = [-1, 1, 2, 3, 4, None]
    products = [
        (
            sku,
            *rng.choices(attribute_codes, k=3),
            rng.choice([8, 5, None]),
            rng.choice([1, 2, None]),
        )
        for sku in skus[:-4] + [999]
    ]
    comments = [
        (
            date(2016, 3, 28) + timedelta(days),
            sku,
            rng.choice([0, 1, 2, 3, 4, 9, None]),
            rng.choice([0, 1, None]),
            rng.choice([0.0, 0.25, 0.5, None]),
        )
        for sku in skus[2:] + [998]
        for days in rng.sample(range(24), 4)
    ]
    comments += comments[::5] + [(date(2016, 4, 1), 100, None, None, None)]
    scores = [
        (cutoff, user, sku, rng.choice([0.0, 0.0, 0.1, 0.2, 0.3, 0.7, 1.0]))
        for cutoff in (date(2016, 3, 21), *SAVED_CUTOFFS)
        for user in users
        for sku in skus[:6]
        for _ in range(rng.choices([0, 1, 2], [1, 30, 4])[0])
    ]
    return {
        "actions": actions,
        "users": user_rows,
        "products": products,
        "sku_comments": comments,
        "model_scores": scores,
        **DELIVERIES,
    }


def shop_with_signal() -> dict[str, list[tuple]]:
    """Extend the edge-case dataset with users whose cart adds predict an order 3-5 days later."""
    rng = random.Random(11)
    shop = edge_case_shop()
    for _ in range(5000):
        user = rng.randrange(1000, 2500)
        sku = rng.randrange(100, 118)
        browse_time = datetime(2016, 3, 24) + timedelta(days=rng.uniform(0, 23))
        shop["actions"].append(make_event(user, sku, browse_time, kind=1))
        if added_to_cart := rng.random() < 0.3:
            shop["actions"].append(make_event(user, sku, browse_time, kind=2))
        if rng.random() < (0.8 if added_to_cart else 0.02):
            shop["actions"].append(
                make_event(
                    user, sku, browse_time + timedelta(rng.uniform(3, 5)), kind=4
                )
            )
    return shop


# Synthetic CSV lines, many of them intentionally malformed.
DELIVERIES = {
    "action_lines": make_line_rows(
        "march.csv",
        "user_id,sku_id,time,model_id,type,cate,brand",
        "17.0,5,2016-03-27 00:00:00,,1,8,NULL",
        "17.0,5,2016-03-27 00:00:00,,1,8,NULL",
        "",
        "\r",
        ",5,2016-02-29 23:59:59,-0,9,008,9223372036854775807\r",
        "17,5,2016-03-01 10:00:00,,1,8,1\r\r",
        "17,5,0001-01-01 00:00:00,,1,8,1",
        "17,5,1582-10-10 12:00:00,,1,8,1",
        "17,5,9999-12-31 23:59:59,,1,8,1",
        "17,5,2016-02-30 10:00:00,,1,8,1",
        "17,5,2016-03-01 23:59:60,,1,8,1",
        "17,5,2016-03-01 24:00:00,,1,8,1",
        "17,5,2016-03-01,,1,8,1",
        "17,5,2016-03-01 10:00:00,,2147483648,8,1",
        "17,5,2016-03-01 10:00:00,,1,8,9223372036854775808",
        "17.00,5,2016-03-01 10:00:00,,1,8,1",
        "+17,5,2016-03-01 10:00:00,,1,8,1",
        " 17,5,2016-03-01 10:00:00,,1,8,1",
        "１７,5,2016-03-01 10:00:00,,1,8,1",
        "null,5,2016-03-01 10:00:00,,1,8,1",
        "1e3,,2016-03-01 10:00:00,,1,8,1",
        "17,NULL,2016-03-01 10:00:00,,1,8,1",
        ",,,,,,",
        "17,5,2016-03-01 10:00:00,,1,8",
        "17,5,2016-03-01 10:00:00,,1,8,1,",
        "17,5,2016-03-01 10:00:00,,1,8,1" * 3000,
        "user_id,sku_id,time,model_id,type,cate,brand",
    )
    + make_line_rows(
        "april.csv",
        "brand,cate,type,model_id,time,sku_id,user_id\r",
        "1,8,4,216,2016-04-01 10:00:00,5,17\r",
    ),
    "user_lines": make_line_rows(
        "users.csv",
        b"age,user_reg_tm,user_id,user_lv_cd,sex\r",
        "26-35岁,2016-02-29,7.0,5,NULL\r".encode("gbk"),
        " ２６-３５岁 ,,7,,".encode("gbk"),
        b"",
        b"\r",
        b"26-35\xcb,2016-01-01,8,1,1",
        b"\xff,too,few",
        b"-1,2015-02-29,8,1,1",
        b"-1,2016-01-01,8,1,2147483648",
        b"-1,2016-01-01,NULL,1,1",
        b"-1,2016-01-01,8,1",
        b"age,user_reg_tm,user_id,user_lv_cd,sex",
    ),
    "product_lines": make_line_rows(
        "a.csv",
        "sku_id,a1,a2,a3,cate,brand",
        "100,1,1,1,8,1",
        "100,2,,NULL,8,7.0",
        "101,one,1,1,8,1",
        ",1,1,1,8,1",
        "700,-1,-1,-1,5,3",
    )
    + make_line_rows(
        "B.csv", "brand,cate,a3,a2,a1,sku_id\r", "9,9,2,2,2,700\r", "9,9,2,2,2,701\r"
    ),
    "comment_lines": make_line_rows(
        "reviews.csv",
        "bad_rate,dt,sku_id,comment_num,has_bad",
        "0.5,2016-04-01,100,2,1",
        ",2016-04-01,100,3.0,",
        "1,2016-05-02,100,4,1",
        "1,1582-10-10,100,4,1",
        ".5,2016-05-09,100,4,1",
        "inf,2016-05-09,100,4,1",
        "0.5,2016-04-31,100,4,1",
        "0.5,2016-5-9,100,4,1",
        "0.5,,100,4,1",
    ),
}
