"""Synthetic raw tables for tests. All people, places and addresses are fictional."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us", tz="UTC")
_CUSTOMER_STRING_COLUMNS = [
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "postal_code",
    "country",
    "continent",
]
_CLIENT_FIELDS = [
    ("client_id", _ID),
    ("name", _TEXT),
    ("email", _TEXT),
    ("city", _TEXT),
]

SCHEMAS = {
    "sales_customers": [
        ("customerid", _ID),
        *((name, _TEXT) for name in _CUSTOMER_STRING_COLUMNS),
        ("registered_at", _TIME),
    ],
    "customer_updates": [
        ("customerid", _ID),
        *((name, _TEXT) for name in reversed(_CUSTOMER_STRING_COLUMNS)),
        ("registered_at", _TIME),
        ("exported_at", _TIME),
    ],
    "sales_franchises": [
        ("franchiseid", _ID),
        *((name, _TEXT) for name in ("name", "city", "country", "size")),
        ("opened_on", pa.date32()),
        ("floor_area", pa.decimal128(8, 2)),
        ("coords", pa.struct([("lat", pa.float64()), ("lon", pa.float64())])),
        ("services", pa.list_(_TEXT)),
    ],
    "geo_lookup": [("city", _TEXT), ("country", _TEXT), ("continent", _TEXT)],
    "city_sales": [
        ("sale_id", _ID),
        ("city", _TEXT),
        ("continent", _TEXT),
        ("amount", _ID),
        ("sold_at", _TIME),
        ("batch_no", pa.int32()),
    ],
    "merge_clients": _CLIENT_FIELDS,
    "merge_clients_update": _CLIENT_FIELDS,
    "client_feed": [
        ("change_id", _ID),
        *_CLIENT_FIELDS,
        ("changed_at", _TIME),
        ("batch_no", pa.int32()),
    ],
}

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)


def make_sale(
    sale_id: int,
    batch_no: int,
    amount: int | None,
    day: int | None = 0,
    city: str = "Port",
) -> dict:
    sold_at = None if day is None else MONDAY + timedelta(days=day)
    return dict(
        sale_id=sale_id,
        city=city,
        continent="AF",
        amount=amount,
        sold_at=sold_at,
        batch_no=batch_no,
    )


def make_change(
    change_id: int, hour: int, name: str | None, batch_no: int = 1, client_id: int = 1
) -> dict:
    changed_at = MONDAY + timedelta(hours=hour)
    return dict(
        change_id=change_id,
        client_id=client_id,
        name=name,
        changed_at=changed_at,
        batch_no=batch_no,
    )


def append_raw_file(data_dir: Path, table_name: str, rows: list[dict]) -> Path:
    """Append a Parquet file to a raw table's directory. Columns missing from a row are written as null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])),
        table_dir / "_incomplete",
    )
    return (table_dir / "_incomplete").rename(path)


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], num_files: int = 1
) -> str:
    """Write all raw tables, each split round-robin across `num_files` files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part in range(num_files):
            append_raw_file(
                data_dir, table_name, tables.get(table_name, [])[part::num_files]
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables of up to a few hundred rows, sampled from small pools of edge-case values to force collisions."""
    choice = random.Random(seed).choice
    ids = [None, None, 0, -1, -(2**63), 2**63 - 1, 2**32, *range(1, 40)]
    names = [
        None,
        "",
        " ",
        "Zoé",
        "Zoe\u0301",
        "zoé",
        "Ян",
        "O'Hara",
        'a "b"\t\n\\',
        "\uffff",
        "🙂",
    ]
    names.append("long " * 2000)
    cities = [
        None,
        "",
        "Okwambé",
        "Okwambe\u0301",
        "okwambé",
        "N'Tsavoru",
        "Quorvane",
        "Quorvane ",
        "null",
        "${x}",
    ]
    countries = [
        None,
        "",
        " ",
        "Orléa",
        "Orle\u0301a",
        " orléa ",
        "\tOrléa",
        "Vest",
        "VEST",
        "Тир",
        "Solo",
    ]
    continents = [None, "", "AF", "AF", "AF", "af", "AF ", "EU", "NA"]
    emails = [
        None,
        "",
        "  ",
        "É@x.example",
        "é@x.example",
        "\ta1@x.example",
        " A1@X.example ",
    ]
    emails += [f"a{i}@x.example" for i in range(400)]
    # Timestamps on both sides of UTC midnight and the Unix epoch, plus two with the same New York local time (DST).
    timestamps = [
        None,
        MONDAY,
        MONDAY - timedelta(microseconds=1),
        MONDAY + timedelta(days=40),
    ]
    timestamps += [
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    timestamps += [
        datetime(2024, 11, 3, 5, 30, tzinfo=UTC),
        datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
    ]
    batches = [-3, 0, 2, 10]

    def build_location() -> dict:
        return {
            "city": choice(cities),
            "country": choice(countries),
            "continent": choice(continents),
        }

    def build_customer(id_) -> dict:
        person = {
            "first_name": choice(names),
            "last_name": choice(names),
            "email": choice(emails),
            "address": choice(names),
        }
        return {
            "customerid": id_,
            **person,
            **build_location(),
            "registered_at": choice(timestamps),
            "exported_at": MONDAY,
        }

    def build_client(id_) -> dict:
        email = choice([None, None, None, None, choice(emails[:9]), choice(emails)])
        return {
            "client_id": id_,
            "name": choice(names[:4]),
            "email": email,
            "city": choice(cities[:4] + ["Nowhere"]),
        }

    def build_franchise() -> dict:
        return {
            "franchiseid": choice(ids[:14]),
            "name": choice(names),
            "city": choice(cities),
            "country": choice(countries[:-1] + ["Shops only"]),
            "size": choice([None, "", "S", "s", "XL"]),
            "opened_on": choice([None, date(1999, 12, 31)]),
            "floor_area": choice([None, Decimal("0.10"), Decimal("999999.99")]),
            "coords": choice(
                [None, {"lat": None, "lon": None}, {"lat": -1.5, "lon": 2.25}]
            ),
            "services": choice([None, [], [None], ["b", "a", "b"]]),
        }

    def build_sale() -> dict:
        return {
            "sale_id": choice([*ids[2:], *range(100, 300)]),
            "city": choice(cities + ["Unlisted"]),
            "continent": choice(continents),
            "amount": choice([None, None, 0, 1, -7, 125, 10**12]),
            "sold_at": choice(timestamps),
            "batch_no": choice(batches),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + [choice(rows) for _ in range(len(rows) // 5)]

    unique_ids = ids[2::2] + list(range(60, 70))
    feed_ids = ids + list(range(60, 75))
    changes = [
        {
            "change_id": i,
            **build_client(choice(feed_ids)),
            "changed_at": choice(timestamps[:4]),
            "batch_no": choice(batches),
        }
        for i in range(-5, 200)
    ]
    changes.append({"change_id": 999, **build_client(None), "batch_no": 5})
    null_id_rows = [{"country": "No ids", "continent": "AF", "city": "Quorvane"}]
    return {
        "sales_customers": add_duplicates(
            [build_customer(choice(ids)) for _ in range(200)]
        )
        + null_id_rows,
        "customer_updates": [build_customer(id_) for id_ in unique_ids],
        "sales_franchises": add_duplicates([build_franchise() for _ in range(60)])
        + null_id_rows,
        "geo_lookup": add_duplicates([build_location() for _ in range(40)])
        + [{"city": "Port Zhelumi"}, {"continent": "AF"}],
        "city_sales": add_duplicates([build_sale() for _ in range(400)]),
        "merge_clients": add_duplicates([build_client(choice(ids)) for _ in range(50)]),
        "merge_clients_update": [build_client(id_) for id_ in unique_ids],
        "client_feed": add_duplicates(changes),
    }


def generate_skewed_tables(num_rows: int) -> dict[str, list[dict]]:
    """Generate skewed tables of about `num_rows` rows, where one id, location or duplicate row makes up a third or more.

    The first third of each table consists of duplicates of one row. The second third has distinct ids but
    shares one location and one email address. The rest is evenly distributed.
    """

    def build_skewed_rows(row_factory, count: int = num_rows) -> list[dict]:
        third = count // 3
        hot_key_rows = [row_factory(id_, 0) for id_ in range(1, third)]
        return (
            [row_factory(0, 0)] * third
            + hot_key_rows
            + [row_factory(id_, id_) for id_ in range(third, 2 * third)]
        )

    def build_location(key: int) -> dict:
        return {
            "city": f"City {key % 997}",
            "country": f"Land {key % 997 % 89}",
            "continent": "AF",
        }

    def build_customer(id_: int, key: int) -> dict:
        return {
            "customerid": id_,
            "first_name": f"N{id_}",
            "email": f"c{key}@x.example",
            **build_location(key),
        }

    def build_client(id_: int, key: int) -> dict:
        return {
            "client_id": id_,
            "name": f"N{id_}",
            "email": f"c{key}@x.example",
            **build_location(key),
        }

    def build_sale(id_: int, key: int) -> dict:
        return {
            "sale_id": id_,
            "amount": id_,
            "sold_at": MONDAY,
            "batch_no": key % 2,
            **build_location(key),
        }

    def build_change(id_: int, key: int) -> dict:
        change_metadata = {
            "change_id": id_,
            "changed_at": MONDAY + timedelta(seconds=id_),
            "batch_no": id_ % 2,
        }
        return {**build_client(key, key), "name": f"V{id_}", **change_metadata}

    updated_ids = range(0, num_rows, 7)
    return {
        "sales_customers": build_skewed_rows(build_customer),
        "customer_updates": [build_customer(id_, id_ + 1) for id_ in updated_ids],
        "sales_franchises": build_skewed_rows(
            lambda id_, key: {"franchiseid": id_, "size": "S", **build_location(key)}
        ),
        "geo_lookup": build_skewed_rows(lambda _, key: build_location(key % 800)),
        "city_sales": build_skewed_rows(build_sale),
        "merge_clients": build_skewed_rows(build_client),
        "merge_clients_update": [build_client(id_, id_ + 1) for id_ in updated_ids],
        "client_feed": build_skewed_rows(build_change),
    }
