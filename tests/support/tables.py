"""Factories for synthetic source rows, with defaults so that tests specify only the relevant columns."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from earmark.sources.schemas import SCHEMAS


def commitment(order_guid: str, note: str | None = "x_120_12_bob", **columns) -> dict:
    """Build an expired 2024 commitment for 10 units a month, using ``order_guid`` as the material ID."""
    return {
        "order_guid": order_guid,
        "fixed_demand_indicator": "Expired",
        "apo_product": order_guid,
        "apo_location": "A1",
        "quantity": 50,
        "reason_code": 90003,
        "date_from": "20240101",
        "date_to": "20250101",
        "account_number": "C1",
        "requestor_for_fixed": "ann",
        "fixreq_comments_note": note,
        "loaded_at": "2023-12-20",
        **columns,
    }


def line(
    material: str | None, quantity, doc_date: str | None = "2024-03-01", **columns
) -> dict:
    """Build an accepted order line matching the default commitment's account and plant."""
    return {
        "s_ord_num": "O1",
        "s_ord_item": 10,
        "doc_type": "ZOR",
        "doc_date": doc_date,
        "fiscyear": 2024,
        "salesorg": "2900",
        "ship_cond": "WC",
        "sold_to": "C1",
        "material": material,
        "plant": "A1",
        "cml_or_qty": quantity,
        "loaded_at": doc_date or "2024-03-01",
        **columns,
    }


def price(material: str, standard_price=2, **columns) -> dict:
    """Build a price row in the latest snapshot for a material with an active sales status."""
    return {
        "material": material,
        "sales_org": "2900",
        "week_of": "2025-06-30",
        "standard_price": standard_price,
        "std_price_unit": 1,
        "dchain_sales_status": "AC",
        "valid_from": "2020-01-01",
        **columns,
    }


def stock(material: str, on_hand, on_order=0, in_delivery=0, plant: str = "A1") -> dict:
    return dict(
        zip(
            SCHEMAS["stock_balances"].names,
            [material, plant, on_hand, on_order, in_delivery],
        )
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file. Dates, timestamps and decimals may be passed as strings."""
    schema = to_arrow_schema(SCHEMAS[table])
    assert all(set(row) <= set(schema.names) for row in rows)
    columns = {
        field.name: [_coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema), path)


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value)).replace(tzinfo=UTC)
    return value
