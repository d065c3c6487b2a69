"""Source table schemas. Keys are not assumed to be unique or non-null."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_QUANTITY = DecimalType(18, 3)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "order_lines": _build_schema(
        s_ord_num=_TEXT,
        s_ord_item=IntegerType(),
        doc_type=_TEXT,
        doc_date=DateType(),
        fiscyear=IntegerType(),
        salesorg=_TEXT,
        ship_cond=_TEXT,
        sold_to=_TEXT,
        zzna_cd=_TEXT,
        material=_TEXT,
        plant=_TEXT,
        cml_or_qty=_QUANTITY,
        reason_rej=_TEXT,
        loaded_at=TimestampType(),
    ),
    "commitments": _build_schema(
        order_guid=_TEXT,
        fixed_demand_indicator=_TEXT,
        apo_product=_TEXT,
        apo_location=_TEXT,
        quantity=_QUANTITY,
        reason_code=IntegerType(),
        reason_code_descript=_TEXT,
        date_from=_TEXT,
        date_to=_TEXT,
        account_number=_TEXT,
        requestor_for_fixed=_TEXT,
        fixreq_comments_note=_TEXT,
        loaded_at=TimestampType(),
    ),
    "stock_balances": _build_schema(
        material_no=_TEXT,
        plant_no=_TEXT,
        un_restricted_units=_QUANTITY,
        open_sales_order_qty=_QUANTITY,
        open_delivery_qty=_QUANTITY,
    ),
    "material_weeks": _build_schema(
        material=_TEXT,
        sales_org=_TEXT,
        week_of=DateType(),
        standard_price=DecimalType(18, 4),
        std_price_unit=DecimalType(9, 0),
        dchain_sales_status=_TEXT,
        valid_from=DateType(),
    ),
    "item_master": _build_schema(
        material=_TEXT,
        item_description=_TEXT,
        french_description=_TEXT,
        ag_purchasing_group=_TEXT,
        ag_dchain_spec_status=_TEXT,
        product_category_manager_code=_TEXT,
        bod_code=_TEXT,
    ),
    "customer_accounts": _build_schema(
        customer=_TEXT,
        salesorg=_TEXT,
        customer_desc=_TEXT,
        zzna_cd=_TEXT,
        zzna_cd_desc=_TEXT,
    ),
    "customer_master": _build_schema(customer=_TEXT, customername=_TEXT),
    "seller_alignment": _build_schema(
        account=_TEXT,
        csg_desc=_TEXT,
        seller_username=_TEXT,
        seller_name=_TEXT,
        seller_email=_TEXT,
        manager_username=_TEXT,
        manager_name=_TEXT,
        manager_email=_TEXT,
    ),
    "employees": _build_schema(
        username=_TEXT,
        full_name=_TEXT,
        work_email=_TEXT,
        manager_username=_TEXT,
        manager_name=_TEXT,
        second_manager_username=_TEXT,
        second_manager_name=_TEXT,
    ),
    "plants": _build_schema(plant=_TEXT, plant_type=_TEXT, geo_region=_TEXT),
    "material_costs": _build_schema(
        material=_TEXT,
        unit_margin=DecimalType(18, 4),
        daily_holding_cost=DecimalType(18, 6),
        change_cost=DecimalType(18, 2),
        lead_time_days=IntegerType(),
    ),
    "transfer_lanes": _build_schema(
        from_plant=_TEXT, to_plant=_TEXT, unit_cost=DecimalType(18, 4)
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared source column is missing or has the wrong data type."""


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Return a message for each declared column of ``table`` that is missing or mistyped in ``actual_schema``."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    mismatches = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            mismatches.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            mismatches.append(
                f"{table}.{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return mismatches
