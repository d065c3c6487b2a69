"""Audits for mistyped account numbers and accounts whose customer group has changed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import total
from earmark.operators.joins import lookup_join
from earmark.plans.report.errors import INVALID_ACCOUNT, get_errors_by_type
from earmark.plans.report.matching import get_current_track_codes
from earmark.plans.report.sales import attributable_lines
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

# A match key holds the position of the deleted character, or one of these sentinel values.
_EXACT_POSITION = 0
_UNPADDED_POSITION = -1


def account_number_suggestions(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Suggest customers that differ from an invalid account number only by padding or a single-character edit.

    Both sides are expanded into match keys that are equal only for a true match, so an account is
    never compared with a non-matching customer.
    """
    warehouse = Warehouse(spark, source, scope)
    invalid_accounts = (
        get_errors_by_type(warehouse, INVALID_ACCOUNT)
        .groupBy("account_number")
        .agg(F.count_distinct("order_guid").alias("commitment_count"))
    )
    customers = (
        warehouse.table("customer_master")
        .filter(F.col("customername").isNotNull())
        .groupBy(F.col("customer").alias("suggested_customer"))
        .agg(F.min("customername").alias("suggested_name"))
    )
    account_number = F.col("account_number")
    suggested_customer = F.col("suggested_customer")
    account_keys = materialize(
        invalid_accounts.select("*", F.inline(_typo_match_keys(account_number))),
        "search-keys",
    )
    customer_keys = customers.select(
        "*", F.inline(_customer_match_keys(suggested_customer))
    )
    return (
        lookup_join(
            customer_keys,
            account_keys,
            ["position", "rest"],
            "inner",
            account_number != suggested_customer,
        )
        .groupBy(
            "account_number", "suggested_customer", "suggested_name", "commitment_count"
        )
        .agg(
            F.when(F.min("position") == _UNPADDED_POSITION, "FORMAT")
            .otherwise("TYPO")
            .alias("match_type")
        )
        .select(
            "account_number",
            "suggested_customer",
            "match_type",
            "suggested_name",
            "commitment_count",
        )
    )


def track_code_drift(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarise sales not booked under the customer's current track code, which track code matching misattributes."""
    warehouse = Warehouse(spark, source, scope)
    lines = attributable_lines(warehouse).withColumnRenamed(
        "track_code", "booked_track_code"
    )
    accounts = get_current_track_codes(warehouse).withColumnRenamed(
        "track_code", "current_track_code"
    )
    has_drifted = ~F.col("booked_track_code").eqNullSafe(F.col("current_track_code"))
    return (
        lookup_join(lines, accounts, "sold_to", "inner", has_drifted)
        .groupBy("sold_to", "booked_track_code", "current_track_code")
        .agg(
            total("cml_or_qty").alias("drifted_qty"),
            F.count_distinct("s_ord_num").alias("order_count"),
            F.min("doc_date").alias("first_date"),
            F.max("doc_date").alias("last_date"),
        )
    )


def _customer_match_keys(text: Column) -> Column:
    deletion_keys = F.transform(
        _char_positions(text),
        lambda position: _match_key(position, _delete_char(text, position)),
    )
    return F.concat(
        deletion_keys,
        F.array(_match_key(F.lit(_EXACT_POSITION), text), _unpadded_key(text)),
    )


def _typo_match_keys(text: Column) -> Column:
    """Build keys that match the intended customer after a substitution, deletion or insertion at any position."""

    def build_edit_keys(position: Column) -> Column:
        remainder = _delete_char(text, position)
        return F.array(
            _match_key(position, remainder),
            _match_key(position, text),
            _match_key(F.lit(_EXACT_POSITION), remainder),
        )

    trailing_deletion_key = _match_key(F.length(text) + 1, text)
    return F.concat(
        F.flatten(F.transform(_char_positions(text), build_edit_keys)),
        F.array(trailing_deletion_key, _unpadded_key(text)),
    )


def _match_key(position: Column, remainder: Column) -> Column:
    return F.struct(position.alias("position"), remainder.alias("rest"))


def _unpadded_key(text: Column) -> Column:
    return _match_key(
        F.lit(_UNPADDED_POSITION),
        F.nullif(F.ltrim(F.trim(text), F.lit("0")), F.lit("")),
    )


def _char_positions(text: Column) -> Column:
    return F.slice(F.sequence(F.lit(1), F.length(text) + 1), 1, F.length(text))


def _delete_char(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, 1)
