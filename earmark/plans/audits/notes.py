"""Recovery of commitment details from notes that do not follow the four-field format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import parse_integral
from earmark.operators.joins import lookup_join
from earmark.operators.versions import get_latest_records
from earmark.plans.report.commitments import (
    FREQUENCY_MONTHS,
    NOTE,
    NOTE_SEPARATOR,
    note_is_well_formed,
    with_parsed_fields,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.warehouse import Warehouse

_FREQUENCY_PATTERN = "|".join(map(str, FREQUENCY_MONTHS))
_AMOUNT_PATTERN = r"[0-9][0-9,.]*+[A-Za-z]{0,3}"
_SEPARATOR_PATTERN = r"[\s_/;|]++"

# Suffix patterns for malformed notes, in priority order. The capture groups are quantity, frequency and requestor.
LAYOUT_PATTERNS = {
    "ALL_THREE": rf"(?:^|[\s_/;|])({_AMOUNT_PATTERN}){_SEPARATOR_PATTERN}({_FREQUENCY_PATTERN}){_SEPARATOR_PATTERN}([A-Za-z][^\s_]*+)[\s_]*\z",
    "EXTRA_PIECES": r"_([^_]*+)_([^_]*+)_([^_]*+)\z",
    "NO_REQUESTOR": rf"_ *({_AMOUNT_PATTERN}) *_ *([0-9]++) *()\z",
    "NO_FREQUENCY": r"_([^_]*+)()_([^_]*+)\z",
    "QUANTITY_ONLY": rf"_ *({_AMOUNT_PATTERN}) *()()\z",
}


def malformed_note_recovery(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Recover fields from each current commitment whose note the reports cannot parse.

    The quantity always comes from the note, as does any numeric frequency, recognised or not. A missing
    frequency falls back to the requestor's most common value, then to the most common value overall;
    ``frequency_source`` records which was used. The requestor is normalised to the employee directory's spelling.
    ``repaired_note`` is a note that the reports would accept, or null when no quantity was found.
    """
    warehouse = Warehouse(spark, source, scope)
    latest_commitments = get_latest_records(
        warehouse.table("commitments"), ["order_guid"], "loaded_at"
    )
    frequency_counts = _frequency_usage(
        latest_commitments.filter(note_is_well_formed())
    )
    mode_expr = F.max(F.struct("notes", "forecast_frequency"))["forecast_frequency"]
    requestor_modes = frequency_counts.groupBy("requestor_key").agg(
        mode_expr.alias("habit")
    )
    global_mode = (
        frequency_counts.groupBy("forecast_frequency")
        .agg(F.sum("notes").alias("notes"))
        .select(mode_expr)
        .scalar()
    )

    parsed = _parse_note_suffixes(latest_commitments.filter(~note_is_well_formed()))
    parsed = lookup_join(
        lookup_join(parsed, _unambiguous_usernames(warehouse), "requestor_key"),
        requestor_modes,
        "requestor_key",
    )
    frequency_sources = {
        "NOTE": F.col("typed_frequency"),
        "REQUESTOR_HABIT": F.col("habit"),
        "COMMONEST": F.col("commonest"),
    }
    has_quantity = F.col("forecast_sale").isNotNull()
    frequency = F.coalesce(*frequency_sources.values())
    requestor = F.coalesce("username", "typed_requestor")
    repaired_note = F.concat_ws(
        NOTE_SEPARATOR,
        "free_text",
        "forecast_sale",
        frequency,
        F.coalesce(requestor, F.lit("")),
    )
    return parsed.withColumn("commonest", F.when(has_quantity, global_mode)).select(
        "order_guid",
        NOTE,
        "layout",
        "forecast_sale",
        frequency.alias("forecast_frequency"),
        F.coalesce(
            *(
                F.when(value.isNotNull(), name)
                for name, value in frequency_sources.items()
            )
        ).alias("frequency_source"),
        requestor.alias("requestor_racfid"),
        F.col("username").isNotNull().alias("requestor_listed"),
        F.when(has_quantity & frequency.isNotNull(), repaired_note).alias(
            "repaired_note"
        ),
    )


def _parse_note_suffixes(malformed_notes: DataFrame) -> DataFrame:
    matched_layout = F.coalesce(
        *(
            F.when(F.col(NOTE).rlike(pattern), name)
            for name, pattern in LAYOUT_PATTERNS.items()
        )
    )
    patterns = F.map_from_arrays(
        F.lit(list(LAYOUT_PATTERNS)), F.lit(list(LAYOUT_PATTERNS.values()))
    )
    capture_groups = enumerate(("quantity", "frequency", "requestor"), start=1)
    # Strip thousands separators and any unit suffix, as in '1,200ea'.
    cleaned_quantity = F.regexp_replace(
        "quantity", r",(?=[0-9]{3})|(?<=[0-9]) *[A-Za-z]{1,3} *\z", ""
    )
    return (
        malformed_notes.select("order_guid", NOTE, matched_layout.alias("layout"))
        .withColumn("pattern", patterns[F.col("layout")])
        .withColumns(
            {
                name: F.expr(f"regexp_extract({NOTE}, pattern, {group})")
                for group, name in capture_groups
            }
        )
        .select(
            "order_guid",
            NOTE,
            F.coalesce("layout", F.lit("UNREADABLE")).alias("layout"),
            F.trim(
                F.translate(
                    F.regexp_replace(NOTE, F.col("pattern"), ""), NOTE_SEPARATOR, " "
                )
            ).alias("free_text"),
            parse_integral(cleaned_quantity).alias("forecast_sale"),
            parse_integral(F.col("frequency")).alias("typed_frequency"),
            F.nullif(F.trim("requestor"), F.lit("")).alias("typed_requestor"),
            _requestor_key("requestor"),
        )
    )


def _frequency_usage(well_formed_notes: DataFrame) -> DataFrame:
    return (
        with_parsed_fields(well_formed_notes)
        .filter(F.col("forecast_frequency").isin(*FREQUENCY_MONTHS))
        .groupBy(_requestor_key("requestor_racfid"), "forecast_frequency")
        .agg(F.count("*").alias("notes"))
    )


def _unambiguous_usernames(warehouse: Warehouse) -> DataFrame:
    """Map each trimmed, upper-cased username to its original spelling, or to null if that is ambiguous."""
    unique_username = F.when(F.min("username") == F.max("username"), F.min("username"))
    return (
        warehouse.table("employees")
        .groupBy(_requestor_key("username"))
        .agg(unique_username.alias("username"))
    )


def _requestor_key(username_col: str) -> Column:
    return F.nullif(F.upper(F.trim(username_col)), F.lit("")).alias("requestor_key")
