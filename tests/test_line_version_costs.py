"""Check that full rows are shuffled only for order lines with multiple versions."""

import pytest

from earmark.operators.repeated_keys import DuplicateKeyBitmap
from earmark.streaming.order_lines import stream_order_line_versions
from tests.support.tables import line
from tests.support.usage import collect_stage_metrics


@pytest.mark.parametrize("index_bits", [1, 21])
def test_duplicate_key_bitmap_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, index_bits
):
    monkeypatch.setattr("earmark.operators.repeated_keys.WORD_INDEX_BITS", index_bits)
    df = spark.range(1100).selectExpr("nullif(id % 1000, 7) AS key")
    unique_keys, possible_duplicates = (
        [row.key for row in split_df.collect()]
        for split_df in DuplicateKeyBitmap(df).split(df, "key")
    )
    assert (
        len(unique_keys) + len(possible_duplicates) == 1100
        and possible_duplicates.count(None) == 2
        and min(unique_keys) >= 100
    )
    assert (len(possible_duplicates) == 200) == (index_bits == 21)


def test_shuffles_only_hashes_for_single_version_lines(spark, make_source):
    lines = [
        line(f"M{n}", n, f"2024-03-0{n % 3 + 1}", s_ord_num=f"O{n}", sold_to=f"C{n}")
        for n in range(9000)
    ]
    source = make_source(
        order_lines=[*lines, line("M", -1, s_ord_num="O0", loaded_at="2024-03-03")]
    )
    latest_rows = []
    stages = collect_stage_metrics(
        spark,
        lambda: latest_rows.extend(stream_order_line_versions(spark, source).collect()),
    )
    assert sorted(row.cml_or_qty for row in latest_rows) == [-1, *range(1, 9000)]
    assert sum(stage.bytes_shuffled for stage in stages) < 32 * len(lines)
