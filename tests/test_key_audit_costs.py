"""Check that the key audit compares full rows only for duplicate keys."""

from earmark.plans.audits.keys import repeated_key_audit
from tests.support.tables import commitment, stock
from tests.support.usage import collect_stage_metrics


def test_shuffles_only_hashes_for_unique_keys(spark, make_source):
    base_rows = [commitment(f"G{i}") for i in range(9000)]
    source = make_source(
        commitments=[*base_rows, commitment("G0"), commitment("G1", quantity=1)],
        stock_balances=[
            stock("M", 1),
            stock("M", 2),
            stock("M", 2),
            stock("M", 1, plant="A2"),
        ],
    )
    duplicates = []
    stages = collect_stage_metrics(
        spark, lambda: duplicates.extend(repeated_key_audit(spark, source).collect())
    )
    assert sorted(duplicates) == [
        ("commitments", "G0", "", 2, 1),
        ("commitments", "G1", "", 2, 2),
        ("stock_balances", "M", "A1", 3, 2),
    ]
    assert sum(stage.bytes_shuffled for stage in stages) < 16 * len(base_rows)
