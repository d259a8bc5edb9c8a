import random

import pytest

from tests.support import assert_same_rows, create_df, payment_rows, payments, to_tuples
from tillstone import jobs
from tillstone.errors import DataQualityError, MissingColumnsError
from tillstone.plans.complaints.table import (
    replace_complaints,
    upsert_complaints,
    with_outcomes,
)
from tillstone.plans.corrections import restate
from tillstone.plans.corrections.merge import merge_corrections
from tillstone.plans.payments import loadable_transactions
from tillstone.plans.transactions.daily import daily_totals
from tillstone.plans.warehouse.schema import COMPLAINTS, REJECTED_COMPLAINTS
from tillstone.sources.published import load_current_snapshot, publish
from tillstone.sources.tables import read_input


def corrections(spark, *changes):
    columns = "change_id", "source_id", "amount", "voided"
    rows = payment_rows(*(dict(zip(columns, change)) for change in changes))
    return create_df(spark, "payment_corrections", rows)


def export(spark, *complaints):
    """Build a synthetic complaint export from (complaint_id, company_response) pairs."""
    rows = [
        {
            "export_row": i,
            "complaint_id": key,
            "product": "Credit card",
            "company_response": response,
        }
        for i, (key, response) in enumerate(complaints)
    ]
    return create_df(spark, "complaint_exports", rows)


def test_later_merges_ignore_stale_changes(spark, tmp_path):
    def apply_changes(*changes):
        snapshot = merge_corrections(corrections(spark, *changes), str(tmp_path))
        return sorted(
            to_tuples(
                snapshot.table("payments"), "source_id", "amount", "last_change_id"
            )
        )

    publish(spark, str(tmp_path), payments=payments(spark, {}, {}, {}))
    first_batch = (10, 1, 11.0, None), (11, 2, 0.0, True), (12, 9, 99.0, False)
    expected = [(1, 11.0, 10), (3, 10.0, None), (9, 99.0, 12)]
    assert apply_changes(*first_batch) == expected
    assert apply_changes(*first_batch) == expected
    assert (
        apply_changes((5, 1, 5.0, False), (6, 2, 6.0, False), (7, 9, 0.0, True))
        == expected
    )
    assert (2, 22.0, 20) in apply_changes((20, 2, 22.0, False))


def test_restated_totals_match_full_recomputation(spark, awkward_data, tmp_path):
    payments_df, changes_df = (
        read_input(spark, awkward_data, t) for t in ("payments", "payment_corrections")
    )
    publish(spark, f"{tmp_path}/staged", payments=payments_df)
    merged_df = merge_corrections(changes_df, f"{tmp_path}/staged").table("payments")
    restate.write_daily_totals(payments_df, f"{tmp_path}/totals")
    for _ in range(2):
        totals_df = restate.restate_totals(
            payments_df, changes_df, f"{tmp_path}/totals"
        ).table(restate.TOTALS)
        assert_same_rows(totals_df, daily_totals(loadable_transactions(merged_df)))


def test_totals_match_merged_payments_with_out_of_order_batches(spark, tmp_path):
    staging, totals, landing = (
        f"{tmp_path}/{name}" for name in ("staged", "totals", "sent")
    )
    publish(spark, staging, payments=payments(spark, {}, {}, {}))
    jobs.write_daily_totals(spark, staging, totals)
    other_changes = [(20 + i, 3 + i % 4, float(i), i % 3 == 0) for i in range(18)]
    random.Random(0).shuffle(other_changes)
    newer_changes = [(10, 1, 100.0, False), (11, 2, 0.0, True)]
    stale_changes = [(5, 1, 7.0, False), (6, 2, 50.0, False)]
    for batch_id, changes in enumerate([newer_changes, stale_changes, []]):
        publish(
            spark,
            landing,
            payment_corrections=corrections(
                spark, *changes, *other_changes[batch_id::3]
            ),
        )
        restated_df = jobs.restate_daily_totals(spark, staging, landing, totals).table(
            restate.TOTALS
        )
        merged_df = jobs.merge_corrections(spark, landing, staging).table("payments")
        assert_same_rows(restated_df, daily_totals(loadable_transactions(merged_df)))


def test_restatement_removes_empty_groups_from_totals(spark, tmp_path):
    payments_df = payments(spark, {"type": "DEBIT"}, {})
    restate.write_daily_totals(payments_df, str(tmp_path))
    snapshot = restate.restate_totals(
        payments_df, corrections(spark, (1, 1, 0.0, True)), str(tmp_path)
    )
    assert to_tuples(snapshot.table(restate.TOTALS)) == [(1, "PAYMENT", 1, 10.0, 0)]
    assert to_tuples(snapshot.table(restate.RESTATEMENTS)) == [
        (1, "DEBIT", 1, 0, 10.0, 0.0, 0, 0)
    ]


def test_full_reload_replaces_all_rows_and_retains_rejected_rows(spark, tmp_path):
    replace_complaints(export(spark, ("1", "Open")), str(tmp_path))
    export_df = export(spark, ("7", "Open"), ("x", "Open"), (" 07.0", None))
    snapshot = replace_complaints(export_df, str(tmp_path))
    assert to_tuples(snapshot.table(COMPLAINTS)) == [
        (7, None, "Credit card", "", "", "", "", "")
    ]
    rejected = to_tuples(snapshot.table(REJECTED_COMPLAINTS), "id_text", "reason")
    assert_same_rows(rejected, [("7", "superseded"), ("x", "bad_id")])


def test_full_reload_reports_all_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="issue, state"):
        replace_complaints(
            export(spark, ("1", "")).drop("issue", "state"), str(tmp_path)
        )


def test_complaint_upsert_is_idempotent(spark, tmp_path):
    upsert_complaints(
        export(spark, ("1", "Open"), ("2", "Open"), ("3", "Open")), str(tmp_path)
    )
    updates_df = export(spark, ("2", "Open"), ("3", "Closed"), ("4", "Open"))
    first_snapshot, second_snapshot = (
        upsert_complaints(updates_df, str(tmp_path)) for _ in range(2)
    )
    expected = {1: "kept", 2: "unchanged", 3: "updated", 4: "inserted"}
    assert (
        dict(to_tuples(with_outcomes(first_snapshot), "complaint_id", "outcome"))
        == expected
    )
    assert len(first_snapshot.table(COMPLAINTS).columns) == 8
    assert_same_rows(
        second_snapshot.table(COMPLAINTS), first_snapshot.table(COMPLAINTS)
    )


def test_exact_duplicate_complaints_are_recorded_as_rejected(spark, tmp_path):
    export_df = export(spark, *[("7", "Open")] * 3, *[("7", "Closed")] * 2).drop(
        "export_row"
    )
    snapshot = replace_complaints(export_df, str(tmp_path))
    assert to_tuples(snapshot.table(COMPLAINTS), "resolution") == [("Open",)]
    rejected = to_tuples(snapshot.table(REJECTED_COMPLAINTS), "resolution", "reason")
    assert_same_rows(rejected, [("Open", "repeated"), ("Closed", "superseded")] * 2)


def test_upsert_with_primary_key_violation_is_not_published(spark, tmp_path):
    stored_df = replace_complaints(export(spark, ("1", "Open")), str(tmp_path)).table(
        COMPLAINTS
    )
    invalid_snapshot = publish(
        spark, str(tmp_path), {COMPLAINTS: stored_df.union(stored_df)}
    )
    with pytest.raises(DataQualityError, match="primary_key"):
        upsert_complaints(export(spark, ("2", "Open")), str(tmp_path))
    assert load_current_snapshot(spark, str(tmp_path)).number == invalid_snapshot.number
