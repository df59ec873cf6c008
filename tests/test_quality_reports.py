"""Check data quality reports against hand-computed results on corrupt synthetic data."""

import pytest

from tests.support import assert_same_rows, make_claim, write_tables
from wardcast.plans.quality import queries


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corrupt"),
        claims=[
            make_claim(),
            make_claim(),
            make_claim(memberid=2, specialty="internal", paydelay="12.5"),
            make_claim(memberid=2, claim_year="Y2", specialty=None, paydelay="-1"),
            make_claim(memberid=9),
            make_claim(memberid=None, claim_year="y2"),
        ],
        members=[
            (1, "0-9", "M"),
            (1, "0-9", "M"),
            (2, "19-Oct", "f"),
            (None, None, None),
        ],
        hospital_days_y2=[(1, "0", "4"), (3, "0", "15+"), (4, "0", "0")],
    )


def test_quarantined_claims_list_invalid_columns(spark, folder):
    assert_same_rows(
        queries.claims_quarantine(spark, folder).select("memberid", "faults"),
        [
            (2, "specialty,paydelay"),
            (2, "paydelay"),
            (9, "memberid"),
            (None, "memberid,claim_year"),
        ],
    )


def test_nulls_and_negative_numbers_are_not_reported_as_unparseable(spark, folder):
    assert_same_rows(
        queries.unreadable_values_report(spark, folder),
        [
            ("claims", "claim_year", "y2", 1),
            ("claims", "specialty", "internal", 1),
            ("claims", "paydelay", "12.5", 1),
            ("members", "ageatfirstclaim", "19-Oct", 1),
            ("members", "sex", "f", 1),
            ("hospital_days_y2", "daysinhospital", "15+", 1),
        ],
    )


def test_key_audit_distinguishes_null_duplicate_and_orphan_ids(spark, folder):
    empty_tables = ("drug_counts", "lab_counts", "hospital_days_y3", "target_members")
    assert_same_rows(
        queries.input_key_audit(spark, folder),
        [
            ("claims", 6, 1, 3, 2, 2, 1, 1),
            ("members", 4, 1, 2, 1, 2, 1, 0),
            ("hospital_days_y2", 3, 0, 3, 0, 1, 0, 2),
            *[(table, 0, 0, 0, 0, 0, 0, 0) for table in empty_tables],
        ],
    )


def test_join_coverage_counts_unmatched_members_and_claims(spark, folder):
    assert_same_rows(
        queries.matrix_join_coverage(spark, folder)
        .filter("block = 'claims'")
        .drop("block"),
        [("Y1", 3, 1, 2, 2, 2), ("Y2", 0, 0, 0, 1, 1), ("Y3", 0, 0, 0, 0, 0)],
    )


def test_unknown_category_has_no_index_and_null_ranks_last_in_ties(spark, folder):
    categories_df = queries.category_vocabulary(spark, folder)
    assert_same_rows(
        categories_df.filter("column_name = 'specialty'").drop("column_name"),
        [(1, "Internal", 4, 2, 1), (2, "internal", 1, 1, None), (3, None, 1, 1, 13)],
    )


def test_duplicate_member_counts_twice_in_rows_and_labels(spark, folder):
    assert_same_rows(queries.matrix_row_counts(spark, folder), [(4, 4)])
    assert_same_rows(
        queries.label_profile(spark, folder), [(3, 8 / 3, (16 / 3) ** 0.5, 0, 4)]
    )
