"""Check outcome and quality reports against hand-computed results on synthetic data."""

import pytest

from tests.support import assert_same_rows, make_claim, write_tables
from wardcast.plans.registry import QUERIES

CLAIMS = [
    make_claim(),
    make_claim(),
    make_claim(primaryconditiongroup="CHF", lengthofstay="2 days"),
    make_claim(providerid="p2", pcp="d2", dsfs="1- 2 months"),
    make_claim(memberid=2, providerid="p2", vendor="v2"),
    make_claim(memberid=2, providerid="p3", vendor="v3", pcp="d2"),
    make_claim(
        memberid=3, providerid="p3", vendor="v3", pcp="d2", primaryconditiongroup="CHF"
    ),
]

# Query name -> (filter condition, columns to select, expected rows).
EXPECTED = {
    "care_continuity": (
        "true",
        "memberid claim_count provider_count usual_provider_share continuity_index",
        [
            (1, 4, 2, 3 / 4, 3 * 2 / (4 * 3)),
            (2, 2, 2, 1 / 2, 0.0),
            (3, 1, 1, 1.0, None),
        ],
    ),
    "member_practice_counts": (
        "true",
        "memberid no_providers no_practices",
        [(1, 2, 1), (2, 2, 2), (3, 1, 1)],
    ),
    "provider_billing_groups": (
        "true",
        "providerid group_id group_providers group_vendors group_claims",
        [("p1", "p1", 2, 2, 5), ("p2", "p1", 2, 2, 5), ("p3", "p3", 1, 1, 2)],
    ),
    "vendor_repeat_billing": (
        "true",
        "vendor claim_count repeat_count members_affected repeat_share",
        [("v1", 4, 1, 1, 1 / 4), ("v2", 1, 0, 0, 0.0), ("v3", 2, 0, 0, 0.0)],
    ),
    "condition_outcome_rates": (
        "true",
        "primaryconditiongroup outcome_count admitted_count mean_days lift",
        [
            ("AMI", 2, 1, 3.0, 3 / 1.5),
            ("CHF", 2, 2, 4.0, 4 / 1.5),
            ("UTI", 0, 0, None, None),
        ],
    ),
    "condition_pair_outcomes": (
        "true",
        "condition_a condition_b outcome_count admitted_count mean_days",
        [("AMI", "CHF", 1, 1, 6.0)],
    ),
    "pcp_panel_outcomes": (
        "true",
        "pcp outcome_count admitted_count mean_days mean_claims",
        [("d1", 2, 1, 3.0, 3.0), ("d2", 1, 1, 2.0, 1.0)],
    ),
    "demographic_outcome_cube": (
        "total_level IN (5, 7)",
        "total_level sex outcome_count admitted_count total_days",
        [(5, "F", 4, 2, 7), (5, "M", 1, 1, 2), (5, None, 1, 0, 0), (7, None, 6, 3, 9)],
    ),
    "hospital_days_transitions": (
        "true",
        "days_y2 days_y3 member_count share",
        [(6, 1, 1, 1.0), (0, 0, 1, 0.5), (0, None, 1, 0.5), (2, None, 1, 1.0)],
    ),
    "member_month_panel": (
        "memberid = 1 AND month_no IN (1, 2, 4, 5)",
        "month_no claim_count claims_to_date claims_last_3",
        [(1, 3, 3, 3), (2, 1, 4, 4), (4, 0, 4, 1), (5, 0, 4, 0)],
    ),
    "top_utilizers": (
        "true",
        "member_rank memberid claim_share provider_count stay_days",
        [(1, 1, 4 / 7, 2, 2), (2, 2, 2 / 7, 2, 0), (3, 3, 1 / 7, 1, 0)],
    ),
    "two_year_history_features": (
        "year_mm = 'Y2'",
        "memberid_mm no_claims prev_no_claims prev_los_tot_known known_days",
        [(1, None, 4, 1, 6), (2, None, 2, 0, 0)],
    ),
    "matrix_row_counts": ("true", "matrix_rows training_rows", [(7, 6)]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        claims=CLAIMS,
        members=[(1, "80+", "F"), (2, "0-9", "F"), (3, "80+", "M")],
        hospital_days_y2=[(1, "0", "6"), (2, "0", "0"), (3, "0", "2"), (4, "0", "0")],
        hospital_days_y3=[(1, "0", "1"), (2, "0", "0")],
        target_members=[(1, "0", None)],
        condition_groups=[("AMI", "a"), ("CHF", "b"), ("UTI", "c")],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    condition, columns, expected = EXPECTED[name]
    assert_same_rows(
        QUERIES[name](spark, folder).filter(condition).select(columns.split()), expected
    )
