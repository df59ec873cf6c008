"""Test feature semantics against hand-computed cases. Each member illustrates one rule."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_claim, collect_records, write_tables
from wardcast.plans.features.claims import summarize_claims
from wardcast.plans.features.layout import MATRIX_COLUMNS, MODEL_FEATURES
from wardcast.plans.features.matrix import build_matrix, build_labelled_examples
from wardcast.sources.parquet import ParquetTables

CLAIMS = [
    make_claim(memberid=1, paydelay="10", dsfs="0- 1 month", charlsonindex="1-2"),
    make_claim(
        memberid=1,
        paydelay="162+",
        dsfs="9-10 months",
        charlsonindex="5+",
        providerid="",
    ),
    make_claim(memberid=1, claim_year="Y2"),
    make_claim(memberid=2, dsfs="0-1 month", providerid=None, vendor=None, pcp=None),
    make_claim(memberid=3, lengthofstay="1 day"),
    make_claim(memberid=3),
    make_claim(memberid=4, lengthofstay="8-12 weeks"),
    *[make_claim(memberid=5, suplos=flag) for flag in ("0", "1", None)],
    *[
        make_claim(memberid=6, primaryconditiongroup=code)
        for code in ("AMI", "AMI", None, "ami")
    ],
    make_claim(memberid=7, specialty="Pathology", placesvc="Home", proceduregroup="SO"),
    make_claim(memberid=7, specialty=None, placesvc=None, proceduregroup=None),
    make_claim(memberid=None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        claims=CLAIMS,
        members=[
            (1, "80+", "F"),
            (2, None, None),
            (3, "", "f"),
            (8, "0-9", "M"),
            (8, "10-19", "M"),
        ],
        lab_counts=[
            (1, "Y1", None, "2"),
            (1, "Y1", None, "10+"),
            (2, "Y1", None, None),
        ],
        drug_counts=[(1, "Y1", None, "7+"), (1, "Y1", None, "14")],
        hospital_days_y2=[(member_id, "0", "3") for member_id in (*range(1, 10), None)],
        hospital_days_y3=[(1, "1", "15"), (2, "N", "15+"), (3, "0", "-1")],
        target_members=[(1, "0", "9")],
    )
    return ParquetTables(spark, data_dir)


@pytest.fixture(scope="module")
def rows(tables):
    return collect_records(build_matrix(tables))


def filter_by_member_year(rows, member_id, year="Y1"):
    return [
        row for row in rows if (row["memberid_mm"], row["year_mm"]) == (member_id, year)
    ]


CASES = {
    "top code": (1, dict(paydelay_min=10, paydelay_max=162, paydelay_stdev=107.480231)),
    "months": (
        1,
        dict(dsfs_min=1, dsfs_max=10, dsfs_range=9, dsfs_ave=5.5, dsfs_stdev=6.363961),
    ),
    "comorbidity": (1, dict(charlsonindexi_range=4, charlsonindexi_stdev=2.828427)),
    "empty text is an id": (1, dict(no_claims=2, no_providers=2, no_vendors=1)),
    "counts compare as numbers": (
        1,
        dict(labcount_min=2, labcount_max=10, drugcount_max=14),
    ),
    "indicators": (1, dict(age85=1, age5=0, agemiss=0, sexfemale=1, sexmale=0)),
    "labels match exactly": (2, dict(dsfs_max=None, dsfs_range=None)),
    "one row has deviation 0": (2, dict(los_stdev=0, los_ave=None)),
    "null ids are not counted": (
        2,
        dict(no_providers=0, no_vendors=0, no_pcps=0, no_placesvcs=1),
    ),
    "null attributes": (2, dict(agemiss=1, sexmiss=1, age5=0, sexmale=0)),
    "flag without a missed join": (2, dict(labcount_months=1, labnull=1)),
    "one value has no deviation": (3, dict(los_stdev=None, los_ave=1)),
    "unlisted attributes": (3, dict(agemiss=0, sexmiss=0, sexfemale=0)),
    "undecodable stay is known": (4, dict(los_max=None, los_tot_known=1)),
    "stay totals": (
        5,
        dict(los_tot_unknown=1, los_tot_supressed=1, los_tot_known=0, no_claims=3),
    ),
    "unlisted category": (
        6,
        dict(pcg21=2, pcg29=1, pcg1=0, no_primaryconditiongroups=2),
    ),
    "slot numbers": (
        7,
        dict(sp12=1, sp13=1, ps8=1, ps9=1, pg16=1, pg18=1, no_specialities=1),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_hand_computed_features(rows, case):
    member_id, expected = CASES[case]
    (row,) = filter_by_member_year(rows, member_id)
    assert {name: row[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("member", [9, None])
def test_unmatched_row_has_null_features_except_missing_flags(rows, member):
    (row,) = filter_by_member_year(rows, member)
    assert [row[name] for name in MATRIX_COLUMNS[5:]] == [None] * 136 + [1, 1]


def test_duplicate_member_produces_two_rows(rows):
    assert sorted(
        (row["age5"], row["age15"]) for row in filter_by_member_year(rows, 8)
    ) == [(0, 1), (1, 0)]


def test_joins_same_year_claims_with_next_year_hospital_days(rows):
    columns = ("no_claims", "daysinhospital", "trainset")
    actual = [
        [filter_by_member_year(rows, 1, year)[0][name] for name in columns]
        for year in ("Y1", "Y2", "Y3")
    ]
    assert actual == [[2, 3, 1], [1, 15, 1], [None, None, 0]]


def test_claims_with_null_member_id_form_separate_group(tables):
    features_df = summarize_claims(tables["claims"]).filter(F.col("memberid").isNull())
    assert_same_rows(features_df.select("no_claims", "no_providers"), [(1, 1)])


def test_model_uses_139_features_excluding_keys_and_label():
    assert (len(MATRIX_COLUMNS), len(MODEL_FEATURES)) == (143, 139)
    excluded_columns = set(MATRIX_COLUMNS) - set(MODEL_FEATURES)
    assert excluded_columns == {"memberid_mm", "year_mm", "daysinhospital", "trainset"}


def test_labelled_examples_require_parseable_non_negative_days(tables):
    examples_df = build_labelled_examples(build_matrix(tables, ["Y2", "Y3"]))
    (example,) = collect_records(examples_df)
    assert example["label"] == pytest.approx(2.772589)
    values = dict(zip(MODEL_FEATURES, example["features"], strict=True))
    assert (values["claimstruncated"], values["pcg1"], values["labcount_max"]) == (
        1,
        0,
        -9999,
    )
