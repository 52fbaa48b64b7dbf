"""Publishing payer tables: every rule holds afterwards, and every row is accounted for."""

import pytest

from payerlens.plans.refresh import refresh_payer_tables, set_aside
from payerlens.sources.csv_feed import accepted_rows
from payerlens.sources.tables import PAYER_TABLES, Tables, payer_schema

# Made-up rows: the id, then the other columns that matter.
GIVEN = {
    "members": [("M1",), ("M1",), ("M2", {"name": "Ann"}), ("M2", {"name": "Ann B"}), ("M3",)],
    "providers": [("P1",), ("P2", {"npi": "1"}), ("P2", {"npi": "2"})],
    "medical_claims": [
        ("C1", {"member_id": "M1", "provider_id": "P1"}),
        ("C2", {"member_id": "M2", "provider_id": "P2"}),
        ("C3", {"member_id": "M1", "provider_id": "P2"}),
        ("C4", {}),
        ("C5", {"member_id": "M9"}),
        ("C5", {"member_id": "M8"}),
    ],
    "pharmacy_claims": [("R1", {"member_id": "M3", "prescriber_id": "P9"}), ("R2", {"member_id": "M2"})],
}
DELIVERED = {"members": [("M4",)], "medical_claims": [("C6", {"member_id": "M4", "provider_id": "P1"}), ("C1", {"member_id": "M1", "provider_id": "P1"})]}


def table(spark, name, rows):
    schema = payer_schema(name)
    key = schema[0].name
    full = [{key: r[0], **(r[1] if len(r) > 1 else {})} for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in full], schema)


def test_rows_are_set_aside_for_the_first_reason(spark, tmp_path):
    given = {n: table(spark, n, rows) for n, rows in GIVEN.items()}
    delivered = {n: table(spark, n, rows) for n, rows in DELIVERED.items()}
    report = {r.tbl: tuple(r)[1:] for r in refresh_payer_tables(spark, given, delivered, str(tmp_path)).collect()}
    assert report == {
        "members": (6, 1, 2, 0, 0, 3),
        "providers": (3, 0, 2, 0, 0, 1),
        "medical_claims": (8, 1, 2, 1, 1, 3),
        "pharmacy_claims": (2, 0, 0, 1, 0, 1),
    }
    aside = {(r.claim_id, r.reason) for r in set_aside(spark, str(tmp_path), "medical_claims").collect()}
    assert aside == {("C2", "orphan_member"), ("C3", "orphan_provider"), ("C5", "duplicate_key")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_tables_pass_again(spark, data_root, tmp_path, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    given = {n: getattr(t, n) for n in PAYER_TABLES}
    first = refresh_payer_tables(spark, given, accepted_rows(t.feed_lines), f"{tmp_path}/first").collect()
    for r in first:
        assert r.rows_in == r.repeats + r.duplicate_key + r.orphan_member + r.orphan_provider + r.rows_published
    published = Tables(spark, f"{tmp_path}/first")
    second = refresh_payer_tables(spark, {n: getattr(published, n) for n in PAYER_TABLES}, {}, f"{tmp_path}/second").collect()
    assert [(r.tbl, r.rows_in, r.rows_published) for r in second] == [(r.tbl, r.rows_published, r.rows_published) for r in first]
