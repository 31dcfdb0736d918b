"""Patient documents: no empty part for any mix of missing values, and one document a line."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from dimforge.plans.documents import patient_document_export, patient_documents
from dimforge.plans.patients import CURRENT_SCHEMA


def _parts(value):
    yield value
    for part in value.values() if isinstance(value, dict) else value if isinstance(value, list) else ():
        yield from _parts(part)


def test_missing_values_leave_no_empty_part(spark):
    """Patients made up for the test."""
    choices = [("Zoë \"Z\"\n", None), (dt.date(1980, 2, 3), None), (" Male", "FEMALE", "", None), ("x", ""),
               ('{"phone":"1","email":null}', '{"phone":"","email":"a@b.c"}', '{"phone":null}', "no json", None), ("single", None)]
    rows = [(str(i), name, born, gender, address, telecom, status, None, "unused")
            for i, (name, born, gender, address, telecom, status) in enumerate(itertools.product(*choices))]
    got = {r["id"]: r["resource"] for r in patient_documents(spark.createDataFrame(rows, CURRENT_SCHEMA)).collect()}
    assert len(got) == len(rows)
    for id_, name, born, gender, address, telecom, status, *_ in rows:
        document = json.loads(got[id_])
        assert got[id_] == json.dumps(document, ensure_ascii=False, separators=(",", ":"))
        assert all(part not in (None, "", [], {}) for part in _parts(document))
        assert document.get("name") == ([{"text": name}] if name else None)
        assert document.get("birthDate") == (str(born) if born else None)
        assert document.get("gender") == {" Male": "unknown", "FEMALE": "female"}.get(gender)
        assert ("address" in document, "maritalStatus" in document) == (bool(address), bool(status))
        assert [t["value"] for t in document.get("telecom", [])] == [v for v in ("1", "a@b.c") if v in (telecom or "")]


def test_one_document_a_line(spark, small, tmp_path):
    out = str(tmp_path / "documents")
    documents = patient_document_export(spark, small, out)
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == sorted(r["resource"] for r in documents.collect())
