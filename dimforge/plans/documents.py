"""Patients as JSON resource documents, for exchange with other health systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.json import json_string_field
from dimforge.plans.marts import stored_current
from dimforge.session import run_folder

#: Codes that a document may give as gender; any other value is unknown.
GENDER_CODES = ["male", "female", "other", "unknown"]


def _filled(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def _holding(name: str, value: Column, **fixed: str) -> Column:
    """An object with the member ``name`` after the ``fixed`` ones; NULL where the value is missing."""
    value = _filled(value)
    return F.when(value.isNotNull(), F.struct(*(F.lit(v).alias(k) for k, v in fixed.items()), value.alias(name)))


def _listed(*objects: Column) -> Column:
    """The objects that aren't NULL; NULL where none is left."""
    found = F.array_compact(F.array(*objects))
    return F.when(F.size(found) > 0, found)


def patient_documents(current: DataFrame) -> DataFrame:
    """``id`` and ``resource``, the JSON document of each patient; members without a value are left out whole."""
    contact = lambda kind: _holding("value", json_string_field(F.col("telecom"), kind), system=kind)
    gender = F.lower(_filled(F.col("gender")))
    members = {
        "resourceType": F.lit("Patient"),
        "id": _filled(F.col("id")),
        "identifier": _listed(_holding("value", F.col("insurance_number"))),
        "name": _listed(_holding("text", F.col("full_name"))),
        "telecom": _listed(contact("phone"), contact("email")),
        "gender": F.when(gender.isin(GENDER_CODES), gender).when(gender.isNotNull(), "unknown"),
        "birthDate": F.col("birth_date").cast("string"),
        "address": _listed(_holding("text", F.col("address"))),
        "maritalStatus": _holding("text", F.col("marital_status")),
    }
    document = F.to_json(F.struct(*(value.alias(name) for name, value in members.items())), {"ignoreNullFields": "true"})
    return current.select("id", document.alias("resource"))


def patient_document_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every patient's document, also written as text files with one document a line to ``out`` or a new folder."""
    documents = patient_documents(stored_current(spark, folder))
    documents.select("resource").write.text(out or run_folder(spark, "patient_document_export"))
    return documents
