"""A stored patient dashboard that follows the entity tables: only patients that a change touches are computed again."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.readmodel import patient_dashboard
from carelake.session import checkpoint
from carelake.sources.store import EntityStore

TABLE = "dashboard"


def _differing(store: EntityStore, table: str, key: str, columns: Sequence[str], since: int) -> DataFrame:
    """Rows added, removed or changed since a commit: ``key`` with the values ``was`` and ``now``."""
    before, after = (df.select(key, F.struct(*columns).alias(name)) for df, name in zip(store.changes(table, since), ("was", "now")))
    return before.join(after, key, "full_outer").where(~F.col("was").eqNullSafe(F.col("now")))


def changed_patients(store: EntityStore, since: int) -> DataFrame:
    """``patient_id`` of every patient whose dashboard row a commit after ``since`` may have changed.

    An order counts for the patient that it had, and for the one that it has now.
    """
    patients = _differing(store, "patients", "patient_id", ("name", "mrn", "primary_physician", "profile_extracted_at", "updated_at"), since)
    orders = _differing(store, "care_orders", "order_id", ("patient_id", "document_stored", "physician_name", "updated_at", "created_at"), since)
    documents = _differing(store, "order_documents", "document_id", ("order_id",), since)
    filed = documents.select(F.explode(F.array("was.order_id", "now.order_id")).alias("order_id")).distinct()
    ids = (patients.select("patient_id"),
           orders.select(F.explode(F.array("was.patient_id", "now.patient_id"))),
           store.read("care_orders").join(filed, "order_id", "left_semi").select("patient_id"))
    return ids[0].union(ids[1]).union(ids[2]).where("patient_id is not null").distinct()


def refresh_dashboard(store: EntityStore, at: _dt.datetime) -> DataFrame:
    """Bring the stored dashboard up to date with the entity tables, and return it.

    The first call builds it whole. Later ones find the changed buckets of the entity tables
    in the commit log, compute the patients behind the changed rows again, and rewrite
    only the buckets of the dashboard that hold these. Without changes nothing is written.
    """
    version, built = store.version(), store.built(TABLE)
    patients, orders, documents = (store.read(t) for t in ("patients", "care_orders", "order_documents"))
    run_id = f"dashboard-{version}"
    if not built:
        rows, touched = patient_dashboard(patients, orders, documents), None
    else:
        touched = checkpoint(changed_patients(store, built))
        if touched.isEmpty():
            return store.read(TABLE)
        theirs = orders.join(touched, "patient_id", "left_semi")
        new = patient_dashboard(patients.join(touched, "patient_id", "left_semi"), theirs,
                                documents.join(theirs.select("order_id"), "order_id", "left_semi"))
        rows = store.read_for(TABLE, touched).join(touched, "patient_id", "left_anti").unionByName(new)
    staged = store.stage_buckets(TABLE, rows, F.col("patient_id"), run_id, keys=touched)
    store.commit(run_id, {TABLE: staged}, at, after=version)
    return store.read(TABLE)
