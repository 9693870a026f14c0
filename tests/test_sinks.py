"""Writers and composed views: round trips, idempotence and consistency."""

import json
import os
import tempfile

import pyarrow.parquet as pq

from chairside.plans import customers, loyalty, quality, refresh, views
from chairside.plans.outbox import notification_outbox
from chairside.sources import store
from chairside.sources.schemas import TABLE_NAMES
from chairside.sources.tables import SchemaMismatch, Tables


def _scratch():
    return tempfile.mkdtemp(prefix="chairside-sink-")


def test_load_tables_round_trip(spark, tiny_dir):
    dest = os.path.join(_scratch(), "copies")
    counts = {r.table: (r.rows_read, r.rows_written) for r in store.load_tables(spark, tiny_dir, dest).collect()}
    assert set(counts) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        src = Tables(spark, root=tiny_dir).raw(name)
        back = store.read_copy(spark, dest, name)
        assert back.schema == src.schema
        assert back.exceptAll(src.distinct()).count() == 0 and src.distinct().exceptAll(back).count() == 0
        assert counts[name] == (src.count(), src.distinct().count())
    assert any(d.startswith("month=") for d in os.listdir(os.path.join(dest, "bookings")))
    again = {r.table: r.rows_written for r in store.load_tables(spark, tiny_dir, dest).collect()}
    assert again == {k: v[1] for k, v in counts.items()}


def test_load_tables_rejects_missing_column(spark, tiny_dir):
    import pyarrow as pa
    src = _scratch()
    for name in TABLE_NAMES:
        tbl = pq.read_table(os.path.join(tiny_dir, f"{name}.parquet"))
        if name == "services":
            tbl = tbl.drop_columns(["duration"])
        pq.write_table(tbl, os.path.join(src, f"{name}.parquet"))
    try:
        store.load_tables(spark, src, os.path.join(_scratch(), "x"))
        raise AssertionError("expected a schema failure")
    except SchemaMismatch as exc:
        assert "duration" in str(exc)
    assert pa is not None


def test_bootstrap_runs_once(spark, tiny_dir):
    dest = os.path.join(_scratch(), "db")
    first = {r.table: (r.action, r.rows_written) for r in store.bootstrap_tables(spark, tiny_dir, dest).collect()}
    assert {a for a, _ in first.values()} == {"created"} and len(first) == 12
    listing = sorted(os.listdir(dest))
    second = {r.table: (r.action, r.rows_written) for r in store.bootstrap_tables(spark, tiny_dir, dest).collect()}
    assert set(second.values()) == {("skipped", 0)}
    assert sorted(os.listdir(dest)) == listing


def test_census_reports_absent_tables(spark, tiny_dir):
    got = {r.table: (r.present, r.rows) for r in store.table_census(spark, tiny_dir).collect()}
    assert got["stylist_leaves"] == (False, None)
    assert got["bookings"] == (True, pq.read_metadata(os.path.join(tiny_dir, "bookings.parquet")).num_rows)


def test_nightly_refresh_is_repeatable(spark, tiny_dir):
    dest = os.path.join(_scratch(), "nightly")
    first = sorted(tuple(r) for r in refresh.nightly_refresh(spark, tiny_dir, dest).collect())
    second = sorted(tuple(r) for r in refresh.nightly_refresh(spark, tiny_dir, dest).collect())
    assert first == second
    got = dict((r[0], r[1]) for r in first)
    ledger = loyalty.payment_loyalty_ledger(spark, tiny_dir).count()
    assert got["loyalty_ledger"] == ledger
    written = spark.read.parquet(os.path.join(store.latest_set(spark, dest), "loyalty_ledger"))
    assert written.dropDuplicates(["transaction_id", "updated_at"]).count() == ledger


def test_outbox_rules(spark, sf_dir):
    msgs = notification_outbox(spark, sf_dir).collect()
    kinds = {m.kind for m in msgs}
    assert kinds >= {"confirmation", "cancellation", "welcome", "receipt"}
    keys = [(m.kind, m.source_id, m.event_time) for m in msgs]
    assert len(keys) == len(set(keys))
    for m in msgs:
        assert m.recipient == m.recipient.strip().lower()
        if m.kind == "receipt" and "points" in m.body:
            assert " 0 points" not in m.body


def test_constraint_audit_counts(spark, sf_dir):
    got = {(r.rule, r.table_name, r.column_name): r.violations
           for r in quality.constraint_audit(spark, sf_dir).collect()}
    import duckdb
    con = duckdb.connect()
    p = lambda n: os.path.join(sf_dir, f"{n}.parquet")
    assert got[("range", "reviews", "rating")] == con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{p('reviews')}') WHERE rating NOT BETWEEN 1 AND 5").fetchone()[0]
    assert got[("domain", "bookings", "status")] == con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{p('bookings')}') WHERE status NOT IN "
        "('pending','confirmed','in_progress','completed','cancelled','no_show')").fetchone()[0]
    assert got[("unique", "users", "email")] == con.execute(
        f"SELECT count(*) FROM (SELECT lower(trim(email)) e FROM '{p('users')}' GROUP BY 1 HAVING count(*) > 1)").fetchone()[0]
    assert got[("foreign_key", "bookings", "customer_id")] == con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{p('bookings')}') b WHERE customer_id NOT IN "
        f"(SELECT id FROM '{p('customers')}')").fetchone()[0]
    assert got[("primary_key", "payments", "id")] == 0
    assert all(v >= 0 for v in got.values())


def test_scan_uploads_lists_files_without_content(spark):
    from chairside.sources.media import media_manifest, scan_uploads
    folder = tempfile.mkdtemp(prefix="uploads-")
    # File names and bytes below are made up for the test.
    for name, size in (("a photo.jpg", 10), ("b.PNG", 20), ("notes.txt", 5)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"x" * size)
    files = scan_uploads(spark, folder, field_name="gallery_image")
    got = {r.original_name: (r.size, r.mime_type) for r in files.collect()}
    assert got == {"a photo.jpg": (10, "image/jpeg"), "b.PNG": (20, "image/png"),
                   "notes.txt": (5, "application/octet-stream")}
    m = {r.original_name: (r.verdict, r.folder, r.clean_name) for r in media_manifest(files).collect()}
    assert m["a photo.jpg"] == ("accepted", "uploads/gallery", "a_photo.jpg")
    assert m["notes.txt"][0] == "wrong_type"


def test_tables_read_other_formats(spark, tiny_dir):
    from chairside.plans.dashboard import dashboard_kpis
    folder = tempfile.mkdtemp(prefix="orc-")
    for name in ("customers", "bookings", "services", "stylists"):
        spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).write.orc(os.path.join(folder, f"{name}.orc"))
    orc = dashboard_kpis(spark, Tables(spark, root=folder, fmt="orc")).collect()
    assert orc == dashboard_kpis(spark, tiny_dir).collect()


def test_a_stopped_bootstrap_finishes(spark, tiny_dir, scratch):
    want = {r.table: r.rows_written for r in store.bootstrap_tables(spark, tiny_dir, scratch).collect()}
    # As after a stop between two tables.
    os.mkdir(f"{scratch}/_ready")
    for name in ("payments", "users"):
        os.rename(f"{scratch}/{name}", f"{scratch}/_ready/{name}")
    for action in ("created", "skipped"):
        rows = store.bootstrap_tables(spark, tiny_dir, scratch).collect()
        assert {r.action for r in rows} == {action}
        assert action == "skipped" or {r.table: r.rows_written for r in rows} == want
