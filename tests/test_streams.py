"""Streams over several micro-batches and a restart equal their batch results."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from chairside.plans.loyalty import payment_loyalty_ledger
from chairside.plans.staff import stylist_ratings
from chairside.streaming.loyalty import stream_loyalty_awards
from chairside.streaming.rate_audit import request_rate_audit, request_rate_audit_epoch
from chairside.streaming.ratings import stream_stylist_ratings
from tests import bruteforce as bf


def _split(sf_dir, name, parts, sort_key=None, repeat_every=50):
    """The table cut into ``parts`` files, ordered against ``sort_key`` so later
    files hold earlier rows, with some rows repeated in a later file."""
    tbl = pq.read_table(os.path.join(sf_dir, f"{name}.parquet"))
    rows = tbl.to_pylist()
    if sort_key:
        rows.sort(key=sort_key, reverse=True)
    chunks = [rows[i::parts] for i in range(parts)]
    for i in range(1, parts):
        chunks[i] = chunks[i] + chunks[i - 1][::repeat_every]
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    files = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i}.parquet")
        files.append((path, pa.Table.from_pylist(chunk, schema=tbl.schema)))
    return folder, files


def _write(files):
    for path, t in files:
        pq.write_table(t, path)


def _run_twice(job, spark, sf_dir, name, sort_key):
    """Feed half the files, stop, feed the rest and resume from the checkpoint."""
    stream_dir, files = _split(sf_dir, name, 4, sort_key)
    work = tempfile.mkdtemp(prefix="stream-work-")
    _write(files[:2])
    job(spark, sf_dir, folder=work, stream_folder=stream_dir, files_per_trigger=1)
    _write(files[2:])
    return job(spark, sf_dir, folder=work, stream_folder=stream_dir, files_per_trigger=1)


def test_stream_ratings_equal_batch(spark, sf_dir):
    got = _run_twice(stream_stylist_ratings, spark, sf_dir, "reviews", lambda r: r["id"])
    got = {r.stylist_id: (r.rating_sum, r.review_count, r.rating) for r in got.collect()}
    batch = {r.stylist_id: (r.total_reviews, r.rating) for r in stylist_ratings(spark, sf_dir).collect()
             if r.total_reviews > 0}
    assert {k: (v[1], v[2]) for k, v in got.items()} == batch
    reviews = [r for r in bf.table(sf_dir, "reviews") if r["is_approved"] and r["stylist_id"] is not None]
    for sid, (total, n, _) in got.items():
        assert total == sum(r["rating"] for r in reviews if r["stylist_id"] == sid)


def test_stream_awards_equal_ledger(spark, sf_dir):
    got = _run_twice(stream_loyalty_awards, spark, sf_dir, "payments", lambda r: r["updated_at"])
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(got) == rows(payment_loyalty_ledger(spark, sf_dir))


def test_rate_audit_equals_sequential_limiter(spark, sf_dir):
    got = _run_twice(request_rate_audit, spark, sf_dir, "api_requests", lambda r: r["ts"])
    got = {(r.client, r.window_start): (r.hits, r.excess, r.first_blocked_request) for r in got.collect()}
    want = bf.first_hit_windows(sf_dir)
    assert got == want


def test_rate_audit_small_limit_blocks(spark, sf_dir):
    from chairside.operators.rate_windows import first_hit_windows
    from chairside.sources.tables import Tables
    t = Tables(spark, root=sf_dir)
    got = {(r.client, r.window_start): (r.hits, r.excess, r.first_blocked_request)
           for r in first_hit_windows(t.api_requests, 900, 3).collect()}
    want = bf.first_hit_windows(sf_dir, 900, 3)
    assert got == want
    assert any(v[2] is not None for v in want.values())


def test_epoch_rate_audit_equals_batch(spark, sf_dir):
    got = _run_twice(request_rate_audit_epoch, spark, sf_dir, "api_requests", lambda r: r["ts"])
    got = {(r.client, r.window_start): (r.hits, r.excess) for r in got.collect()}
    want = {}
    for r in bf.distinct_by(bf.table(sf_dir, "api_requests"), lambda r: r["request_id"]):
        ts = r["ts"]
        secs = int(ts.timestamp())
        start = secs - secs % 900
        import datetime as dt
        key = (r["client"], dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None))
        want[key] = want.get(key, 0) + 1
    assert got == {k: (n, max(0, n - 100)) for k, n in want.items()}


def test_clients_without_a_pause(spark):
    """Windows that depend on each other over many spans, whether their chains merge or not."""
    import random
    from chairside.operators.rate_windows import first_hit_windows
    draw = random.Random(5)
    # Made-up clients: evenly spaced hits (chains never merge), random ones, long gaps, and repeated times.
    times = {
        "even": range(3, 40_000, 7), "uneven": [draw.randrange(30_000) for _ in range(3000)],
        "sparse": [draw.randrange(200_000) for _ in range(300)], "tied": [k // 9 * 25 for k in range(4000)],
        "before 1970": range(-9000, 500, 11), "once": [959],
    }
    rows = [(client, at) for client, all_at in times.items() for at in all_at]
    rows = [(client, i, at) for i, (client, at) in enumerate(rows)] + [(None, -1, 5), ("once", -2, None)]
    table = spark.createDataFrame(rows, "client string, request_id long, at long").selectExpr(
        "client", "request_id", "timestamp_seconds(at) AS ts")
    got = {(r.client, r.start): (r.hits, r.excess, r.first_blocked_request) for r in first_hit_windows(table, 60, 4).selectExpr(
        "client", "unix_seconds(window_start) AS start", "hits", "excess", "first_blocked_request").collect()}
    want, start, last = {}, None, None
    for client, at, i in sorted((c, at, i) for c, i, at in rows if c is not None and at is not None):
        if client != last or at >= start + 60:
            start, last = at, client
        n, _, blocked = want.get((client, start), (0, 0, None))
        want[client, start] = (n + 1, max(0, n - 3), i if n == 4 else blocked)
    assert got == want
