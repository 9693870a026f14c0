"""Structured Streaming jobs: running ratings, loyalty awards, stock and request-rate audits.

Every job reads its table as a file stream and writes through
``foreachBatch`` into a result table kept as one version per batch id, so a
batch replayed after a stop rewrites exactly the same version and results
never double count.  Running sums and counts (ratings, stock, clock-aligned
request windows) are streaming aggregates in update mode over a streaming
``dropDuplicates``.  Loyalty awards and first-hit request windows depend
on the order of each key's rows: they land their rows, re-derive the
payments a batch touched from their landed versions, and re-chain each
touched client from its last window a late hit cannot change.
"""
