"""Size bounds that decide when a table is small enough to broadcast.

A side is broadcast only after its row count has been checked against one of these
bounds; beyond the bound the operators fall back to a shuffle-based plan.
"""

# Row ids (longs) that may be broadcast for an anti-join: about 16 MB.
MAX_BROADCAST_IDS = 2_000_000
# Candidate classes that may be broadcast to every scoring task.
MAX_BROADCAST_CLASSES = 50_000
# Scoring weights that may be broadcast, in (class, term) pairs and in estimated bytes.
MAX_BROADCAST_TERM_ROWS = 20_000_000
MAX_BROADCAST_BYTES = 256 << 20
