"""DataFrame-to-DataFrame operators.

- ``refine``: typing, validation, quarantine, latest version, notional, conforming.
- ``merge``: versioned upsert into the curated table and its parts.
- ``reconcile``: instrument enrichment and clearing reconciliation.
- ``reporting``: rollups, summaries, reporting model and measures.
- ``monitoring``: landing manifests, repeats, lateness, amendments, ties.
- ``graph``: job-definition validation, ordering, cycles, reachability.
- ``runs``: job run history and statistics.
"""
