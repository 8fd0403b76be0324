"""DataFrame operators: shaping and flattening (``shape``), guards and
profiles (``quality``), delay enrichment (``enrich``), surrogate keys
(``keys``), dimension joins (``joins``), star building (``star``),
incremental-load helpers (``incremental``), upserts (``upsert``) and the
station graph (``network``)."""
