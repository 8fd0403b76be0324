"""Jobs and reports: the raw layer (``raw_layer``), the typed layer
(``typed_layer``), train documents (``documents``), the star schema
(``star``), reports over events and the star (``reports``) and learned
models (``learning``).  Functions of the form ``fn(spark, folder)`` read the
input tables of ``folder`` and return a DataFrame."""
