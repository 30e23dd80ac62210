"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, operators expect durations in microseconds (``InputTables.typed``). Analyses take
the wide lap table: laps with event attributes and sector metrics, either read from the warehouse or
derived on the fly with ``operators.enrichment``. Output row order is not guaranteed.
"""
