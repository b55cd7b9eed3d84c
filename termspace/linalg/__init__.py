"""Distributed matrix products and factorizations.

Matrices are DataFrames in one of three layouts:

* dense rows: ``vec array<double>`` plus any key columns;
* sparse rows: ``indices`` and ``values`` arrays plus any key columns;
* cells (coordinate format): ``row_id, col_id, value``.
"""
