"""Jobs over a folder of delivered source tables: loads, reporting, verification, typing, quality, analytics."""
