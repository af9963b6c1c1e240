"""Compositions of operators: report tables, multi-output views and layer refresh runs."""
