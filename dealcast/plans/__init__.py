"""Predefined jobs. Each reads its tables from a data folder and returns its result.

Jobs that write also take an ``output`` folder; see ``dealcast.sources.outputs``. The ``sql``
folder holds DuckDB SQL reference implementations of the exact jobs, which the tests compare against.
"""
