"""Runnable jobs over a folder of tables: reports, loads and the nightly refresh."""
