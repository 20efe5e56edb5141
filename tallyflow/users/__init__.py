"""Ingestion of the user and city CSV exports, and reports on the warehouse tables.

``lines`` are raw lines with ``file_path``, ``byte_offset`` and ``body`` columns, as read by
:func:`tallyflow.sources.text.scan_text_recursive` from the data lake root. The ``id`` of a city row
is a user id, so the cities table scales with the users and is never treated as a small lookup table.
"""
