"""Word counts over text files, and the reports that build on them.

Functions take ``lines`` with a ``body`` column and, where needed, ``file_path`` and ``line_no``.
``files`` is the store's file listing: one row per ``file_path``, with ``created_at`` and ``genre``.
"""
