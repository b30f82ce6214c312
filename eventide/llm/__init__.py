"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface, followed by the job
that applies it to the corpus tables (``documents``, ``pages``, ``labels``,
``benchmark``).  ``text`` has what they share.
"""
