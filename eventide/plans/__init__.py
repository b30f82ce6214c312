"""The shop's jobs end to end, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the topic dumps and lookups as
``<table>.parquet``.  Jobs that publish a topic write it to ``out`` when
given, otherwise to a fresh folder under the session's shared checkpoint
folder, and return what they wrote.
"""
