"""The analyses.  Each public job is a function ``(spark, folder, ...)`` that
reads the tables it needs from ``folder`` and returns a lazy DataFrame; the
transform underneath takes DataFrames, so the same logic runs on other
sources and on streams."""
