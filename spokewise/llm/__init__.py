"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Ids are integers. Null text is treated as empty, and text is never truncated.
* A report has one row per input row, so empty input produces an empty report.
* A document is keyed by both its id and its text. Rows with the same id, or a null id, remain
  distinct when their texts differ, and duplicate rows get the same result. When selecting the
  smallest id, nulls sort last.
* An operator reads only the specified columns, so other columns may have any name. Filters
  return the input columns unchanged.
"""
