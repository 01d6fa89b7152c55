"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, they handle edge cases the same way: null text is treated as empty, null ids are preserved,
duplicate rows produce duplicate results, and empty input produces empty output. Other columns are
never read, regardless of their names; filters pass them through and reports omit them.
"""
