"""Operators that turn a text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and a null `doc_id` is passed through like any other id;
- duplicate rows are treated as separate documents, and empty input produces empty output;
- extra columns are ignored or passed through, and overwritten by output columns of the same name;
- texts are processed in full, regardless of length.

Nothing else in the library depends on this package.
"""

from flagfall.session import register_module_by_value

register_module_by_value(__name__)
