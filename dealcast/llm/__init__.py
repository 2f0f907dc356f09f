"""Prepare text corpora for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is treated as a regular id. Rows with the same id and text get the same result.
- Each input row produces one output row, so empty input produces empty output.
- Extra columns pass through, except that a result replaces an input column of the same name.
"""

from dealcast.models.arrays import register_pickle_by_value

register_pickle_by_value(__name__)
