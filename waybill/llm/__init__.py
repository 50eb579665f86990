"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, they follow these conventions:

- Null text is treated as an empty string. Words are delimited by ASCII whitespace.
- A null ``doc_id`` is kept and sorts last. The id 2^63 - 1 is reserved as its sentinel value.
- Rows with the same id and text are duplicates of one document, and each receives that document's
  result. Rows that share only an id are distinct documents.
- Extra columns never affect an operator, regardless of their names. Reports drop them; filters
  pass them through unchanged.
- Empty input produces an empty result with the usual schema.

``jobs`` applies each operator to the tables in a source directory; README.md describes the methods.
"""

from waybill.operators.workers import register_pickle_by_value

register_pickle_by_value(__name__)
