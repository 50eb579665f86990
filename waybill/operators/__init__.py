"""DataFrame transformations that implement the business rules without publishing any output.

Operators do not raise when they reject a row. They return it with a rejection ``reason``, which is
null for accepted rows; see :mod:`waybill.operators.verdicts`.
"""
