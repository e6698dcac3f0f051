"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Extra columns are allowed and can have any name. Row-level operators return their input with added
columns, overwriting any existing column of the same name. Nothing else in Marquee depends on this
package.
"""
