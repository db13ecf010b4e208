"""Text cleaning, deduplication and sequence packing for language model training.

Nothing else in the library depends on this package. All operators follow these conventions, in
addition to those documented in each module:

* Null text is treated as empty, and texts are never truncated.
* Null ids sort last. Rows that share an id are distinguished by their text.
* Duplicate rows get the same result, and empty input produces empty output.
* Extra columns never affect the result, regardless of their names. When an operator returns its
  input rows, an output column replaces an input column of the same name.
* Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
