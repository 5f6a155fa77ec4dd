"""Turn a text corpus into training data for language models.

Nothing else in pricelake imports this package. Its operators share these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- An operator that adds columns preserves all rows and all other columns. An input column with the
  same name as an added one is replaced.
- Empty input produces an empty result with the usual schema.
"""
