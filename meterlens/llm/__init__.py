"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenization.

All operators follow these conventions:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as empty. Texts are always processed in full.
- Pass-through columns may have any name. An output column overwrites an input column of the same name.
- An empty input produces an empty result.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns its own tasks.
"""
