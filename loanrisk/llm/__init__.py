"""Prepare a text corpus for training language models.

| Module | What it does |
| --- | --- |
| ``site_templates`` | Extracts the main text of web pages by removing each site's template. |
| ``quality_rules`` | Filters documents by quality rules, and entire hosts by their failure rate. |
| ``quality_classifier`` | Scores quality with co-trained text and metadata classifiers. |
| ``jaccard_join`` | Groups near duplicates by the exact Jaccard similarity of word shingles. |
| ``decontamination`` | Finds benchmark items in documents, even when they were edited. |
| ``personal_data`` | Finds and redacts personal identifiers (PII), even when they are obfuscated. |
| ``token_counts`` | Counts tokens. |
| ``packing`` | Packs similar documents into fixed-length token sequences. |
| ``token_files`` | Writes token ids as flat files that a trainer can memory-map. |
| ``sharding`` | Distributes records across shards of nearly equal size. |

An operator that adds columns overwrites input columns of the same name and preserves all others,
regardless of their names. Intermediate tables are written to the session's ``spark.checkpoint.dir``.
Nothing else in the library depends on this package.
"""
