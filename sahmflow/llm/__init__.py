"""Operators that prepare text corpora for training language models.

Near-duplicate removal, packing, URL filtering, source mixing, exact and
approximate vector search, token counts, quality and language-model scores,
secret scanning, comparison of tokenizers, importance resampling, and WARC
archives. Each module holds one operator; ``jobs`` applies them to
stored tables.
"""
