"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface and the job that applies it to
the stored tables: finding test items inside documents, fingerprints, near-duplicate groups,
source mixing, repeated passages, chat formatting, language-model scores, personal data,
shards of equal size and toxicity. ``words`` is the shared view of many texts as numpy arrays.
"""
