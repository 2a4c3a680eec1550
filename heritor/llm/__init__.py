"""Text corpus preparation for language model training. The rest of the package does not depend on it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is treated as an empty string when comparing or scanning.

* ``exact_dedup``, ``jaccard``: exact and near-duplicate detection.
* ``quality``: an attention-based quality classifier over document passages.
* ``phrase_index``, ``decontamination``: phrase search and benchmark decontamination.
* ``secret_scan``, ``surrogates``, ``licenses``: credential, PII and license handling.
* ``mixing``: upsampling and downsampling of sources to target weights.
* ``chat``, ``token_shards``: formatting of conversations and token ids for training.
* ``queries``: entry points that run these operators on a directory of Parquet tables.
"""
