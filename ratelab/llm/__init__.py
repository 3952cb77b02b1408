"""Operators that prepare a text corpus for training a language model.

``quality``      a ledger of rule failures, versioned policies and ablations
``toxicity``     a string-kernel support vector machine that detects obfuscated insults
``language``     language identification from text, markup and URL
``jaccard``      n-gram Jaccard similarity join and near-duplicate removal
``pii``          keyed pseudonymization of personal data and secrets
``pieces``       SentencePiece encoding and decoding
``packing``      best-fit packing of documents into sequences
``token_files``  range-coded files of token ids
``sharding``     a seeded shuffle into shards
``neighbours``   approximate nearest neighbours by inner product
``repeats``      exact substring deduplication using suffix arrays
``collocations`` collocation extraction from stripes of next-word counts
``alignment``    token alignment between two tokenizers

``queries`` applies each operator to a directory of tables. Nothing outside this package imports it.
"""
